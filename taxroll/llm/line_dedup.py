"""Removal of lines that many documents share, kept reversible in an index.

The index holds one reference for each line and document, appended or taken back batch by batch,
and a cuckoo filter for each shard of lines. The filter tells which lines of a new batch the index
has never met: only the others are looked up in the earlier references, which also show where the
filter was wrong. Lines held before, or more than once in a batch, are candidates, and only
candidates are counted exactly. Every line held has one mark in the filter. Deleting documents takes
their references back, and the marks of lines that no document holds any more.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from taxroll.llm.text import WHITE_SPACE, lower_ascii, read_documents, unused_name
from taxroll.session import new_table_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 50_000
# A line that a third of all documents hold is counted in so many tasks.
PARTS_OF_A_LINE = 8
FILTERS = "shard int, tables array<binary>"


class CuckooFilter:
    """Set of line digests in a few bits each, with deletion; may hold others by mistake (one in
    some 8,000), but never misses one that was added.

    A digest's 16-bit mark lies in one of two buckets of four. When no place can be freed, a table
    of twice the size is opened beside the full ones."""

    SLOTS, KICKS = 4, 200

    def __init__(self, tables: list[array] | None = None, size: int = 1024):
        buckets = 1 << max(4, (size // self.SLOTS).bit_length())
        self.tables = tables or [array("H", bytes(2 * self.SLOTS * buckets))]

    @classmethod
    def load(cls, stored: list[bytes]) -> CuckooFilter:
        return cls([array("H", data) for data in stored])

    def dump(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def places(self, digest: bytes, table: array) -> tuple[int, int, int]:
        """The digest's mark, never 0, and its two buckets."""
        mark = int.from_bytes(digest[:2], "little") or 1
        mask = len(table) // self.SLOTS - 1
        first = int.from_bytes(digest[2:8], "little") & mask
        return mark, first, (first ^ (mark * 0x5BD1E995)) & mask

    def find(self, digest: bytes) -> tuple[array, int] | None:
        for table in self.tables:
            mark, *buckets = self.places(digest, table)
            for bucket in buckets:
                for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                    if table[slot] == mark:
                        return table, slot
        return None

    def __contains__(self, digest: bytes) -> bool:
        return self.find(digest) is not None

    def add(self, digest: bytes) -> None:
        table = self.tables[-1]
        mark, bucket, other = self.places(digest, table)
        mask, moved = len(table) // self.SLOTS - 1, []
        for kick in range(self.KICKS):
            for b in (bucket, other) if not kick else (bucket,):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not table[slot]:
                        table[slot] = mark
                        return
            slot = bucket * self.SLOTS + kick % self.SLOTS
            moved.append((slot, table[slot]))
            mark, table[slot] = table[slot], mark
            bucket = (bucket ^ (mark * 0x5BD1E995)) & mask
        for slot, before in reversed(moved):
            table[slot] = before
        self.tables.append(array("H", bytes(4 * len(table))))
        self.add(digest)

    def remove(self, digest: bytes) -> None:
        if found := self.find(digest):
            table, slot = found
            table[slot] = 0


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def line_digest(line: Column) -> Column:
    """128-bit digest of a line's key; null for keys too short to count."""
    key = line_key(line)
    return F.when(F.char_length(key) >= MIN_CHARS, F.unhex(F.md5(key.cast("binary"))))


def lines_of(text: Column) -> Column:
    """The lines of a text; one empty line for null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineIndex:
    """References of documents to their lines, below ``path`` in a folder that all executors share.

    Each change is a folder of its own, so a failed run leaves earlier ones as they were. Documents
    are told apart by their id, and a line counts once for each. Insert a document once; to change
    it, delete its old text and insert the new one."""

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        self.spark, self.path, self.shards = spark, path, shards
        self.changes: list[str] = []
        self.signs: list[int] = []

    def references(self, until: int | None = None) -> DataFrame:
        """``(line, doc_id)`` of every reference that stands, or stood before the change at place ``until``."""
        every = self.spark.read.parquet(*[f"{c}/references" for c in self.changes[:until]])
        if len(self.changes[:until]) == 1:
            return every.select("line", "doc_id")
        return every.groupBy("line", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def insert(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> None:
        """Add the lines of ``docs``."""
        counts = self._change(docs, text, key, 1)
        repeated = counts.where("n > 1").select("line")
        if len(self.changes) == 1:
            self._update_filters(counts, CuckooFilter.add)
            repeated.write.parquet(f"{self.changes[-1]}/candidates")
            return
        self._met_before(counts).write.parquet(f"{self.changes[-1]}/met")
        met = self.spark.read.parquet(f"{self.changes[-1]}/met")
        held = self.references(-1).join(met, "line", "left_semi").select("line").distinct()
        held.union(repeated).distinct().write.parquet(f"{self.changes[-1]}/candidates")
        self._update_filters(counts.join(held, "line", "left_anti"), CuckooFilter.add)

    def delete(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> None:
        """Take back the lines of ``docs``, given with the text they were inserted with."""
        counts = self._change(docs, text, key, -1)
        left = self.references().join(counts, "line", "left_semi")
        self._update_filters(counts.join(left, "line", "left_anti"), CuckooFilter.remove)

    def _change(self, docs: DataFrame, text: str, key: str, change: int) -> DataFrame:
        """Write the references of ``docs``; their number for each line."""
        at = f"{self.path}/change-{len(self.changes):05d}-{uuid.uuid4().hex[:8]}"
        digests = F.array_distinct(F.transform(lines_of(F.col(text)), line_digest))
        lines = docs.select(F.explode(digests).alias("line"), F.col(key).alias("doc_id")).where("line IS NOT NULL")
        lines.distinct().withColumn("change", F.lit(change)).write.parquet(f"{at}/references")
        self.changes.append(at)
        self.signs.append(change)
        counts = self.spark.read.parquet(f"{at}/references").groupBy("line").agg(F.count("*").alias("n"))
        counts.write.parquet(f"{at}/counts")
        return self.spark.read.parquet(f"{at}/counts")

    def _by_shard(self, counts: DataFrame) -> PandasCogroupedOps:
        """Lines beside the filter of their shard, as the last change left it."""
        if self.shards is None:
            self.shards = counts.count() // LINES_PER_SHARD + 1
        stored = self.spark.createDataFrame([], FILTERS)
        if len(self.changes) > 1:
            stored = self.spark.read.parquet(f"{self.changes[-2]}/filters")
        dealt = counts.select("line", F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int").alias("shard"))
        return dealt.groupBy("shard").cogroup(stored.groupBy("shard"))

    def _met_before(self, counts: DataFrame) -> DataFrame:
        """The lines that the filters hold; some of them by mistake."""

        def met(lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter.load(list(stored["tables"].iloc[0])) if len(stored) else CuckooFilter()
            return lines.loc[[line in known for line in lines["line"]], ["line"]]

        return self._by_shard(counts).applyInPandas(met, "line binary")

    def _update_filters(self, counts: DataFrame, change: Callable[[CuckooFilter, bytes], None]) -> None:
        """Write each shard's filter after a ``change`` for each line."""

        def update(lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            shard = int((lines if len(lines) else stored)["shard"].iloc[0])
            known = CuckooFilter.load(list(stored["tables"].iloc[0])) if len(stored) else CuckooFilter(size=2 * len(lines))
            for line in lines["line"]:
                change(known, line)
            return pd.DataFrame({"shard": [shard], "tables": [known.dump()]})

        self._by_shard(counts).applyInPandas(update, FILTERS).write.parquet(f"{self.changes[-1]}/filters")

    def _references_of(self, lines: DataFrame) -> DataFrame:
        """The references to ``lines``, with the columns of both. Those of one line are dealt to several tasks."""
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS_OF_A_LINE)).alias("part")
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS_OF_A_LINE - 1).cast("long"))).alias("part")
        return self.references().select("*", part).join(lines.select("*", parts), ["line", "part"]).drop("part")

    def shared_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``(line, n_docs, last_doc)`` of lines in at least ``min_documents`` documents."""
        inserted = [c for c, change in zip(self.changes, self.signs, strict=True) if change > 0]
        candidates = self.spark.read.parquet(*[f"{c}/candidates" for c in inserted]).distinct()
        return (
            self._references_of(candidates).groupBy("line")
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")).where(F.col("n_docs") >= min_documents)
        )

    def dropped_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``(doc_id, lines)``: the shared lines that each document loses. The document with the
        largest id keeps a line; a null id is smaller than any other."""
        return (
            self._references_of(self.shared_lines(min_documents)).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
        )


def lines_without(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` whose digests are not among the array ``dropped``; all lines if it is null.

    The digests are dealt to about as many bins as their number's square root, and a line is looked
    for in one of them, so a text may lose very many lines."""
    bins = F.ceil(F.sqrt(F.size(dropped))).cast("int")
    bin_of = lambda digest: F.pmod(F.xxhash64(digest), bins).cast("int")
    dealt = F.transform(F.sequence(F.lit(0), bins - 1), lambda b: F.filter(dropped, lambda d: bin_of(d) == b))
    # One-element arrays hold what would otherwise be worked out again for every line.
    stays = lambda line, table: ~F.exists(F.array(line_digest(line)), lambda d: d.isNotNull() & F.array_contains(table[bin_of(d)], d))
    kept = F.transform(F.array(dealt), lambda table: F.filter(lines_of(text), lambda line: stays(line, table)))[0]
    return F.when(dropped.isNull(), lines_of(text)).otherwise(kept)


def without_shared_lines(
    docs: DataFrame, index: LineIndex, text: str = "text", key: str = "doc_id", min_documents: int = MIN_DOCUMENTS
) -> tuple[DataFrame, str]:
    """``docs`` with ``struct<n_lines, kept>`` in a new column, whose name comes second: the number
    of lines before, and the lines that stay."""
    found = unused_name(docs, "without_shared_lines")
    of, lines = unused_name(docs, "dropped_of"), unused_name(docs, "dropped_lines")
    dropped = index.dropped_lines(min_documents).toDF(of, lines)
    result = F.struct(F.size(lines_of(F.col(text))).cast("long").alias("n_lines"), lines_without(F.col(text), F.col(lines)).alias("kept"))
    return docs.join(dropped, F.col(key).eqNullSafe(F.col(of)), "left").withColumn(found, result).drop(of, lines), found


def index_documents(docs: DataFrame) -> LineIndex:
    """A new index that holds ``docs``."""
    index = LineIndex(docs.sparkSession, new_table_path(docs.sparkSession, "lines"))
    index.insert(docs)
    return index


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) without the lines that many documents share.

    ``n_chars``, where there is such a column, follows the new text. A document that loses all its
    lines stays, with an empty text; a null text becomes empty."""
    cleaned, found = without_shared_lines(docs, index_documents(docs))
    text = F.array_join(F.col(found).kept, "\n")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def document_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines that every document has and loses, and a digest of what stays."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    cleaned, found = without_shared_lines(docs, index_documents(docs))
    result = F.col(found)
    return cleaned.select(
        "doc_id", result.n_lines.alias("n_lines"), (result.n_lines - F.size(result.kept)).alias("n_dropped"),
        F.sha2(F.array_join(result.kept, "\n").cast("binary"), 256).alias("kept_sha256"),
    )

"""Choosing the documents whose words are most like those of a target text collection.

Features, runs of neighbouring words, are hashed into buckets. Both collections are counted by bucket, and a
document's weight is the sum of its features' gains, the scaled log ratios of their buckets' frequencies. Noise that follows a
Gumbel distribution makes the highest scores a random sample in proportion to the weights.

The lowest score that is drawn is found by quickselect over all tasks: keys chosen at random cut the rows
into ranges, exact counts tell which range holds the k-th key, and the search goes on there. Only the
documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import number_rows, read_documents, text_slices, unused_name, utf8_values
from taxroll.operators.inference import edges_below
from taxroll.session import materialize
from taxroll.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 1
SCALE = 1000
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
PIVOTS = 63

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def feature_buckets(text: bytes | None, buckets: int, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text's features as bucket numbers, in slices, each with its number of words."""
    before: list[bytes] = []
    for part in text_slices((text or b"").translate(FOLDED)):
        words = before + part.split()
        hashes = []
        for n in range(1, longest_run + 1):
            starts = range(max(0, len(before) - n + 1), len(words) - n + 1)
            hashes += map(crc32, words[len(before) :] if n == 1 else (b" ".join(words[i : i + n]) for i in starts))
        yield len(words) - len(before), np.array(hashes, np.int64) % buckets
        before = words[len(words) - longest_run + 1 :] if longest_run > 1 else []


def count_buckets(texts: DataFrame, text: str, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in utf8_values(batch.column(0)):
                for _, found in feature_buckets(value, buckets, longest_run):
                    counts += np.bincount(found, minlength=buckets)
        held = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's frequency in the target to that in the source, with one feature added to each."""
    all_source, all_target = (float(c.sum() + len(c)) for c in (source, target))
    return np.array([math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def importance_scores(
    docs: DataFrame, targets: DataFrame, text: str = "text", key: str = "doc_id",
    buckets: int = BUCKETS, longest_run: int = LONGEST_RUN, seed: int = SEED,
) -> DataFrame:
    """Each document's ``key``, ``n_words``, ``n_features``, ``weight`` and ``score``, written as a table.

    ``targets`` holds the target collection in a column of the same name. A null text has no features and weight 0. Noise depends on
    ``key`` and ``seed`` alone; a null key counts as an empty one."""
    gains = bucket_gains(count_buckets(docs, text, buckets, longest_run), count_buckets(targets, text, buckets, longest_run))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = features = weight = 0
            for n, found in feature_buckets(None if value is None else value.encode(), buckets, longest_run):
                words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
            rows.append((words, features, weight))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = docs.select(F.col(key).alias("key"), weigh(text).alias("w")).select("key", "w.*")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(chance))))
    return materialize(scored.withColumnRenamed("key", key), "importance-scores")


def kth_key(rows: DataFrame, order: Sequence[Column], k: int) -> Row | None:
    """The k-th smallest key of all rows, counted from 1; None if there are fewer.

    A key is the tuple of ``order``, compared from left to right with null first. Each round brings
    ``PIVOTS`` keys and their counts to Spark's driver."""
    left = rows.select(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("key"))
    types = [f.dataType for f in left.schema["key"].dataType.fields]
    own, draw = F.col("key"), 0

    def literal(key: Row) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(key, types, strict=True))])

    while k > 0:
        pivots = sorted_keys(left.orderBy(F.xxhash64("key", F.lit(draw))).limit(PIVOTS))
        if not pivots:
            break
        values = F.array(*map(literal, pivots))
        placed = left.select(own, edges_below(values, own, len(pivots)).alias("below"))
        hit = F.coalesce(F.get(values, F.col("below")) == own, F.lit(False))
        counts = {(r["below"], not r["hit"]): r["count"] for r in placed.groupBy("below", hit.alias("hit")).count().collect()}
        # In key order: the rows between two pivots come before those equal to the second.
        for (at, between), n in sorted(counts.items(), key=lambda c: (c[0][0], not c[0][1])):
            if k <= n:
                break
            k -= n
        else:
            break
        if not between:
            return pivots[at]
        if at:
            left = left.where(own > literal(pivots[at - 1]))
        if at < len(pivots):
            left = left.where(own < literal(pivots[at]))
        draw += 1
    return None


def sorted_keys(keys: DataFrame) -> list[Row]:
    """The distinct keys in Spark's order."""
    return keys.agg(F.sort_array(F.collect_set("key")).alias("keys")).first()["keys"]


def draw_highest(scored: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS, key: str = "doc_id") -> DataFrame:
    """Add ``rank``, from 1, to the highest scores: ``percent`` of the documents with ``least_words`` or more.

    Ties go to the smaller key. Documents that are not drawn have a null rank."""
    fits = F.col("n_words") >= least_words
    k = scored.where(fits).count() * percent // 100
    order = [-F.col("score"), F.col(key)]
    last = kth_key(scored.where(fits), order, k)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    own = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    limit = F.struct(F.lit(last[0]).alias("k0"), F.lit(last[1]).cast(scored.schema[key].dataType).alias("k1"))
    group, position, rows = (unused_name(scored, n) for n in ("group", "position", "rows"))
    drawn = number_rows(scored.where(fits & (own <= limit)).withColumn(group, F.lit(0)), group, order, position, rows)
    # Rows with the last key that are one too many, as only repeated keys can be, are not drawn.
    rank = F.when(F.col(position) < k, F.col(position) + 1)
    return drawn.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.where(~(fits & (own <= limit))).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like the benchmark, and the rank of the tenth drawn by it."""
    scored = importance_scores(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")

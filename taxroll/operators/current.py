"""Keeping one current record per key: latest-record selection and idempotent merges."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.operators.joins import local_frame
from taxroll.session import list_dir_names, path_exists


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` tuple (all columns kept).

    A ``max_by`` aggregate, merged map-side: a key repeated in a third of the rows reaches
    the shuffle as one candidate row per task, where a window would sort all its rows in one
    task."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(key).agg(best.alias("_best")).select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str,
                 order_by: Sequence[str]) -> DataFrame:
    """The target after merging ``batch``: new keys are inserted and an existing key is
    replaced only by a row with a greater ``order_by`` tuple. The merge is idempotent and
    commutative, so batches may arrive in any cut and order and may be re-applied."""
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, key, order_by)


class CurrentTable:
    """A stored table holding one current row per key, updated by merging batches.

    Rows are spread over hash buckets of the key, one file each. As the table grows, buckets split one after another, so
    that they keep holding about ``rows_per_bucket`` rows. A merge reads the buckets that its batch touches, and those
    it splits, keeps the latest row per key, and writes just these buckets under ``root/version=N``. A directory file
    then names the version that holds each bucket. It is written last: a merge that fails half way leaves the table as
    it was and can simply be run again. Because the merge keeps the greatest ``order_by`` tuple per key, re-applying a
    batch changes nothing and the final table does not depend on how deliveries were cut or ordered.
    """

    BUCKET = "current_bucket"

    def __init__(self, spark, root: str, key: str, order_by: Sequence[str], buckets: int = 1, rows_per_bucket: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order_by = list(order_by)
        self.buckets = buckets
        self.rows_per_bucket = rows_per_bucket

    def _directory(self) -> Directory:
        """The newest complete directory."""
        names = list_dir_names(self.spark, f"{self.root}/directory")
        for name in sorted(names, reverse=True):
            if path_exists(self.spark, f"{self.root}/directory/{name}/_SUCCESS"):
                return Directory.from_json(self.spark.read.text(f"{self.root}/directory/{name}").first()[0])
        return Directory(0, self.buckets, {}, {})

    def _bucket(self, buckets: int) -> Column:
        """The bucket of a row in a table of so many: the hash modulo the next power of two, or, where
        that bucket does not exist yet, the bucket that will split into it."""
        whole = 1 << buckets.bit_length()
        place = F.pmod(F.xxhash64(F.col(self.key)), F.lit(whole))
        return F.when(place < buckets, place).otherwise(place % (whole // 2)).cast("int")

    def _read(self, directory: Directory, buckets: Iterable[int]) -> DataFrame | None:
        paths = [f"{self.root}/version={directory.versions[b]:08d}/{self.BUCKET}={b}" for b in sorted(buckets) if b in directory.versions]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        directory = self._directory()
        return self._read(directory, directory.versions)

    def _touched(self, directory: Directory, batch: DataFrame) -> dict[int, int]:
        """The batch's rows per bucket; one entry per bucket at most reaches Spark's driver."""
        return {r[0]: r[1] for r in batch.groupBy(self._bucket(directory.buckets)).count().collect()}

    def read_near(self, batch: DataFrame) -> DataFrame | None:
        """The current rows of the buckets that hold the batch's keys."""
        directory = self._directory()
        return self._read(directory, self._touched(directory, batch))

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` and commit the touched buckets as the next version; returns it."""
        old = self._directory()
        touched = self._touched(old, batch)
        most_rows = sum(old.rows.values()) + sum(touched.values())
        buckets = max(old.buckets, -(-most_rows // self.rows_per_bucket))
        read = {*touched, *(old.holder(b) for b in range(old.buckets, buckets))}
        current = self._read(old, read)
        merged = merge_latest(current, batch if current is None else batch.select(*current.columns), self.key, self.order_by)
        version = old.version + 1
        path = f"{self.root}/version={version:08d}"
        merged.withColumn(self.BUCKET, self._bucket(buckets)).repartition(self.BUCKET).write.mode("overwrite").partitionBy(self.BUCKET).parquet(path)
        written = {}
        if any(n.startswith(self.BUCKET) for n in list_dir_names(self.spark, path)):
            written = {r[0]: r[1] for r in self.spark.read.parquet(path).groupBy(self.BUCKET).count().collect()}
        kept = {b for b in old.versions if b not in read}
        new = Directory(version, buckets, {b: old.versions[b] for b in kept} | dict.fromkeys(written, version), {b: old.rows[b] for b in kept} | written)
        text = local_frame(self.spark, [(new.to_json(),)], T.StructType([T.StructField("value", T.StringType())]))
        text.coalesce(1).write.mode("overwrite").text(f"{self.root}/directory/{version:08d}")
        return version


@dataclass(frozen=True)
class Directory:
    """Where a ``CurrentTable`` keeps its buckets: the version and the number of rows of each that is not empty."""

    version: int
    buckets: int
    versions: dict[int, int]
    rows: dict[int, int]

    def holder(self, bucket: int) -> int:
        """The bucket that holds the rows of one that a split is yet to make."""
        while bucket >= self.buckets:
            bucket -= 1 << (bucket.bit_length() - 1)
        return bucket

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "buckets": self.buckets, "held": [[b, v, self.rows[b]] for b, v in self.versions.items()]})

    @staticmethod
    def from_json(text: str) -> Directory:
        d = json.loads(text)
        return Directory(d["version"], d["buckets"], {b: v for b, v, _ in d["held"]}, {b: n for b, _, n in d["held"]})

"""Ordered heads, repeatable samples and per-group samples.

Randomness comes from a seeded hash of each row's content or key, never from the position of a
row in a partition, so the same seed gives the same rows however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given ascending order with their ``rank`` (1 to n).

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n`` rows and only those
    meet in the final merge."""
    top = df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    # Ranks the at most n rows that survived the limit.
    w = Window.orderBy(*[F.col(c).asc() for c in order_by])
    return top.withColumn("rank", F.row_number().over(w))


def row_hash(seed: int, cols: Sequence[str]):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn without replacement (all rows when there are fewer), each equally
    likely, repeatable under ``seed``. A top-k over a seeded hash of the row's content."""
    cols = df.columns
    h = row_hash(seed, cols)
    return df.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h")


def sample_by_group(
    df: DataFrame, groups: Sequence[str], key: str, n: int, seed: int
) -> DataFrame:
    """Up to ``n`` rows per group, each row of a group equally likely, repeatable under
    ``seed``; ordered by a seeded hash of ``key``.

    The ``row_number() <= n`` filter is planned with a group limit on both sides of the
    shuffle, so each task sends at most ``n`` rows per group and a group holding a third of
    the table costs no more on the wire than a small one."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(*groups).orderBy(h, F.col(key))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")

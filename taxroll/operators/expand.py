"""Expanding a row into many identical copies without piling them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies of one row produced by a single task.
COPIES_PER_TASK = 10_000


def repeat_rows(df: DataFrame, count: str, key: str, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row repeated ``count`` times (0 or less gives no row); ``count`` is dropped.

    Copies are generated in chunks of at most ``copies_per_task``. The first chunk of every row
    is expanded where it is; further chunks (only rows with very many copies have them) are
    redistributed by ``(key, chunk)`` first, so a row wanting millions of copies is expanded by
    many tasks."""
    cols = [c for c in df.columns if c != count]
    chunked = df.where(F.col(count) > 0).select(
        *cols, count,
        F.explode(F.sequence(F.lit(0),
                             F.ceil(F.col(count) / F.lit(copies_per_task)).cast("int") - 1)).alias("_chunk"),
    ).withColumn("_size", F.least(F.lit(copies_per_task),
                                  F.col(count) - F.col("_chunk") * copies_per_task).cast("int"))
    first = chunked.where(F.col("_chunk") == 0)
    rest = chunked.where(F.col("_chunk") > 0).repartition(key, "_chunk")
    return first.unionByName(rest).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_copy")
    ).select(*cols)

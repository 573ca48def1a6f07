"""Join helpers that keep skewed keys and small lookup sides under control."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Largest number of rows a computed side may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` when there are at most ``max_rows`` of them, else None.

    Reads at most ``max_rows + 1`` rows, so the driver never receives an unbounded result."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


# Values (array elements counted one by one) up to which a driver-side table is written as
# literals in the plan; beyond it Arrow batches carry it to the JVM, since planning a large
# literal takes far longer than shipping the same values as a batch.
LITERAL_VALUE_LIMIT = 200


def local_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame over a small list of rows held by the driver.

    Small lists become literals in the plan and larger ones travel as Arrow batches; neither
    way starts Python workers on the executors, as a DataFrame over a Python list would."""
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    values = sum(len(v) if isinstance(v, (list, tuple)) else 1 for r in rows for v in r)
    if values <= LITERAL_VALUE_LIMIT:
        structs = [
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields, strict=True)])
            for r in rows
        ]
        return spark.range(1).select(F.inline(F.array(*structs)))
    arrow = to_arrow_schema(schema)
    columns = [pa.array(values, f.type) for values, f in zip(zip(*rows, strict=True), arrow, strict=True)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), schema)


def join_with_nulls(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null. The result has each key once, from ``left``."""
    renamed = {k: f"_right_{k}" for k in on}
    same = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), reduce(and_, same), how).drop(*renamed.values())


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to a computed side that is usually small (one row per group, a lookup).

    The small side is counted first. Within ``max_rows`` it becomes a local relation that is
    broadcast, so the big side is never shuffled and a hot key on it costs nothing. Beyond the
    limit the join falls back to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    rows = collect_bounded(small, max_rows)
    if rows is not None:
        local = local_frame(big.sparkSession, rows, small.schema)
        return big.join(F.broadcast(local), on, how)
    return big.join(small, on, how)

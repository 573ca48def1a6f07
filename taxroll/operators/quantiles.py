"""Exact and approximate percentiles that scale to groups of any size.

``F.percentile`` keeps every value of a group in one aggregation buffer, so a county holding a
third of a 100 TB roll would have to fit in one task's memory. ``exact_percentiles`` gives the
same numbers (linear interpolation at position ``(n - 1) * p`` of the sorted values, as NumPy
and ``F.percentile`` do) by counting twice in narrowing ranges, for ten values as for ten billion:

1. An approximate sketch of each group, merged map-side, gives a value just below and one just above
   each wanted rank.
2. All rows are counted by range: those between two brackets as one number, those inside a bracket, a
   few in ten thousand, by value. Running totals of these counts are exact ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import col, edges_below
from taxroll.operators.joins import collect_bounded, join_with_nulls, local_frame, BROADCAST_ROW_LIMIT

DEFAULT_ACCURACY = 100_000
# Brackets that a value is compared with one by one. Code for many more is too long for the JVM to compile; a binary search takes over.
MOST_COMPARISONS = 40
_ALL = "_all_rows"


def _valid(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def _check_inputs(probs: Sequence[float]) -> list[float]:
    probs = [float(p) for p in probs]
    if not probs:
        raise ValueError("exact_percentiles needs at least one probability")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} is outside [0, 1]")
    return probs


def _brackets(base: DataFrame, keys: list[str], probs: list[float], accuracy: int) -> DataFrame:
    """Per group the arrays ``_lo`` and ``_hi``: values at most one rank above, and at most one below, each
    wanted one."""
    # The sketch is off by at most n / accuracy ranks.
    margin = 2.0 / accuracy
    bounds = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]
    m = len(probs)
    sketch = base.groupBy(*keys).agg(F.percentile_approx("_v", bounds, accuracy).alias("_q"))
    return sketch.select(*keys, F.slice("_q", 1, m).alias("_lo"), F.slice("_q", m + 1, m).alias("_hi"))


def _counted_ranges(bracketed: DataFrame, keys: list[str], m: int) -> DataFrame:
    """Consecutive ranges of each group's values with their least and greatest value, and the ranks ``_start``
    up to, not including, ``_end`` that they hold. Inside a bracket each value is a range of its own.

    ``_lo`` and ``_hi`` must be in ascending order."""
    v, hi = F.col("_v"), F.col("_hi")
    passed = reduce(add, [(v > hi[i]).cast("int") for i in range(m)]) if m <= MOST_COMPARISONS else edges_below(hi, v, m)
    # Of the brackets that end at the value or later, the first begins first.
    inside = F.get("_lo", F.col("_passed")) <= v
    ranges = bracketed.select(*keys, "_v", "_lo", passed.alias("_passed")).groupBy(
        *keys, "_passed", F.when(inside, v).alias("_each")
    ).agg(F.count("*").alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_greatest"))
    group = Window.partitionBy(*keys)
    end = F.sum("_c").over(group.orderBy("_least").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranges.withColumns({"_end": end, "_n": F.sum("_c").over(group)}).withColumn("_start", F.col("_end") - F.col("_c"))


def _value_at(rank: Column) -> Column:
    """The value at ``rank`` (from 0) where this range holds it, else null."""
    value = F.when(rank == F.col("_start"), F.col("_least")).when(
        (rank == F.col("_end") - 1) | (F.col("_least") == F.col("_greatest")), F.col("_greatest")
    ).otherwise(F.raise_error(F.lit("percentile_approx exceeded its error bound")).cast("double"))
    return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), value))


def exact_percentiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    max_groups: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``by``.

    Returns one row per group with at least one non-null value and per probability:
    ``(*by, p, value)``. Nulls and NaN are ignored. ``value`` is interpolated linearly between
    the order statistics around position ``(n - 1) * p``.

    The groups' brackets are sent to all tasks while there are at most ``max_groups``, and
    joined by a shuffle otherwise. ``accuracy`` sets how narrow the brackets are; results do not depend on it."""
    probs, by = _check_inputs(probs), list(by)
    keys = by or [_ALL]
    base = df.select(*by, (col(value).cast("double") + 0.0).alias("_v")).where(_valid(F.col("_v")))
    if not by:
        base = base.withColumn(_ALL, F.lit(0))
    brackets = _brackets(base, keys, sorted(probs), accuracy)
    if by:
        rows = collect_bounded(brackets, max_groups)
        if rows is not None:
            brackets = F.broadcast(local_frame(df.sparkSession, rows, brackets.schema))
        bracketed = join_with_nulls(base, brackets, keys)
    else:
        row = brackets.first()
        if row is None:
            return local_frame(df.sparkSession, [], T.StructType([T.StructField("p", T.DoubleType()), T.StructField("value", T.DoubleType())]))
        bracketed = base.withColumns({c: F.array(*[F.lit(x) for x in row[c]]) for c in ("_lo", "_hi")})
    ranges = _counted_ranges(bracketed, keys, len(probs))
    wanted = ranges.withColumn("p", F.explode(F.array(*[F.lit(p) for p in probs]))).withColumn("_at", (F.col("_n") - 1) * F.col("p"))
    wanted = wanted.where((F.col("_start") <= F.ceil("_at")) & (F.floor("_at") < F.col("_end")))
    a, b, part = F.col("_a"), F.col("_b"), F.col("_at") - F.floor("_at")
    result = wanted.groupBy(*keys, "p", "_at").agg(
        _value_at(F.floor("_at")).alias("_a"), _value_at(F.ceil("_at")).alias("_b")
    ).select(*by, "p", F.when(part == 0, a).otherwise(a + (b - a) * part).alias("value"))
    rows = collect_bounded(result, max_groups * len(probs))
    return result if rows is None else local_frame(df.sparkSession, rows, result.schema)


def exact_percentile_columns(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact percentiles as one row per group with one column per probability."""
    long = exact_percentiles(df, value, probs, by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(n)
            for p, n in zip(probs, names, strict=True)]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def approx_percentiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    relative_rank_error: float = 0.01,
) -> DataFrame:
    """Approximate percentiles whose rank is within ``relative_rank_error * n`` of ``p * n``.

    Each result is a value that occurs in the data. One mergeable sketch per group, built
    map-side, so the cost is one pass and memory does not grow with the group size."""
    accuracy = max(int(math.ceil(1.0 / relative_rank_error)) * 4, 100)
    v = col(value).cast("double")
    probs = [float(p) for p in probs]
    agg = (
        df.select(*by, v.alias("_v"))
        .where(_valid(F.col("_v")))
        .groupBy(*by)
        .agg(F.percentile_approx("_v", probs, accuracy).alias("_q"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*by, F.inline(pairs))

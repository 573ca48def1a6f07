"""Interquartile outlier fences and sequential trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll.operators.quantiles import exact_percentiles


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences of each column over its own non-null values, columns independent of each other.

    ``q1``, ``q3`` are linear-interpolated quartiles; ``lower = max(q1 - k*IQR, 0)`` and
    ``upper = min(q3 + k*IQR, max)``. One plan for all columns: the columns are unpivoted and
    the percentiles computed per column name."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
        ).alias("_kv")
    ).select("_kv.column", "_kv.value")
    q = exact_percentiles(long, "value", [0.25, 0.75, 1.0], by=["column"])
    wide = q.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
        F.max(F.when(F.col("p") == 1.0, F.col("value"))).alias("max"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        "column",
        "q1",
        "q3",
        F.greatest(F.col("q1") - F.lit(k) * iqr, F.lit(0.0)).alias("lower"),
        F.least(F.col("q3") + F.lit(k) * iqr, F.col("max")).alias("upper"),
    )


def _column_fences(df: DataFrame, column: str, k: float) -> tuple | None:
    """(q1, q3, lower, upper) of one column over ``df``, or None when it has no values; the
    same arithmetic as ``iqr_fences``, finished on the three collected numbers."""
    values = {r["p"]: r["value"] for r in exact_percentiles(
        df.select(F.col(column).cast("double").alias("_x")), "_x", [0.25, 0.75, 1.0]).collect()}
    if not values:
        return None
    q1, q3, top = values[0.25], values[0.75], values[1.0]
    iqr = q3 - q1
    return q1, q3, max(q1 - k * iqr, 0.0), min(q3 + k * iqr, top)


def trim_outliers(
    df: DataFrame,
    columns: Sequence[str],
    both_sides: bool = False,
    k: float = 1.5,
) -> tuple[DataFrame, list[tuple]]:
    """Trim columns one at a time, each fence computed over the rows that survived the
    previous columns; the order of ``columns`` therefore matters.

    With ``both_sides`` False a row stays when ``0 < value <= upper``; with True when
    ``lower < value <= upper``. Nulls always leave. Returns the surviving rows and, per column
    in trim order, ``(column, q1, q3, lower, upper)``.

    Each fence is one small aggregate whose single result row comes back to the driver as
    literals, so the filters stack up on the input scan without joining aggregates back into a
    plan that would double in size per column. Callers should pass a materialized input.
    """
    fences = []
    out = df
    for c in columns:
        f = _column_fences(out, c, k)
        if f is None:
            fences.append((c, None, None, None, None))
            out = out.where(F.lit(False))
            continue
        q1, q3, lower, upper = f
        fences.append((c, q1, q3, lower, upper))
        low = F.lit(float(lower)) if both_sides else F.lit(0.0)
        out = out.where((F.col(c) > low) & (F.col(c) <= F.lit(float(upper))))
    return out, fences

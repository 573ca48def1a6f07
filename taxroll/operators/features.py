"""Feature preparation: min-max scaling and indicators, both fitted to training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import flag
from taxroll.operators.joins import local_frame


@dataclass(frozen=True)
class MinMaxScaling:
    """Fitted min-max scaling: ``(x - min) / (max - min)``, a zero range dividing by 1, no
    clipping, so rows outside the fitted range scale outside 0 to 1."""

    columns: tuple[str, ...]
    mins: tuple[float, ...]
    maxs: tuple[float, ...]

    def expression(self, column: str, source: Column | None = None) -> Column:
        i = self.columns.index(column)
        lo, hi = self.mins[i], self.maxs[i]
        rng = hi - lo
        x = F.col(column) if source is None else source
        return (x - F.lit(lo)) / F.lit(rng if rng != 0 else 1.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.expression(c) for c in self.columns})


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
    """Fit on ``df`` (the training rows): one aggregate, one row back to the driver."""
    row = df.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(columns)]).collect()[0]
    mins = tuple(float(row[f"_lo{i}"]) for i in range(len(columns)))
    maxs = tuple(float(row[f"_hi{i}"]) for i in range(len(columns)))
    return MinMaxScaling(tuple(columns), mins, maxs)


def fit_levels(df: DataFrame, column: str) -> list[str]:
    """The distinct non-null values of a text column in code-point order, learned from ``df``."""
    return df.agg(F.sort_array(F.collect_set(column))).first()[0]


def save_levels(spark: SparkSession, levels: Sequence[str], path: str) -> None:
    """Store fitted levels, so that later rows are encoded the same way."""
    schema = T.StructType([T.StructField("levels", T.ArrayType(T.StringType()))])
    local_frame(spark, [(list(levels),)], schema).write.parquet(path)


def load_levels(spark: SparkSession, path: str) -> list[str]:
    return spark.read.parquet(path).where(F.col("levels").isNotNull()).first()[0]


def one_hot(column: str, levels: Sequence[str]) -> Column:
    """One number per level: 1 where ``column`` equals it, else 0. A null or unknown value gives
    only zeros."""
    return F.array(*[flag(F.col(column) == F.lit(level)) for level in levels]).cast("array<int>")

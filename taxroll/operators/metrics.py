"""Residuals and error measures of predictions against a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def residuals(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """Add ``residual = yhat - y`` and ``baseline_residual = mean(y) - y``, the mean taken
    over the rows passed in (one aggregate, brought back as a literal)."""
    mean = df.agg(F.avg(y)).collect()[0][0]
    return df.withColumns({
        "residual": F.col(yhat) - F.col(y),
        "baseline_residual": F.lit(mean).cast("double") - F.col(y),
    })


def regression_errors(df: DataFrame, y: str, yhat: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, SSE, MSE, RMSE, ESS (about the group's mean label), TSS, ``r2 = ESS/TSS``
    and ``r2_standard = 1 - SSE/TSS``; both null when TSS is 0. One aggregate; the sums about
    the mean come from Spark's stable variance aggregates."""
    err = F.col(yhat) - F.col(y)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(yhat).alias("_vyhat"),
        F.avg(y).alias("_my"),
        F.avg(yhat).alias("_myhat"),
    )
    n = F.col("n").cast("double")
    tss = n * F.col("_vy")
    ess = n * (F.col("_vyhat") + (F.col("_myhat") - F.col("_my")) * (F.col("_myhat") - F.col("_my")))
    return agg.select(
        *by, "n", "sse", (F.col("sse") / n).alias("mse"), F.sqrt(F.col("sse") / n).alias("rmse"),
        ess.alias("ess"), tss.alias("tss"),
        F.when(tss != 0, ess / tss).alias("r2"),
        F.when(tss != 0, F.lit(1.0) - F.col("sse") / tss).alias("r2_standard"),
    )


def rmse_by(df: DataFrame, y: str, yhat: str, by: Sequence[str]) -> DataFrame:
    err = F.col(yhat) - F.col(y)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def constant_errors(df: DataFrame, y: str, constant: float, by: Sequence[str]) -> DataFrame:
    """n, the constant, SSE, MSE and RMSE of predicting ``constant`` for every row."""
    err = F.lit(constant) - F.col(y)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"))
    n = F.col("n").cast("double")
    return agg.select(*by, "n", F.lit(constant).cast("double").alias("baseline"), "sse",
                      (F.col("sse") / n).alias("mse"), F.sqrt(F.col("sse") / n).alias("rmse"))


def verdict(model_rmse, baseline_rmse, tolerance: float = 1e-9):
    """'model' when the model's RMSE is lower, 'baseline' when higher, 'tie' when equal within
    a relative tolerance."""
    close = F.abs(model_rmse - baseline_rmse) <= F.lit(tolerance) * F.greatest(
        F.abs(model_rmse), F.abs(baseline_rmse))
    return (F.when(close, F.lit("tie"))
            .when(model_rmse < baseline_rmse, F.lit("model"))
            .otherwise(F.lit("baseline")))

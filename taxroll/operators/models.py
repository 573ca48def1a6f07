"""Regression models fitted on Spark.

Least squares is fitted from sufficient statistics: one aggregate pass computes the count,
means and all pairwise covariances of the features and the label (Spark's co-moment
aggregates are numerically stable and merge map-side), and the small normal equations are
solved on the driver. Rank-deficient designs get the minimum-norm solution, with the intercept
left out of the norm. Recursive feature elimination reuses the same statistics, so every round
costs no further pass over the data.

The Poisson model is MLlib's generalized linear model with a log link, fitted by iteratively
reweighted least squares, one distributed pass per iteration.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative size below which a direction of the normal equations counts as singular.
SINGULAR_TOLERANCE = 1e-10


@dataclass(frozen=True)
class MomentStatistics:
    """Count, means and population covariance matrix of ``names`` (features then label)."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)


def moment_statistics(df: DataFrame, features: Sequence[str], label: str) -> MomentStatistics:
    """One aggregate over the rows where every feature and the label are present."""
    names = (*features, label)
    present = None
    for c in names:
        cond = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        present = cond if present is None else present & cond
    data = df.where(present).select(*[F.col(c).cast("double").alias(c) for c in names])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(names)]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    aggs += [F.covar_pop(names[i], names[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    row = data.agg(*aggs).collect()[0]
    k = len(names)
    n = int(row["_n"])
    means = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else np.nan for i in range(k)])
    cov = np.zeros((k, k))
    for i, j in pairs:
        v = row[f"_c{i}_{j}"]
        cov[i, j] = cov[j, i] = v if v is not None else np.nan
    return MomentStatistics(tuple(names), n, means, cov)


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(coefficient * feature)``, optionally through an exponential link."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    link: str = "identity"

    def linear_predictor(self, columns: dict[str, Column] | None = None) -> Column:
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients, strict=True):
            x = columns[name] if columns and name in columns else F.col(name)
            expr = expr + F.lit(coef) * x
        return expr

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        eta = self.linear_predictor(columns)
        return F.exp(eta) if self.link == "log" else eta

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.features, self.coefficients, strict=True)]

    def to_json(self) -> str:
        return json.dumps({"features": list(self.features), "intercept": self.intercept,
                           "coefficients": list(self.coefficients), "link": self.link})

    @staticmethod
    def from_json(text: str) -> LinearModel:
        d = json.loads(text)
        return LinearModel(tuple(d["features"]), float(d["intercept"]),
                           tuple(float(c) for c in d["coefficients"]), d["link"])


def least_squares(stats: MomentStatistics, features: Sequence[str], label: str) -> LinearModel:
    """Least squares with an intercept from moment statistics; the minimum-norm solution when
    the design is singular (the intercept is not part of the norm)."""
    idx = [stats.index(f) for f in features]
    y = stats.index(label)
    sxx = stats.cov[np.ix_(idx, idx)] * stats.n
    sxy = stats.cov[idx, y] * stats.n
    if len(idx) == 0:
        return LinearModel((), float(stats.means[y]), ())
    beta = np.linalg.pinv(sxx, rcond=SINGULAR_TOLERANCE, hermitian=True) @ sxy
    intercept = float(stats.means[y] - stats.means[idx] @ beta)
    return LinearModel(tuple(features), intercept, tuple(float(b) for b in beta))


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    return least_squares(moment_statistics(df, features, label), features, label)


def fit_poisson(df: DataFrame, features: Sequence[str], label: str,
                max_iter: int = 100, tol: float = 1e-10) -> LinearModel:
    """Unpenalized Poisson regression with log link and intercept; the label may be any
    non-negative number. MLlib's IRLS solver runs one aggregate per iteration."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="skip").transform(
        df.where(F.col(label).isNotNull()).select(*features, F.col(label).cast("double").alias(label)))
    glm = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.0, linkPower=0.0, fitIntercept=True, regParam=0.0,
        maxIter=max_iter, tol=tol, featuresCol="_features", labelCol=label)
    # Each solver iteration is a pass over the rows: keep them cached for the fit.
    assembled = assembled.persist()
    try:
        fitted = glm.fit(assembled)
    finally:
        assembled.unpersist()
    return LinearModel(tuple(features), float(fitted.intercept),
                       tuple(float(c) for c in fitted.coefficients), link="log")


def terms_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    from taxroll.operators.joins import local_frame

    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return local_frame(spark, model.terms(), schema)

"""Tail probabilities of test statistics, from the Commons Math library that ships with Spark.

Each is the last step of a test whose sums Spark has computed: one number on the driver, in an
active session."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import SparkSession


def _special():
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3.special


def student_t_two_sided(t: float, df: float) -> float:
    """Probability that a Student t variable with ``df`` degrees of freedom lies beyond ``|t|``."""
    if math.isinf(t):
        return 0.0
    return _special().Beta.regularizedBeta(float(df / (df + t * t)), df / 2.0, 0.5)


def f_upper(f: float, df1: float, df2: float) -> float:
    """Probability that an F variable with ``df1`` and ``df2`` degrees of freedom exceeds ``f``."""
    return _special().Beta.regularizedBeta(float(df2 / (df2 + df1 * f)), df2 / 2.0, df1 / 2.0)


def chi_square_upper(statistic: float, dof: int) -> float:
    """Probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    return _special().Gamma.regularizedGammaQ(dof / 2.0, statistic / 2.0)


def normal_two_sided(z: float) -> float:
    """Probability that a standard normal variable lies beyond ``|z|``; 1 for a negative ``z``."""
    return math.erfc(max(z, 0.0) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)

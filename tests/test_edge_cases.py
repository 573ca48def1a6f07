"""Operators on empty inputs, all-null columns, constant columns and tiny samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxroll.operators import distributions as D
from taxroll.operators import inference as I
from taxroll.operators import profile as P
from taxroll.operators.outliers import trim_outliers


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "g string, x double, t int")
    assert D.histogram(empty, "x", bins=5).count() == 0
    assert D.histogram(empty, "x", bins=5, by=["g"]).count() == 0
    assert trim_outliers(empty, ["x"])[0].count() == 0
    assert P.crosstab(empty, "g", "t").count() == 0
    assert D.kernel_density(empty, "x", ["g"]).count() == 0
    described = P.describe_numeric(empty, ["x"]).collect()
    assert described == [] or described[0]["count"] == 0


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 2.0, 1.0), (None, 2.0, 2.0), (None, 2.0, 3.0)],
                               "a double, b double, c double")
    rows = {r.column: r for r in P.describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None and rows["a"].q50 is None
    assert rows["b"]["count"] == 3 and rows["b"].std == 0.0 and rows["b"].q25 == 2.0
    corr = {(r.x, r.y): (r.n, r.r) for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("b", "a")] == (0, None)
    assert corr[("c", "b")] == (3, None)
    counts = {r.column: r.distinct for r in P.distinct_counts(df).collect()}
    assert counts == {"a": 0, "b": 1, "c": 3}
    profile = {r.column: (r.rows, r.non_null, r.nulls) for r in P.profile_table(df).collect()}
    assert profile["a"] == (3, 0, 3)


def test_tiny_samples_in_tests(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    r = I.pearson_test(df, "x", "y").collect()[0]
    assert r.n == 2 and r.p is None and r.reject is None
    one = spark.createDataFrame([(1, 5.0), (2, 6.0)], "g int, v double")
    w = I.welch_t_test(one, "v", F.col("g") == 1, F.col("g") == 2).collect()[0]
    assert w.n1 == 1 and w.t is None
    trend = D.trend_lines(spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double"),
                          ["x"], "y").collect()[0]
    assert trend.slope is None and trend.s is None


def test_single_level_chi_square(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1)], "c string, target int")
    r = I.chi_square_test(df, ["c"], "target").collect()[0]
    assert (r.dof, r.statistic, r.p, r.reject) == (0, 0.0, 1.0, False)

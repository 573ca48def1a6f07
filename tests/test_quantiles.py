"""Exact and approximate percentiles against NumPy, for groups of one value up to a million."""

from __future__ import annotations

import numpy as np
import pytest

from taxroll.operators.quantiles import approx_percentiles, exact_percentiles

PROBS = [0.0, 0.1234, 0.25, 0.5, 0.75, 0.9, 1.0]


def _frame(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def _groups():
    rng = np.random.default_rng(7)
    return {
        "ties": list(rng.integers(0, 20, 700)),
        "normal": list(rng.normal(0, 1, 500)),
        "single": [3.5],
        "with_nulls": [1.0, None, 2.0, float("nan"), 4.0],
    }


@pytest.mark.parametrize("accuracy", [100_000, 20, 3])
def test_exact_percentiles_match_numpy(spark, accuracy):
    groups = _groups()
    df = _frame(spark, groups)
    got = {(r.g, r.p): r.value for r in exact_percentiles(df, "v", PROBS, by=["g"], accuracy=accuracy).collect()}
    for g, vals in groups.items():
        arr = np.array([v for v in vals if v is not None and not np.isnan(v)], dtype=float)
        for p in PROBS:
            assert got[(g, p)] == pytest.approx(float(np.percentile(arr, p * 100)), rel=1e-12, abs=1e-12)


def test_exact_percentiles_without_groups(spark):
    x = [0, 1, 4, 10, 10, 11, 12, 13, 14, 14, 15, 20, 100]
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = {r.p: r.value for r in exact_percentiles(df, "v", [0.25, 0.75]).collect()}
    assert got == {0.25: 10.0, 0.75: 14.0}
    quartiles = {r.p: r.value for r in exact_percentiles(
        spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double"), "v", [0.25, 0.5, 0.75], accuracy=2).collect()}
    assert quartiles == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_exact_percentiles_empty_input(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(df, "v", [0.5]).collect() == []


def test_approx_percentiles_rank_bound(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(100.0, 5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    srt = np.sort(vals)
    n = len(srt)
    for r in approx_percentiles(df, "v", [0.25, 0.5, 0.75], relative_rank_error=0.01).collect():
        assert r.value in set(vals)
        rank = int(np.searchsorted(srt, r.value)) + 1
        assert abs(rank - r.p * n) <= 0.01 * n


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1_000_000])
def test_all_sizes_take_the_same_way(spark, n):
    """Skewed values and values with many ties, with ranks near both ends."""
    from pyspark.sql import functions as F

    df = spark.range(n).select((F.pow(F.rand(5), 3) * 1e6).alias("v"), F.floor(F.rand(6) * 1000).alias("t")).persist()
    pdf = df.toPandas()
    probs = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.99, 1.0]
    for column in ("v", "t"):
        got = {r.p: r.value for r in exact_percentiles(df, column, probs).collect()}
        for p in probs:
            assert got[p] == pytest.approx(float(np.percentile(pdf[column].to_numpy(), p * 100)), rel=1e-12, abs=0)
    df.unpersist()


def test_a_large_group_is_not_counted_by_value(spark):
    """Of 400,000 different values only those near the wanted ranks are told apart."""
    from taxroll.operators import quantiles
    from pyspark.sql import functions as F

    base = spark.range(400_000).select(F.lit(0).alias("g"), F.rand(1).alias("_v"))
    brackets = quantiles._brackets(base, ["g"], [0.25, 0.5, 0.75], quantiles.DEFAULT_ACCURACY)
    assert quantiles._counted_ranges(base.join(brackets, "g"), ["g"], 3).count() < 200


@pytest.mark.parametrize("n", [5, 3000])
def test_many_probabilities_in_any_order(spark, n):
    """Their brackets are searched, not compared one by one, so the plan does not grow with them."""
    from taxroll.operators import quantiles

    rng = np.random.default_rng(11)
    groups = {"ties": list(rng.integers(-3, 4, n)), "spread": list(rng.normal(0, 1, n)), None: [0.0, -0.0, float("inf"), None]}
    probs = list(rng.permutation([i / 60 for i in range(61)]))
    df = _frame(spark, groups)
    got = {(r.g, r.p): r.value for r in exact_percentiles(df, "v", probs, by=["g"]).collect()}
    for g in ("ties", "spread"):
        assert [got[(g, p)] for p in probs] == pytest.approx(list(np.quantile(groups[g], probs)), rel=1e-9, abs=1e-12)
    assert (got[(None, 0.0)], got[(None, 0.5)], got[(None, 1.0)]) == (0.0, 0.0, float("inf"))

    base = df.withColumnRenamed("v", "_v")
    ranges = quantiles._counted_ranges(base.join(quantiles._brackets(base, ["g"], sorted(probs), 1000), "g"), ["g"], len(probs))
    assert ranges._jdf.queryExecution().optimizedPlan().toString().count("_hi") < len(probs)

"""Small exact cases of the operators, worked by hand or with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators import distributions as D
from taxroll.operators import inference as I
from taxroll.operators import metrics as M
from taxroll.operators import models as MO
from taxroll.operators import profile as P
from taxroll.operators import selection as S
from taxroll.operators.cleaning import blank_strings_to_null
from taxroll.session import new_table_path
from taxroll.operators.features import fit_levels, fit_min_max, load_levels, one_hot, save_levels
from taxroll.operators.outliers import iqr_fences, trim_outliers
from taxroll.plans.properties import clean_properties

X = [0, 1, 4, 10, 10, 11, 12, 13, 14, 14, 15, 20, 100]
A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10, 12]


def col_frame(spark, values, name="x"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


def test_clean_properties_rules(spark):
    # Made-up parcel rows for the test: duplicates, a missing tax, a zero value, odd codes.
    base = dict(bedroomcnt=3.0, bathroomcnt=2.0, calculatedfinishedsquarefeet=1500.0, yearbuilt=1970.0)
    rows = [
        (1, 200000.0, 2500.0, 6037.0), (1, 200000.0, 2500.0, 6037.0), (2, 200000.0, 2500.0, 6037.0),
        (3, 400000.0, None, 6059.0), (4, 0.0, 100.0, 6059.0), (5, 100000.0, 1000.0, 6111.0),
        (6, 100000.0, 1000.0, 6001.0), (7, 100000.0, 1000.0, 36111.0),
    ]
    data = [(base["bedroomcnt"], base["bathroomcnt"], base["calculatedfinishedsquarefeet"], v,
             base["yearbuilt"], t, f, pid) for pid, v, t, f in rows]
    extract = spark.createDataFrame(data, ", ".join(
        f"{c} {'bigint' if c == 'parcelid' else 'double'}" for c in presets.EXTRACT_COLUMNS))
    got = {r.parcelid: (r.state, r.county, r.tax_rate) for r in clean_properties(extract).collect()}
    assert got == {
        1: ("California", "Los Angeles", 1.25), 2: ("California", "Los Angeles", 1.25),
        4: ("California", "Orange", None), 5: ("California", "Ventura", 1.0),
        6: ("California", None, 1.0), 7: (None, "Ventura", 1.0),
    }
    assert clean_properties(extract).count() == 6


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), ("\t",), (" ",), (" a ",), (None,)], "s string")
    assert [r.s for r in blank_strings_to_null(df).collect()] == [None, None, None, " a ", None]


def test_iqr_fences_and_trims(spark):
    df = col_frame(spark, X)
    f = iqr_fences(df, ["x"]).collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper) == (10.0, 14.0, 4.0, 20.0)
    upper_only, _ = trim_outliers(df, ["x"], both_sides=False)
    assert upper_only.count() == 11
    both, _ = trim_outliers(df, ["x"], both_sides=True)
    assert both.count() == 9


def test_trim_order_matters(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 8.0), (100.0, 9.0)],
                               "a double, b double")
    assert trim_outliers(df, ["a", "b"])[0].count() == 4
    assert trim_outliers(df, ["b", "a"])[0].count() == 5


def test_trim_constant_column_removes_all_rows(spark):
    df = col_frame(spark, [5, 5, 5])
    assert trim_outliers(df, ["x"], both_sides=True)[0].count() == 0


def test_frequency_table(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    got = {r.c: (r["count"], r.percent) for r in P.frequency_table(df, "c").collect()}
    assert got == {"b": (2, 66.67), "a": (1, 33.33)}


def test_describe_numeric(spark):
    r = P.describe_numeric(col_frame(spark, X), ["x"]).collect()[0]
    assert r["count"] == 13
    assert r.mean == pytest.approx(17.230769, abs=1e-6)
    assert r.std == pytest.approx(25.508671, abs=1e-6)
    assert r.q50 == 12.0


def test_histogram_and_box(spark):
    df = col_frame(spark, X)
    counts = [r["count"] for r in D.histogram(df, "x", bins=10).orderBy("bin").collect()]
    assert counts == [3, 8, 1, 0, 0, 0, 0, 0, 0, 1]
    box = D.box_summary(df, ["x"]).collect()[0]
    assert (box.lower_whisker, box.upper_whisker, box.beyond) == (4.0, 20.0, 3)
    constant = D.histogram(col_frame(spark, [7, 7]), "x", bins=2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in constant] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    vals = rng.lognormal(10, 1, 2000)
    got = [r["count"] for r in D.histogram(col_frame(spark, vals), "x", bins=40).orderBy("bin").collect()]
    assert got == list(np.histogram(vals, bins=40)[0])


def test_trend_and_pearson(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(A, [2, 4, 5, 4, 5])], "x double, y double")
    t = D.trend_lines(df, ["x"], "y").collect()[0]
    assert t.slope == pytest.approx(0.6) and t.intercept == pytest.approx(2.2)
    p = I.pearson_test(df, "x", "y").collect()[0]
    assert p.r == pytest.approx(0.774597, abs=1e-6)
    assert p.t == pytest.approx(2.121320, abs=1e-6)
    assert p.p == pytest.approx(0.124027, abs=1e-6)
    assert p.reject is False


def test_welch(spark):
    df = spark.createDataFrame([(1, float(v)) for v in A] + [(2, float(v)) for v in B], "g int, v double")
    r = I.welch_t_test(df, "v", F.col("g") == 1, F.col("g") == 2, "less").collect()[0]
    assert r.t == pytest.approx(-2.376354, abs=1e-6)
    assert r.df == pytest.approx(6.972256, abs=1e-6)
    assert r.p == pytest.approx(0.049284, abs=1e-6)
    assert r.p_less == pytest.approx(0.024642, abs=1e-6) and r.reject
    g = I.welch_t_test(df, "v", F.col("g") == 1, F.col("g") == 2, "greater").collect()[0]
    assert not g.reject


def test_chi_square_with_yates(spark):
    cells = [("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("b", 1, 40)]
    rows = [(lv, t) for lv, t, n in cells for _ in range(n)]
    df = spark.createDataFrame(rows, "c string, target int")
    exp = {(r.level, r.target): r.expected for r in I.expected_frequencies(df, ["c"], "target").collect()}
    assert exp == {("a", 0): 12.0, ("a", 1): 18.0, ("b", 0): 28.0, ("b", 1): 42.0}
    r = I.chi_square_test(df, ["c"], "target").collect()[0]
    assert r.dof == 1
    assert r.statistic == pytest.approx(0.446429, abs=1e-6)
    assert r.p == pytest.approx(0.504036, abs=1e-6)


def test_mann_whitney_one_sided(spark):
    rows = [(float(x), 0) for x in range(1, 6)] + [(float(x), 1) for x in range(2, 13, 2)]
    found = I.mann_whitney_one_sided(spark.createDataFrame(rows, "m double, target int"), ["m"], "target").collect()
    assert [(r.alternative, r.u, round(r.z, 6), round(r.p, 6)) for r in found] == [
        ("less", 5.0, 1.742393, 0.04072), ("greater", 5.0, -1.925803, 0.972935)]
    alone = I.mann_whitney_one_sided(spark.createDataFrame(rows[:5], "m double, target int"), ["m"], "target").collect()
    assert [(r.z, r.p) for r in alone] == [(None, None)] * 2


def test_mann_whitney(spark):
    df = spark.createDataFrame([(0, float(v)) for v in A] + [(1, float(v)) for v in B], "target int, m double")
    r = I.mann_whitney_test(df, ["m"], "target").collect()[0]
    assert r.u == 5.0 and r.tie_term == 12.0
    assert r.z == pytest.approx(1.742393, abs=1e-6)
    assert r.p == pytest.approx(0.081440, abs=1e-6)


def test_min_max_and_one_hot(spark):
    fit = fit_min_max(col_frame(spark, [10, 20, 30]), ["x"])
    applied = [r.x for r in fit.transform(col_frame(spark, [0, 20, 40])).collect()]
    assert applied == [-0.5, 0.5, 1.5]
    const = fit_min_max(col_frame(spark, [5, 5]), ["x"])
    assert [r.x for r in const.transform(col_frame(spark, [5, 7])).collect()] == [0.0, 2.0]
    df = spark.createDataFrame([("a",), ("c",), (None,)], "county string")
    levels = fit_levels(spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "county string"), "county")
    path = new_table_path(spark, "levels_test")
    save_levels(spark, levels, path)
    assert load_levels(spark, path) == ["a", "b"]
    assert [r[0] for r in df.select(one_hot("county", levels)).collect()] == [[1, 0], [0, 0], [0, 0]]
    assert [r[0] for r in df.select(one_hot("county", [])).collect()] == [[], [], []]


def test_select_k_best_and_elimination(spark):
    rows = []
    for a in (0.0, 100.0):
        for b in (0.0, 1.0):
            for c in (0.0, 1.0):
                rows.append((a, b, c, 10 + 0.1 * a + 3 * b + c))
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    stats = MO.moment_statistics(df, ["a", "b", "c"], "y")
    kbest = S.select_k_best(stats, ["a", "b", "c"], "y", k=1)
    assert [round(r[3], 6) for r in kbest] == [60.0, 0.534653, 0.055046]
    assert [r[0] for r in kbest if r[4]] == ["a"]
    rfe = S.recursive_elimination(stats, ["a", "b", "c"], "y", k=1)
    assert [r[0] for r in rfe if r[3]] == ["b"]


def test_least_squares_minimum_norm_on_singular_design(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, 200)
    flag = (rng.uniform(0, 1, 200) < 0.4).astype(float)
    y = 3 + 2 * x + 5 * flag + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame([(float(a), float(f), float(1 - f), float(v)) for a, f, v in zip(x, flag, y)],
                               "x double, f double, g double, y double")
    model = MO.fit_least_squares(df, ["x", "f", "g"], "y")
    design = np.column_stack([x, flag, 1 - flag])
    centered = design - design.mean(axis=0)
    beta = np.linalg.pinv(centered) @ (y - y.mean())
    assert np.allclose(model.coefficients, beta, atol=1e-8)
    assert model.coefficients[1] == pytest.approx(-model.coefficients[2], rel=1e-8)


def test_poisson_matches_newton(spark):
    rng = np.random.default_rng(9)
    x = rng.uniform(0, 1, 400)
    y = np.exp(1.0 + 0.8 * x) * rng.uniform(0.8, 1.2, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    model = MO.fit_poisson(df, ["x"], "y")
    beta = np.zeros(2)
    design = np.column_stack([np.ones_like(x), x])
    beta[0] = math.log(y.mean())
    for _ in range(50):
        mu = np.exp(design @ beta)
        beta += np.linalg.solve(design.T @ (design * mu[:, None]), design.T @ (y - mu))
    assert model.intercept == pytest.approx(beta[0], abs=1e-6)
    assert model.coefficients[0] == pytest.approx(beta[1], abs=1e-6)


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (4.0, 5.0)], "y double, yhat double")
    res = [(r.residual, r.baseline_residual) for r in M.residuals(df, "y", "yhat").collect()]
    assert res == [(1.0, 1.5), (0.0, 0.5), (1.0, -0.5), (1.0, -1.5)]
    e = M.regression_errors(df, "y", "yhat").collect()[0]
    assert (e.sse, e.mse) == (3.0, 0.75)
    assert e.rmse == pytest.approx(0.866025, abs=1e-6)
    assert e.ess == pytest.approx(9.0) and e.tss == pytest.approx(5.0)
    assert e.r2 == pytest.approx(1.8) and e.r2_standard == pytest.approx(0.4)
    b = M.constant_errors(df, "y", 2.5, []).collect()[0]
    assert (b.sse, b.mse) == (5.0, 1.25) and b.rmse == pytest.approx(1.118034, abs=1e-6)


def test_crosstab_zero_cells_and_margins(spark):
    df = spark.createDataFrame([("x", 0), ("x", 0), ("y", 1), (None, 1)], "county string, target int")
    cells = {(r.county, r.target): r["count"] for r in P.crosstab(df, "county", "target").collect()}
    assert cells == {("x", 0): 2, ("x", 1): 0, ("y", 0): 0, ("y", 1): 1}
    margins = {(r.county, r.target): r["count"] for r in P.crosstab_margins(df, "county", "target").collect()}
    assert margins[("All", "All")] == 3 and margins[("x", "All")] == 2 and margins[("All", "1")] == 1


def test_letter_values_depths(spark):
    vals = list(range(1, 101))
    df = spark.createDataFrame([(0, float(v)) for v in vals], "target int, m double")
    rows = {r.depth: (r.lower, r.upper) for r in D.letter_values(df, ["m"], ["target"]).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    arr = np.array(vals, dtype=float)
    assert rows[0] == (50.5, 50.5)
    for d in (1, 2, 3):
        p = 2.0 ** -(d + 1)
        assert rows[d] == (pytest.approx(np.percentile(arr, 100 * p)), pytest.approx(np.percentile(arr, 100 * (1 - p))))


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 7.0]
    df = spark.createDataFrame([("g", v) for v in vals], "k string, v double")
    rows = D.kernel_density(df, "v", ["k"], points=5).orderBy("point").collect()
    arr = np.array(vals)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    grid = np.linspace(arr.min() - 2 * h, arr.max() + 2 * h, 5)
    expected = [np.exp(-0.5 * ((x - arr) / h) ** 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi)) for x in grid]
    assert [r.x for r in rows] == pytest.approx(list(grid))
    assert [r.density for r in rows] == pytest.approx(expected)


def test_distinct_and_value_counts_on_odd_text(spark):
    df = spark.createDataFrame([(0.0, "A"), (-0.0, "a"), (float("nan"), " a"), (None, None), (2.5, "A")],
                               "d double, s string")
    got = {r.column: r.distinct for r in P.distinct_counts(df).collect()}
    assert got == {"d": 2, "s": 3}
    vc = {(r.column, r.value): (r["count"], r.rank) for r in P.value_counts(df, ["d", "s"]).collect()}
    assert vc[("d", "0.0")] == (2, 1) and vc[("d", "2.5")] == (1, 2)
    assert vc[("s", "A")] == (2, 1) and vc[("s", " a")] == (1, 2) and vc[("s", "a")] == (1, 3)

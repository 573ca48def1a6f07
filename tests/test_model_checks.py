"""Value drivers, model checks and imputation against worked examples and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators.distributions import histogram_auto, kernel_density
from taxroll.operators.inference import distribution_shift, target_rate_by_category, welch_anova
from taxroll.operators.profile import crosstab
from taxroll.plans import delinquency, imputation, model_checks, properties, sales, valuation


def test_welch_anova(spark):
    groups = {"a": [1, 2, 3, 4, 5], "b": [2, 4, 6, 8, 10, 12], "c": [1, 3, 5, 9], "one": [7], "flat": [3, 3]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    row = welch_anova(df, "v", "g").first()
    assert (row.groups, row.df1, row.reject) == (3, 2, False)
    assert (row.f, row.df2, row.p) == pytest.approx((2.642003, 6.375660, 0.145974), abs=1e-6)
    assert tuple(welch_anova(df.where("g = 'a'"), "v", "g").first()) == (1, None, None, None, None, None)


def test_cut_search(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 60.0)], "x double, y double")
    rows = model_checks.cut_search(df, ["x"], "y").orderBy("cut").collect()
    assert [(r.cut, r.n_low, r.n_high, r.best) for r in rows] == [(2.0, 1, 2, False), (3.0, 2, 1, True)]
    assert [r.explained for r in rows] == pytest.approx([0.428571, 0.964286], abs=1e-6)
    flat = model_checks.cut_search(df.withColumn("y", F.lit(5.0)), ["x"], "y").collect()
    assert [(r.explained, r.best) for r in flat] == [(None, False)] * 2


def test_distribution_shift(spark):
    first = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    second = spark.createDataFrame([(3.0,), (4.0,), (5.0,), (None,)], "x double")
    row = distribution_shift(first, second, ["x"]).first()
    assert (row.n_first, row.n_second, row.ks, row.outside) == (4, 3, 0.5, 1)
    assert distribution_shift(first, first, ["x"]).first().ks == 0


def test_automatic_bins_per_group(spark):
    rng = np.random.default_rng(5)
    values = {"a": rng.normal(size=64), "b": rng.exponential(size=500), "same": np.full(4, 2.0)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    got = histogram_auto(df, ["v"], by=["g"]).toPandas()
    for g in ("a", "b"):
        v, width = values[g], np.ptp(values[g])
        q1, q3 = np.quantile(v, [0.25, 0.75])
        step = min(width / (np.log2(len(v)) + 1),
                   max(2 * (q3 - q1) / len(v) ** (1 / 3), width / (2 * np.sqrt(len(v)))))
        counts, _edges = np.histogram(v, bins=int(np.ceil(width / step)))
        assert got[got.g == g].sort_values("bin")["count"].tolist() == counts.tolist()
    assert got[got.g == "same"][["lo", "hi", "count"]].values.tolist() == [[1.5, 2.5, 4]]


def test_density_of_two_values(spark):
    got = kernel_density(spark.createDataFrame([("g", 0.0), ("g", 1.0)], "g string, v double"), "v", ["g"]).toPandas()
    h = np.std([0, 1], ddof=1) * 2 ** -0.2
    x = np.linspace(-2 * h, 1 + 2 * h, 100)
    kernels = np.exp(-0.5 * (x / h) ** 2) + np.exp(-0.5 * ((x - 1) / h) ** 2)
    got = got.sort_values("point")
    assert np.allclose(got.x, x) and np.allclose(got.density, kernels / (2 * h * np.sqrt(2 * np.pi)))


def test_cross_table_has_no_level_limit(spark):
    df = spark.range(1500).select(F.lit("r").alias("r"), F.col("id").alias("c"))
    assert crosstab(df, "r", "c").agg(F.count("*"), F.sum("count")).first() == (1500, 1500)


def test_target_rates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 0), (None, 1)], "c string, t int")
    got = {r.level: r for r in target_rate_by_category(df, ["c"], "t").collect()}
    assert (got["a"].n, got["a"].rate, got["a"].overall_rate) == (2, 0.5, pytest.approx(1 / 3))
    # The Wilson interval of one success in two trials.
    assert (got["a"].lower, got["a"].upper) == pytest.approx((0.094531, 0.905469), abs=1e-6)


def test_group_samples(spark, odd_dir):
    view = delinquency.view(spark, odd_dir).toPandas()
    view = view[view.county.notna()]
    sizes = view.groupby(["county", "target"]).size().clip(upper=100)
    means = view.groupby(["county", "target"]).tax_value.mean()
    got = delinquency.sample_by_group_job(spark, odd_dir).toPandas()
    assert got.groupby(["county", "target"]).size().equals(sizes)
    assert np.allclose(got.groupby(["county", "target"]).group_mean.first(), means, equal_nan=True)
    assert set(got.id) <= set(view.id)


def test_model_checks_agree_with_the_report(spark, tiny_dir):
    report = {(r.model, r.split): r.rmse for r in valuation.valuation_model_report_job(spark, tiny_dir).collect()}
    final = {s: report["glm_gaussian", s] for s in ("train", "validate")}
    amenities = model_checks.amenity_model_report_job(spark, tiny_dir).toPandas().set_index(["features", "split"]).rmse
    training = model_checks.imputation_model_report_job(spark, tiny_dir).toPandas().set_index(["training", "split"]).rmse
    for split, rmse in final.items():
        assert amenities["base", split] == pytest.approx(rmse)
        assert training["complete", split] == pytest.approx(rmse)
    assert amenities["both", "train"] <= min(amenities["pool", "train"], amenities["garages", "train"]) * (1 + 1e-9)
    counts = model_checks.feature_count_report_job(spark, tiny_dir).toPandas()
    errors = counts[counts.split == "train"].sort_values("k").rmse.to_numpy()
    assert (np.diff(errors) <= 1e-6 * errors[:-1]).all()
    segments = model_checks.model_error_by_segment_job(spark, tiny_dir).toPandas()
    assert np.allclose(segments.groupby(["split", "segment"]).error_share.sum(), 1)
    bands = segments[segments.segment == "value_band"]
    overall = np.sqrt((bands.n * bands.rmse**2).groupby(bands.split).sum() / bands.groupby("split").n.sum())
    assert overall["train"] == pytest.approx(final["train"])
    verdicts = {(r.model, r.split): r for r in valuation.better_than_baseline_job(spark, tiny_dir).collect()}
    for (model, split), r in verdicts.items():
        if (model, split) in report and ("baseline_mean", split) in report:
            assert r.verdict == ("model" if report[model, split] < report["baseline_mean", split] else "baseline")


def test_residual_histogram(spark, tiny_dir):
    res = valuation.residuals_job(spark, tiny_dir).toPandas()
    got = valuation.residual_histogram_job(spark, tiny_dir).toPandas().sort_values("bin")
    for kind in ("residual", "baseline_residual"):
        counts, edges = np.histogram(res[kind], bins=10)
        mine = got[got.kind == kind]
        assert np.allclose(mine.lo, edges[:-1]) and np.abs(mine["count"].to_numpy() - counts).sum() <= 2


def test_imputation(spark, odd_dir):
    raw = properties.acquire_properties_job(spark, odd_dir).toPandas().drop_duplicates()
    raw = raw.dropna(subset=list(imputation.REQUIRED))
    ids = spark.createDataFrame(raw[["parcelid"]].drop_duplicates())
    train = set(properties.assign_split(ids).where("split = 'train'").toPandas().parcelid)
    known = raw[raw.parcelid.isin(train)]
    expected = raw.copy()
    for c in imputation.FILLED:
        expected[c] = raw[c].fillna(raw.fips.map(known.groupby("fips")[c].median())).fillna(known[c].median())
    expected["filled"] = raw[list(imputation.FILLED)].isna().sum(axis=1)
    expected = expected.rename(columns=presets.RENAMES)
    got = imputation.impute_properties_job(spark, odd_dir).toPandas()
    columns = ["parcelid", "num_bedroom", "num_bathroom", "finished_sqft", "tax_value", "build_year", "fips", "filled"]
    pd.testing.assert_frame_equal(
        got[columns].sort_values(columns).reset_index(drop=True),
        expected[columns].sort_values(columns).reset_index(drop=True), check_dtype=False)
    clean = properties.clean_properties_job(spark, odd_dir)
    assert got[got.filled == 0].shape[0] == clean.count()


def test_value_index(spark):
    parcels = spark.createDataFrame(
        [(1, 10, 2016.0, 261, 9.0, 100.0), (2, 10, 2015.0, 261, 9.0, 1.0), (3, 11, 2016.0, 261, 9.0, 300.0),
         (4, 12, 2016.0, 31, 9.0, 900.0), (5, 13, 2016.0, 261, None, 900.0)],
        "id long, parcelid long, assessmentyear double, propertylandusetypeid int, regionidzip double, taxvaluedollarcnt double")
    transfers = spark.createDataFrame(
        [(1, 10, "2017-01-02"), (1, 10, "2017-01-02"), (2, 10, "2017-03-31"), (3, 11, "2017-02-01"),
         (4, 11, "2017-04-01"), (5, 12, "2017-01-01"), (6, 13, "2017-01-01"), (7, 10, None)],
        "id long, parcelid long, transactiondate string").withColumn("transactiondate", F.to_date("transactiondate"))
    got = sorted(tuple(r) for r in sales.value_index_by_zip(transfers, parcels).selectExpr(
        "regionidzip", "string(quarter)", "sales", "properties", "median_value").collect())
    assert got == [(9.0, "2017-01-01", 3, 2, 200.0), (9.0, "2017-04-01", 1, 1, 300.0)]

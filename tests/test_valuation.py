"""The valuation jobs against NumPy computations over the same split rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators.models import moment_statistics
from taxroll.operators.selection import recursive_elimination, select_k_best
from taxroll.plans import properties, valuation


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    split = properties.split_properties_job(spark, small_dir)
    models, features = valuation.fit_valuation(split)
    return split.toPandas(), models, features


def _features(pdf: pd.DataFrame, lo, hi) -> pd.DataFrame:
    out = pd.DataFrame({
        "finished_sqft": (pdf.finished_sqft - lo[0]) / ((hi[0] - lo[0]) or 1.0),
        "build_year": (pdf.build_year - lo[1]) / ((hi[1] - lo[1]) or 1.0),
        "county_los_angeles": (pdf.county == "Los Angeles").astype(int),
        "county_ventura": (pdf.county == "Ventura").astype(int),
        "three_bed_less": (pdf.num_bedroom < 4).astype(int),
        "four_bed_more": (pdf.num_bedroom > 3).astype(int),
        "twohalf_bath_less": (pdf.num_bathroom < 3).astype(int),
        "three_bath_more": (pdf.num_bathroom >= 3).astype(int),
    })
    out["tax_value"] = pdf.tax_value.to_numpy()
    out["split"] = pdf.split.to_numpy()
    return out


def test_split_is_repeatable_and_complete(spark, small_dir, fitted):
    pdf, _models, _features_df = fitted
    assert set(pdf.split) <= {"train", "validate", "test"}
    assert pdf.groupby("parcelid").split.nunique().max() == 1
    again = properties.assign_split(
        spark.createDataFrame(pdf[["parcelid"]]).repartition(3)).toPandas()
    merged = again.merge(pdf[["parcelid", "split"]].drop_duplicates(), on="parcelid")
    assert (merged.split_x == merged.split_y).all()


def test_model_features_and_gaussian(fitted):
    pdf, models, features = fitted
    train = pdf[pdf.split == "train"]
    lo = (train.finished_sqft.min(), train.build_year.min())
    hi = (train.finished_sqft.max(), train.build_year.max())
    assert models.scaling.mins == lo and models.scaling.maxs == hi
    expected = _features(pdf, lo, hi)
    got = features.toPandas()
    cols = list(presets.CANDIDATE_FEATURES) + ["tax_value"]
    a = got.sort_values(cols).reset_index(drop=True)[cols].astype(float)
    b = expected.sort_values(cols).reset_index(drop=True)[cols].astype(float)
    assert np.allclose(a.to_numpy(), b.to_numpy())
    t = expected[expected.split == "train"]
    design = np.column_stack([np.ones(len(t))] + [t[c].to_numpy(float) for c in presets.MODEL_FEATURES])
    beta, *_ = np.linalg.lstsq(design, t.tax_value.to_numpy(float), rcond=None)
    assert models.gaussian.intercept == pytest.approx(beta[0], rel=1e-7)
    assert list(models.gaussian.coefficients) == pytest.approx(list(beta[1:]), rel=1e-6)
    assert models.train_mean == pytest.approx(t.tax_value.mean())
    assert models.train_median == pytest.approx(t.tax_value.median())


def test_poisson_is_a_likelihood_maximum(fitted):
    pdf, models, _features_df = fitted
    train = pdf[pdf.split == "train"]
    lo, hi = models.scaling.mins, models.scaling.maxs
    t = _features(train, lo, hi)
    x = np.column_stack([np.ones(len(t))] + [t[c].to_numpy(float) for c in presets.MODEL_FEATURES])
    y = t.tax_value.to_numpy(float)
    beta = np.array([models.poisson.intercept, *models.poisson.coefficients])
    gradient = x.T @ (y - np.exp(x @ beta))
    assert np.abs(gradient).max() <= 1e-6 * np.abs(y).sum()


def test_report_rmse_matches_numpy(fitted):
    pdf, models, features = fitted
    report = {(r.model, r.split): (r.n, r.rmse)
              for r in valuation.valuation_model_report(models, features).collect()}
    t = _features(pdf, models.scaling.mins, models.scaling.maxs)
    x = np.column_stack([np.ones(len(t))] + [t[c].to_numpy(float) for c in presets.MODEL_FEATURES])
    preds = {
        "baseline_mean": np.full(len(t), models.train_mean),
        "baseline_median": np.full(len(t), models.train_median),
        "glm_gaussian": x @ np.array([models.gaussian.intercept, *models.gaussian.coefficients]),
        "glm_poisson": np.exp(x @ np.array([models.poisson.intercept, *models.poisson.coefficients])),
    }
    expected_keys = {(m, s) for m in preds for s in ("train", "validate")} | {("glm_gaussian", "test")}
    assert set(report) == expected_keys
    for (m, s), (n, rmse) in report.items():
        mask = (t.split == s).to_numpy()
        assert n == mask.sum()
        assert rmse == pytest.approx(np.sqrt(np.mean((preds[m][mask] - t.tax_value.to_numpy()[mask]) ** 2)), rel=1e-9)


def test_selection_matches_numpy(fitted, spark):
    pdf, models, features = fitted
    train = features.where(F.col("split") == "train")
    stats = moment_statistics(train, presets.CANDIDATE_FEATURES, presets.LABEL)
    t = train.toPandas()
    y = t.tax_value.to_numpy(float)
    for feature, _pos, r, f, _sel in select_k_best(stats, presets.CANDIDATE_FEATURES, presets.LABEL, 3):
        x = t[feature].to_numpy(float)
        if x.std() == 0:
            assert r is None
            continue
        expected_r = np.corrcoef(x, y)[0, 1]
        assert r == pytest.approx(expected_r, rel=1e-9)
        assert f == pytest.approx(expected_r ** 2 / (1 - expected_r ** 2) * (len(y) - 2), rel=1e-8)
    remaining = list(presets.CANDIDATE_FEATURES)
    dropped = []
    while len(remaining) > 3:
        xs = np.column_stack([t[c].to_numpy(float) for c in remaining])
        beta = np.linalg.pinv(xs - xs.mean(axis=0), rcond=1e-10) @ (y - y.mean())
        mags = np.abs(beta)
        worst = 0
        for j in range(1, len(remaining)):
            if mags[j] < mags[worst] and not abs(mags[j] - mags[worst]) <= 1e-9 * max(mags[j], mags[worst]):
                worst = j
        dropped.append(remaining.pop(worst))
    got = recursive_elimination(stats, presets.CANDIDATE_FEATURES, presets.LABEL, 3)
    assert sorted(f for f, _p, _r, sel in got if sel) == sorted(remaining)
    assert [f for f, _p, rnd, _s in sorted((g for g in got if g[2] is not None), key=lambda g: g[2])] == dropped


def test_baseline_errors_match_report(spark, small_dir):
    from taxroll.plans import properties_sql

    from .helpers import assert_frames_match, duckdb_over

    got = valuation.baseline_errors_job(spark, small_dir).toPandas()
    expected = duckdb_over(small_dir).execute(properties_sql.BASELINE_ERRORS_SQL).df()
    assert_frames_match(got, expected)


def test_saved_models_round_trip(spark, fitted):
    _pdf, models, _features_df = fitted
    from taxroll.session import new_table_path

    path = new_table_path(spark, "models_test")
    final = valuation.FinalModel(models.scaling, models.gaussian)
    valuation.save_model(spark, final, path)
    assert valuation.load_model(spark, path) == final


def test_mann_whitney_against_pandas_ranks(spark, odd_dir):
    from taxroll.plans import delinquency

    view = delinquency.view(spark, odd_dir).toPandas()
    got = {r.measure: r for r in delinquency.mann_whitney_test_job(spark, odd_dir).collect()}
    for m in presets.DELINQUENCY_MEASURES:
        d = view[[m, "target"]].dropna()
        ranks = d[m].rank(method="average")
        n0 = (d.target == 0).sum()
        u = ranks[d.target == 0].sum() - n0 * (n0 + 1) / 2
        ties = d[m].value_counts()
        assert got[m].u == pytest.approx(u, rel=1e-12)
        assert got[m].tie_term == pytest.approx(float(((ties ** 3) - ties).sum()), rel=1e-12)

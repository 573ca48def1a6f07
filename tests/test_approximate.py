"""The approximate queries against their stated error bounds on the real tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxroll.plans import roll, summaries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    exact = {r.column: r.distinct for r in roll.distinct_counts_job(spark, tables_dir).collect()}
    approx = {r.column: r.estimate for r in roll.approx_distinct_counts_job(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for column, d in exact.items():
        assert abs(approx[column] - d) <= 0.05 * d + 1, column


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    rows = summaries.cleaned(spark, tables_dir).where(
        F.col("county").isNotNull() & F.col("tax_rate").isNotNull()).toPandas()
    for r in summaries.approx_quantiles_by_county_job(spark, tables_dir).collect():
        values = np.sort(rows[rows.county == r.county].tax_rate.to_numpy())
        n = len(values)
        assert r.value in set(values)
        lo = np.searchsorted(values, r.value, side="left") + 1
        hi = np.searchsorted(values, r.value, side="right")
        # Some rank held by this value lies within 0.01 n of p n.
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n

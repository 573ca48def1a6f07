"""Physical plans of the jobs: no Python over rows, no cartesian products or nested-loop joins,
and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from taxroll.plans import delinquency, properties, roll, sales, summaries

JOBS = [
    properties.acquire_properties_job,
    properties.clean_properties_job,
    summaries.tax_rate_summary_by_county_job,
    summaries.histogram_job,
    delinquency.density_by_group_job,
    delinquency.sample_by_group_job,
    roll.parcel_sale_counts_job,
    roll.dedupe_parcels_latest_job,
    sales.sales_by_county_month_job,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_operators(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert not [k for k in FORBIDDEN if k in plan]


def test_extract_scans_are_pruned_and_filtered(spark, tiny_dir):
    plan = _plan(properties.acquire_properties_job(spark, tiny_dir))
    assert "GreaterThanOrEqual(transactiondate,2017-05-01)" in plan
    assert "ReadSchema: struct<parcelid:bigint,transactiondate:date>" in plan
    assert "In(propertylandusetypeid, [260,261,262,263,264,266,273,276,279])" in plan

"""Roll, delinquency and sale-feed jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from taxroll.plans import delinquency, delinquency_sql, properties_sql, roll, roll_sql, sales, sales_sql
from taxroll.streaming import sales_feed

from .helpers import assert_frames_match, duckdb_over

JOBS = [
    ("dedupe_parcels_latest", roll.dedupe_parcels_latest_job, roll_sql.DEDUPE_PARCELS_LATEST_SQL),
    ("parcel_sale_counts", roll.parcel_sale_counts_job, roll_sql.PARCEL_SALE_COUNTS_SQL),
    ("align_columns", roll.align_columns_job, roll_sql.ALIGN_COLUMNS_SQL),
    ("validate_parcels", roll.validate_parcels_job, roll_sql.VALIDATE_PARCELS_SQL),
    ("validate_transfers", roll.validate_transfers_job, roll_sql.VALIDATE_TRANSFERS_SQL),
    ("delinquency_view", delinquency.delinquency_view_job, delinquency_sql.DELINQUENCY_VIEW_SQL),
    ("crosstab", delinquency.crosstab_job, delinquency_sql.CROSSTAB_SQL),
    ("melt", delinquency.melt_job, delinquency_sql.MELT_SQL),
    ("describe_by_group", delinquency.describe_by_group_job, delinquency_sql.DESCRIBE_BY_GROUP_SQL),
    ("monthly_sales_stream", sales_feed.monthly_sales_stream_job, roll_sql.MONTHLY_SALES_SQL),
    ("incremental_acquire_properties", sales_feed.incremental_acquire_properties_job,
     properties_sql.ACQUIRE_PROPERTIES_SQL),
    ("stream_tax_rate_summary", sales_feed.stream_tax_rate_summary_job,
     properties_sql.TAX_RATE_SUMMARY_BY_COUNTY_SQL),
    ("sales_by_county_month", sales.sales_by_county_month_job, sales_sql.SALES_BY_COUNTY_MONTH_SQL),
    ("tax_rate_by_land_use", sales.tax_rate_by_land_use_job, sales_sql.TAX_RATE_BY_LAND_USE_SQL),
    ("assessment_change", roll.assessment_change_job, roll_sql.ASSESSMENT_CHANGE_SQL),
    ("delinquency_by_county_year", delinquency.delinquency_by_county_year_job,
     delinquency_sql.DELINQUENCY_BY_COUNTY_YEAR_SQL),
    ("profile_table", roll.profile_table_job, roll_sql.PROFILE_TABLE_SQL),
    ("distinct_counts", roll.distinct_counts_job, roll_sql.DISTINCT_COUNTS_SQL),
    ("value_counts", roll.value_counts_job, roll_sql.VALUE_COUNTS_SQL),
    ("crosstab_margins", delinquency.crosstab_margins_job, delinquency_sql.CROSSTAB_MARGINS_SQL),
    ("expected_frequencies", delinquency.expected_frequencies_job,
     delinquency_sql.EXPECTED_FREQUENCIES_SQL),
    ("letter_values", delinquency.letter_values_job, delinquency_sql.LETTER_VALUES_SQL),
    ("sale_log_error_by_county", sales.sale_log_error_by_county_job, sales_sql.SALE_LOG_ERROR_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, tables_root, folder, name, job, sql):
    tables_dir = f"{tables_root}/{folder}"
    got = job(spark, tables_dir).toPandas()
    expected = duckdb_over(tables_dir).execute(sql).df()
    assert_frames_match(got, expected)

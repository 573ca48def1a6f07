"""The property jobs against their DuckDB reference SQL, on the regular tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from taxroll.plans import properties, properties_sql, summaries

from .helpers import assert_frames_match, duckdb_over

JOBS = [
    ("acquire_properties", properties.acquire_properties_job, properties_sql.ACQUIRE_PROPERTIES_SQL),
    ("clean_properties", properties.clean_properties_job, properties_sql.CLEAN_PROPERTIES_SQL),
    ("tax_rate_summary_by_county", summaries.tax_rate_summary_by_county_job,
     properties_sql.TAX_RATE_SUMMARY_BY_COUNTY_SQL),
    ("frequency_table", summaries.frequency_table_job, properties_sql.FREQUENCY_TABLE_SQL),
    ("describe_numeric", summaries.describe_numeric_job, properties_sql.DESCRIBE_NUMERIC_SQL),
    ("exact_quantiles", summaries.exact_quantiles_job, properties_sql.EXACT_QUANTILES_SQL),
    ("iqr_fences", summaries.iqr_fences_job, properties_sql.IQR_FENCES_SQL),
    ("head_rows", summaries.head_rows_job, properties_sql.HEAD_ROWS_SQL),
    ("prepare_properties", properties.prepare_properties_job, properties_sql.PREPARE_PROPERTIES_SQL),
    ("trim_outliers_both", summaries.trim_outliers_both_job, properties_sql.TRIM_OUTLIERS_BOTH_SQL),
    ("split_properties", properties.split_properties_job, properties_sql.SPLIT_PROPERTIES_SQL),
    ("column_statistics", summaries.column_statistics_job, properties_sql.COLUMN_STATISTICS_SQL),
    ("correlation_matrix", summaries.correlation_matrix_job, properties_sql.CORRELATION_MATRIX_SQL),
    ("rank_target_correlations", summaries.rank_target_correlations_job,
     properties_sql.RANK_TARGET_CORRELATIONS_SQL),
    ("histogram", summaries.histogram_job, properties_sql.HISTOGRAM_SQL),
    ("histogram_by_group", summaries.histogram_by_group_job, properties_sql.HISTOGRAM_BY_GROUP_SQL),
    ("tax_rate_by_county", summaries.tax_rate_by_county_job, properties_sql.TAX_RATE_BY_COUNTY_SQL),
    ("box_summary", summaries.box_summary_job, properties_sql.BOX_SUMMARY_SQL),
    ("trend_lines", summaries.trend_lines_job, properties_sql.TREND_LINES_SQL),
    ("scatter_density", summaries.scatter_density_job, properties_sql.SCATTER_DENSITY_SQL),
    ("pair_grid", summaries.pair_grid_job, properties_sql.PAIR_GRID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, tables_root, folder, name, job, sql):
    tables_dir = f"{tables_root}/{folder}"
    got = job(spark, tables_dir).toPandas()
    expected = duckdb_over(tables_dir).execute(sql).df()
    assert_frames_match(got, expected)


def test_schema_mismatch_fails_clearly(spark, tmp_path):
    from taxroll.sources.tables import SchemaMismatch, read_table, TRANSFERS_SCHEMA

    path = str(tmp_path / "transfers.parquet")
    spark.createDataFrame([(1, "x")], "id bigint, parcelid string").write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, path, TRANSFERS_SCHEMA, "transfers")
    assert "parcelid is string" in str(err.value) and "missing column logerror" in str(err.value)

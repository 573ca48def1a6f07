"""The extract query the JDBC reader sends to the database returns the rows of the Spark
extract (run here in an in-process DuckDB over the same tables)."""

from __future__ import annotations

from taxroll.plans import properties
from taxroll.sources.jdbc import EXTRACT_QUERY

from .helpers import assert_frames_match, duckdb_over


def test_extract_query_matches_spark_extract(spark, small_dir):
    expected = properties.acquire_properties_job(spark, small_dir).toPandas()
    got = duckdb_over(small_dir).execute(EXTRACT_QUERY).df()
    assert_frames_match(got, expected)

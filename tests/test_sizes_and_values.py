"""Results must not depend on the number of rows, groups or files."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.operators.joins import LITERAL_VALUE_LIMIT, local_frame
from taxroll.operators.profile import distinct_counts
from taxroll.operators.quantiles import exact_percentiles
from taxroll.streaming import sales_feed

BIG = 2**53


@pytest.mark.parametrize("copies", [1, LITERAL_VALUE_LIMIT])
def test_driver_tables_keep_their_values(spark, copies):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])
    rows = [(BIG + 1, math.nan), (None, None)] * copies
    found = local_frame(spark, rows, schema).collect()
    assert len(found) == len(rows) and found[0]["n"] == BIG + 1 and math.isnan(found[0]["x"])
    assert tuple(found[1]) == (None, None)


@pytest.mark.parametrize("how", [{}, {"max_groups": 1}, {"accuracy": 100}])
def test_percentiles_keep_the_null_group(spark, how):
    rows = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, "a").alias("g"), F.floor(F.col("id") / 2).cast("double").alias("x")
    )
    found = exact_percentiles(rows, "x", [0.25, 0.5], by=["g"], **how).collect()
    expected = {(g, p): 999 * p for g in ("a", None) for p in (0.25, 0.5)}
    assert {(r["g"], r["p"]): r["value"] for r in found} == expected


def test_large_neighbouring_integers_are_distinct(spark):
    found = distinct_counts(spark.createDataFrame([(BIG,), (BIG + 1,), (BIG,), (None,)], "n long"))
    assert [tuple(r) for r in found.collect()] == [("n", 2)]


def test_feed_reads_a_table_of_part_files_and_survives_a_batch_without_dates(spark, tmp_path):
    at = dt.datetime(2017, 7, 1)
    for sales in ([(1, 1, 0.0, None, at)], [(2, 1, 0.0, dt.date(2017, 6, 5), at)] * 2):
        part = spark.createDataFrame(sales, sales_feed.TRANSFERS_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "transfers.parquet"))
    run = sales_feed.FeedRun.fresh(spark, "feed-test")
    sales_feed.monthly_sales(sales_feed.sales_feed(spark, str(tmp_path), max_files_per_trigger=1), run)
    deltas = spark.read.parquet(f"{run.output}/deltas")
    assert tuple(deltas.agg(F.sum("sales"), F.sum("rows")).first()) == (1, 2)

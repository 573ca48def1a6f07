"""Sale-feed jobs stopped and restarted part way: the final result must equal the batch
result over all files, with no input lost or repeated."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from taxroll.plans.properties import RollTables, acquire_properties
from taxroll.plans.roll import parcel_sale_counts_of
from taxroll.sources.tables import TRANSFERS_SCHEMA
from taxroll.streaming import sales_feed as S

from .helpers import assert_frames_match


def _sales(n_start, n, parcel_of):
    # Made-up sale records for the test; late and repeated rows included.
    rows = []
    for i in range(n_start, n_start + n):
        day = dt.date(2017, 5 + i % 4, 1 + i % 28)
        recorded = dt.datetime(2017, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i % 300)
        rows.append((i, parcel_of(i), 0.01 * i, day if i % 17 else None, recorded))
    return rows


def _write(spark, folder, name, rows):
    """One Parquet file landing in the feed folder, as a delivery would."""
    table = pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "parcelid": pa.array([r[1] for r in rows], pa.int64()),
        "logerror": pa.array([r[2] for r in rows], pa.float64()),
        "transactiondate": pa.array([r[3] for r in rows], pa.date32()),
        "recorded_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}")


def _feed_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    return f"{base}/feed-{uuid.uuid4().hex[:8]}"


def test_monthly_sales_resumes_after_stop(spark, small_dir):
    feed = _feed_dir(spark)
    first = _sales(0, 300, lambda i: 10 + i % 7)
    second = _sales(250, 200, lambda i: 10 + i % 7)  # overlaps: repeated ids across files
    second += second[:20]                            # exact copies inside one file
    run = S.FeedRun.fresh(spark, "test_monthly")
    _write(spark, feed, "transfers-part1.parquet", first)
    S.monthly_sales(S.sales_feed(spark, feed), run)
    _write(spark, feed, "transfers-part2.parquet", second)
    S.monthly_sales(S.sales_feed(spark, feed), run)
    got = {r.month: (r.sales, r.rows) for r in S.read_monthly_sales(spark, run).collect()}
    everything = spark.createDataFrame(first + second, TRANSFERS_SCHEMA).where(
        F.col("transactiondate").isNotNull())
    expected = {r.month: (r.sales, r.rows) for r in everything.groupBy(
        F.trunc("transactiondate", "month").alias("month")).agg(
        F.countDistinct("id").alias("sales"), F.count(F.lit(1)).alias("rows")).collect()}
    assert got == expected
    # Running again with nothing new changes nothing.
    S.monthly_sales(S.sales_feed(spark, feed), run)
    assert {r.month: (r.sales, r.rows) for r in S.read_monthly_sales(spark, run).collect()} == expected


def test_incremental_extract_resumes_after_stop(spark, small_dir):
    from taxroll.sources.tables import read_land_use_types, read_parcels

    parcels = read_parcels(spark, small_dir)
    land_use = read_land_use_types(spark, small_dir)
    ids = [r.parcelid for r in parcels.select("parcelid").distinct().orderBy("parcelid").limit(40).collect()]
    feed = _feed_dir(spark)
    first = _sales(0, 200, lambda i: ids[i % len(ids)])
    second = _sales(200, 150, lambda i: ids[(i * 3) % len(ids)])
    second += second[:10]
    run = S.FeedRun.fresh(spark, "test_extract")
    _write(spark, feed, "transfers-a.parquet", first)
    S.incremental_extract(S.sales_feed(spark, feed), parcels, land_use, run)
    _write(spark, feed, "transfers-b.parquet", second)
    S.incremental_extract(S.sales_feed(spark, feed), parcels, land_use, run)
    got = sorted(map(tuple, S.read_incremental_extract(spark, run).collect()))
    batch = acquire_properties(RollTables(parcels, spark.createDataFrame(first + second, TRANSFERS_SCHEMA), land_use))
    assert got == sorted(map(tuple, batch.collect()))
    assert parcel_sale_counts_of(spark.createDataFrame(second, TRANSFERS_SCHEMA)).count() > 0


def test_tax_rate_summary_stream_skips_batches_without_new_rows(spark, small_dir):
    from taxroll.plans.properties import cleaned_from_roll
    from taxroll.plans.summaries import tax_rate_summary_by_county
    from taxroll.sources.tables import read_land_use_types, read_parcels

    parcels = read_parcels(spark, small_dir)
    land_use = read_land_use_types(spark, small_dir)
    ids = [r.parcelid for r in parcels.where("propertylandusetypeid = 261").select("parcelid")
           .distinct().orderBy("parcelid").limit(60).collect()]
    feed = _feed_dir(spark)
    first = _sales(0, 120, lambda i: ids[i % len(ids)])
    again = [(i + 1000, *r[1:]) for i, r in enumerate(first[:30])]  # repeat sales only
    run = S.FeedRun.fresh(spark, "test_summary")
    _write(spark, feed, "transfers-1.parquet", first)
    S.tax_rate_summary_stream(S.sales_feed(spark, feed), parcels, land_use, run)
    _write(spark, feed, "transfers-2.parquet", again)
    S.tax_rate_summary_stream(S.sales_feed(spark, feed), parcels, land_use, run)
    got = S.read_tax_rate_summary(spark, run).toPandas()
    both = spark.createDataFrame(first + again, TRANSFERS_SCHEMA)
    expected = tax_rate_summary_by_county(cleaned_from_roll(RollTables(parcels, both, land_use)))
    # Sums merge in partition order, so the last bits of mean and std may differ.
    assert_frames_match(got, expected.toPandas())

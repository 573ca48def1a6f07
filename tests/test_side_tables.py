"""Tables that jobs leave beside their results, and jobs that go on where they stopped."""

import pytest
from pyspark.sql import functions as F

from taxroll.operators.cleaning import drop_columns
from taxroll.operators.sampling import sample_rows
from taxroll.plans import model_checks, properties, roll, valuation
from taxroll.plans.properties import RollTables, cleaned_from_roll
from taxroll.plans.summaries import tax_rate_summary_by_county
from taxroll.sources.tables import read_land_use_types, read_parcels, read_transfers
from taxroll.streaming import sales_feed

from .helpers import assert_frames_match


def test_fences_and_split_sizes(spark, tiny_dir, tmp_path):
    prepared = properties.prepare_properties_job(spark, tiny_dir, str(tmp_path))
    fences = {r["column"]: r for r in spark.read.parquet(f"{tmp_path}/upper_fences").collect()}
    for column, fence in fences.items():
        assert 0 < prepared.agg(F.max(column)).first()[0] <= fence["upper"]
    table = properties.split_properties_job(spark, tiny_dir, str(tmp_path))
    sizes = {r["split"]: r["rows"] for r in spark.read.parquet(f"{tmp_path}/split_sizes").collect()}
    assert sizes == {r["split"]: r["count"] for r in table.groupBy("split").count().collect()}


def test_quarantines(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    for job, table, set_aside, passed in (
        (roll.validate_parcels_job, "parcels", "parcel_quarantine", "parcels_passed"),
        (roll.validate_transfers_job, "transfers", "transfer_quarantine", "transfers_passed"),
    ):
        counts = {r["rule"]: r["failed"] for r in job(spark, odd_dir, folder).collect()}
        held = spark.read.parquet(f"{folder}/{set_aside}")
        found = {r["rule"]: r["count"] for r in held.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()}
        assert {k: v for k, v in found.items() if k != "late"} == {k: v for k, v in counts.items() if v and k != "late"}
        total = spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
        assert held.count() + spark.read.parquet(f"{folder}/{passed}").count() == total


def test_summary_stream_job_goes_on_where_it_stopped(spark, tiny_dir, tmp_path):
    """Sales arrive in three files; the job runs after each, and at last once more with nothing new."""
    folder, progress = tmp_path / "tables", str(tmp_path / "progress")
    parcels, uses = read_parcels(spark, tiny_dir), read_land_use_types(spark, tiny_dir)
    parcels.write.parquet(f"{folder}/parcels.parquet")
    uses.write.parquet(f"{folder}/land_use_types.parquet")
    sales = read_transfers(spark, tiny_dir)
    for part in (0, 1, 2, None):
        if part is not None:
            sales.where(F.pmod("id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/transfers.parquet")
        found = sales_feed.stream_tax_rate_summary_job(spark, str(folder), progress)
        arrived = read_transfers(spark, str(folder))
        expected = tax_rate_summary_by_county(cleaned_from_roll(RollTables(parcels, arrived, uses)))
        assert_frames_match(found.toPandas(), expected.toPandas())
    assert len(list((tmp_path / "progress" / "output" / "summary").glob("batch=*"))) == 3


def test_quartiles_are_read_from_few_cells(spark):
    """10,000 rates of one county, most of which lie in cells that hold no quartile; and one without any rate."""
    rows = spark.range(10_000).select(F.lit("a").alias("county"), (F.pow(F.rand(3), 2) * 4).alias("tax_rate")).unionByName(
        spark.createDataFrame([("b", None), ("c", 2.0)], "county string, tax_rate double")).withColumn("cell", F.floor(F.col("tax_rate") / 0.1))
    rows = rows.persist()
    found = sales_feed.summary_from_cells(sales_feed.rate_cells(rows), rows)
    assert_frames_match(found.toPandas(), tax_rate_summary_by_county(rows).toPandas())
    rows.unpersist()


def test_neighbour_model_report(spark, small_dir):
    found = {(r["model"], r["split"]): (r["n"], r["rmse"]) for r in model_checks.neighbour_model_report_job(spark, small_dir).collect()}
    assert len(found) == 6
    n, both = found["both", "train"]
    assert both <= min(found["regression", "train"][1], found["neighbours", "train"][1]) * (1 + 1e-9)
    report = {(r["model"], r["split"]): (r["n"], r["rmse"]) for r in valuation.valuation_model_report_job(spark, small_dir).collect()}
    if report["glm_gaussian", "train"][0] == n:
        assert found["regression", "train"][1] == pytest.approx(report["glm_gaussian", "train"][1])


def test_samples_are_fair_and_repeatable(spark):
    """Every row is drawn about equally often over many seeds, never twice in one sample."""
    rows = spark.range(10).withColumn("other", F.lit("x"))
    drawn = [0] * 10
    for seed in range(60):
        ids = [r["id"] for r in sample_rows(rows, 3, seed).collect()]
        assert len(set(ids)) == 3
        for i in ids:
            drawn[i] += 1
    assert min(drawn) >= 6 and max(drawn) <= 32
    assert sample_rows(rows, 3, 1).collect() == sample_rows(rows.repartition(4), 3, 1).collect()
    assert sample_rows(rows, 30, 1).count() == 10
    assert drop_columns(rows, ["other"]).columns == ["id"]

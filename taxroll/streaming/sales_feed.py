"""Jobs that keep results current as sale records arrive on the transfer feed.

The feed is a folder of Parquet files read with Structured Streaming; new files are picked up
as they land. Each job processes micro-batches with ``foreachBatch`` and writes every batch's
output under a folder keyed by the batch id, replacing whatever an earlier attempt of the same
batch left there. Together with the streaming checkpoint, which records which input files each
batch covered, a job stopped at any point resumes where it stopped and neither loses nor
repeats input: a batch that ran but was not committed is re-run with the same files and
overwrites its own output.

Late records need no watermark: nothing is dropped for lateness, and every result is a
function of all rows seen so far.

A job goes on where it stopped if it is given the same ``progress`` folder again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators.current import CurrentTable
from taxroll.plans.properties import (
    RollTables,
    acquire_properties,
    cleaned_from_roll,
    single_unit_parcels,
)
from taxroll.session import is_folder, materialize, new_table_path, path_exists, write_table
from taxroll.sources.tables import (
    table_path,
    TRANSFERS_SCHEMA,
    read_land_use_types,
    read_parcels,
)

# Columns that identify a cleaned property row; every other cleaned column derives from them.
CLEAN_IDENTITY = ("parcelid", "num_bedroom", "num_bathroom", "finished_sqft", "tax_value",
                  "build_year", "tax_amount", "fips")


TASKS_PER_MONTH = 8

QUARTILES = (0.25, 0.5, 0.75)
# Tax rates, in percent, that share their first digits down to this width are one cell.
CELL_WIDTH = 0.001
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class FeedRun:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str

    @staticmethod
    def at(spark: SparkSession, name: str, folder: str | None) -> FeedRun:
        """A run that goes on with the progress saved in ``folder``, or a new run if none is named."""
        base = folder.rstrip("/") if folder else new_table_path(spark, name)
        return FeedRun(f"{base}/checkpoint", f"{base}/output")

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> FeedRun:
        return FeedRun.at(spark, name, None)


def extract_candidates(parcels: DataFrame, land_use_types: DataFrame) -> DataFrame:
    """The parcels rows that a sale can bring into the extract, written once for all batches."""
    homes = single_unit_parcels(parcels, land_use_types)
    return materialize(homes.select("propertylandusetypeid", *presets.EXTRACT_COLUMNS), "extract_candidates")


def sales_feed(spark: SparkSession, feed_dir: str, file_glob: str = "transfers*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The transfer feed as a stream: Parquet files in ``feed_dir`` whose names match
    ``file_glob``, read with the declared transfer schema. Where ``feed_dir`` stores the transfers
    table as a folder of part files, those are the feed."""
    reader = spark.readStream.schema(TRANSFERS_SCHEMA)
    if is_folder(spark, table_path(feed_dir, "transfers")):
        feed_dir = table_path(feed_dir, "transfers")
    else:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _batch_path(root: str, part: str, batch_id: int) -> str:
    return f"{root}/{part}/batch={batch_id}"


def _run(stream: DataFrame, handler, run: FeedRun, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Incremental property extract.


def incremental_extract(stream: DataFrame, parcels: DataFrame, land_use_types: DataFrame,
                        run: FeedRun, available_now: bool = True):
    """Append, for every arriving sale, the extract rows the batch job would give for it."""
    homes = extract_candidates(parcels, land_use_types)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = acquire_properties(RollTables(homes, batch, land_use_types))
        rows.write.mode("overwrite").parquet(_batch_path(run.output, "rows", batch_id))

    return _run(stream, handle, run, available_now)


def read_incremental_extract(spark: SparkSession, run: FeedRun) -> DataFrame:
    return spark.read.parquet(f"{run.output}/rows").select(*presets.EXTRACT_COLUMNS)


def incremental_acquire_properties_job(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """The property extract kept current from the transfer feed in ``tables_dir``."""
    run = FeedRun.at(spark, "incremental_extract", progress)
    incremental_extract(sales_feed(spark, tables_dir), read_parcels(spark, tables_dir),
                        read_land_use_types(spark, tables_dir), run)
    return read_incremental_extract(spark, run)


# Monthly distinct sales.


def monthly_sales(stream: DataFrame, run: FeedRun, available_now: bool = True):
    """Maintain per-month sale counts: each batch stores the sale ids it saw, partitioned by
    month, and a delta of rows and of ids not seen in any earlier batch of that month."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.where(F.col("transactiondate").isNotNull()).select(
            F.trunc("transactiondate", "month").alias("month"), "id"
        ).groupBy("month", "id").agg(F.count(F.lit(1)).alias("rows"))
        seen = seen.persist()
        ids_root = f"{run.output}/ids"
        fresh = seen.select("month", "id", F.lit(1).alias("_new"))
        if path_exists(spark, ids_root):
            # Months of this batch: one per calendar month, so a short list.
            months = [r[0] for r in seen.select("month").distinct().collect()]
            earlier = spark.read.schema("id bigint, batch int, month date").parquet(ids_root).where(
                (F.col("batch") < batch_id) & F.col("month").isin(months)
            ).select("month", "id").distinct()
            fresh = fresh.join(earlier, ["month", "id"], "left_anti")
        delta = seen.join(fresh, ["month", "id"], "left").groupBy("month").agg(
            F.coalesce(F.sum("_new"), F.lit(0)).cast("long").alias("sales"),
            F.sum("rows").cast("long").alias("rows"))
        # One row per month: a single small file.
        delta.coalesce(1).write.mode("overwrite").parquet(_batch_path(run.output, "deltas", batch_id))
        # Clustered by month and part, so each month folder gets its ids from a few tasks.
        part = F.pmod(F.xxhash64("id"), F.lit(TASKS_PER_MONTH))
        seen.select("month", "id").repartition("month", part).write.mode("overwrite").partitionBy(
            "month").parquet(_batch_path(run.output, "ids", batch_id))
        seen.unpersist()

    return _run(stream, handle, run, available_now)


def read_monthly_sales(spark: SparkSession, run: FeedRun) -> DataFrame:
    """The current monthly counts: the sum of all batch deltas per month."""
    return spark.read.parquet(f"{run.output}/deltas").groupBy("month").agg(
        F.sum("sales").cast("long").alias("sales"), F.sum("rows").cast("long").alias("rows"))


def monthly_sales_stream_job(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """Monthly count of distinct sales and of all sale rows, kept from the transfer feed."""
    run = FeedRun.at(spark, "monthly_sales", progress)
    monthly_sales(sales_feed(spark, tables_dir), run)
    return read_monthly_sales(spark, run)


# County tax-rate summary.


def rate_cells(rows: DataFrame) -> DataFrame:
    """Per county and cell of close tax rates: count, mean and sum of squared deviations ``m2``, least and greatest rate."""
    rate = F.col("tax_rate")
    return rows.groupBy("county", "cell").agg(
        F.count(rate).alias("n"), F.avg(rate).alias("mean"), (F.var_pop(rate) * F.count(rate)).alias("m2"), F.min(rate).alias("min"), F.max(rate).alias("max"))


def joined_moments(cells: DataFrame, keys: list[str]) -> DataFrame:
    """``rate_cells`` rows of the same ``keys`` put together."""
    mean = F.sum(F.col("mean") * F.col("n")) / F.sum(F.when(F.col("n") > 0, F.col("n")))
    joined = cells.groupBy(*keys).agg(
        F.sum("n").alias("n"), mean.alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.collect_list(F.struct("n", "mean", "m2")).alias("parts"))
    parts = F.filter("parts", lambda p: p["n"] > 0)
    m2 = F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["m2"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    return joined.select(*keys, "n", "mean", m2.alias("m2"), "min", "max")


def summary_from_cells(cells: DataFrame, rates: DataFrame) -> DataFrame:
    """The county summary from the moments of all cells. Of the ``rates`` themselves only the cells that hold a
    quartile are read."""
    before = Window.partitionBy("county").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.where("n > 0").withColumns({
        "start": F.coalesce(F.sum("n").over(before), F.lit(0)), "all": F.sum("n").over(Window.partitionBy("county"))})
    wanted = placed.select("county", "cell", "start", "n", "all", F.explode(F.array(*[F.lit(p) for p in QUARTILES])).alias("p"))
    at = (F.col("all") - 1) * F.col("p")
    # Six rows per county at most.
    wanted = materialize(wanted.withColumn("at", at).where("ceil(at) >= start AND floor(at) < start + n"), "quartile_cells")
    spans = wanted.agg(F.min("cell"), F.max("cell")).first()
    near = rates.where(F.col("cell").between(*spans)) if spans[0] is not None else rates.where("false")
    near = near.join(wanted.select("county", "cell", "start").distinct(), ["county", "cell"])
    rank = F.col("start") + F.row_number().over(Window.partitionBy("county", "cell").orderBy("tax_rate")) - 1
    ranked = near.select("county", "cell", "tax_rate", rank.alias("rank")).join(wanted, ["county", "cell"])
    ends = ranked.where("rank = floor(at) OR rank = ceil(at)").groupBy("county", "p", "at").agg(F.min("tax_rate").alias("low"), F.max("tax_rate").alias("high"))
    value = F.col("low") + (F.col("high") - F.col("low")) * (F.col("at") - F.floor("at"))
    quartiles = ends.groupBy("county").agg(*[F.max(F.when(F.col("p") == p, value)).alias(n) for p, n in zip(QUARTILES, ("q25", "q50", "q75"), strict=True)])
    return joined_moments(cells, ["county"]).join(quartiles, "county", "left").select(
        "county", F.col("n").alias("count"), "mean", F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("std"),
        "min", "q25", "q50", "q75", "max")


def tax_rate_summary_stream(stream: DataFrame, parcels: DataFrame, land_use_types: DataFrame,
                            run: FeedRun, available_now: bool = True):
    """Maintain the county tax-rate summary over the cleaned properties that the feed has reached.

    Kept are the properties reached, in buckets of which a batch reads those it touches; their rates, of which it
    reads the cells around the quartiles; and the moments of each cell, into which it merges its own. So no batch reads the whole history. A repeated
    sale of a property already counted changes nothing."""
    homes = extract_candidates(parcels, land_use_types)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = CurrentTable(spark, f"{run.output}/known", "property", ["earliest"], rows_per_bucket=ROWS_PER_BUCKET)
        identity = F.sha2(F.to_json(F.struct(*CLEAN_IDENTITY)).cast("binary"), 256)
        reached = materialize(
            cleaned_from_roll(RollTables(homes, batch, land_use_types)).where(F.col("county").isNotNull()).select(
                identity.alias("property"), "county", "tax_rate", F.floor(F.col("tax_rate") / CELL_WIDTH).alias("cell"), F.lit(-batch_id).alias("earliest")),
            "reached_properties")
        earlier = known.read_near(reached)
        fresh = reached
        if earlier is not None:
            # A batch run again after a failure meets its own properties, which still count as new.
            fresh = reached.join(earlier.where(F.col("earliest") > -batch_id), "property", "left_anti")
        rates = _batch_path(run.output, "rates", batch_id)
        # Sorted, so that readers skip to the cells they need.
        fresh = write_table(fresh.select("property", "county", "tax_rate", "cell", "earliest").sort("cell", "county"), rates)
        cells = rate_cells(fresh)
        before = _batch_path(run.output, "cells", batch_id - 1)
        if batch_id > 0:
            cells = joined_moments(spark.read.parquet(before).unionByName(cells), ["county", "cell"])
        cells = write_table(cells, _batch_path(run.output, "cells", batch_id))
        if batch_id > 0 and fresh.isEmpty():
            # Nothing new was reached (repeat sales, other dwellings): the latest summary holds.
            return
        everything = spark.read.parquet(f"{run.output}/rates").where(F.col("batch") <= batch_id)
        summary_from_cells(cells, everything).write.mode("overwrite").parquet(_batch_path(run.output, "summary", batch_id))
        known.merge(fresh.select("property", "earliest"))

    return _run(stream, handle, run, available_now)


def read_tax_rate_summary(spark: SparkSession, run: FeedRun) -> DataFrame:
    """The summary written by the latest batch that reached new rows."""
    summaries = spark.read.parquet(f"{run.output}/summary")
    latest = summaries.agg(F.max("batch")).collect()[0][0]
    return summaries.where(F.col("batch") == latest).drop("batch")


def stream_tax_rate_summary_job(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """The county tax-rate summary kept current from the transfer feed."""
    run = FeedRun.at(spark, "tax_rate_summary_stream", progress)
    tax_rate_summary_stream(sales_feed(spark, tables_dir), read_parcels(spark, tables_dir),
                            read_land_use_types(spark, tables_dir), run)
    return read_tax_rate_summary(spark, run)

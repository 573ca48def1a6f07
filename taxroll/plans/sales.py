"""Sales of the roll by county and by kind of dwelling: the seasonal pattern of sales, how far
the external value estimate recorded with each sale was off, and tax rates per land-use type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import is_missing, label_by_substring, nan_to_null
from taxroll.operators.cleaning import drop_duplicate_rows, drop_null_rows
from taxroll.operators.profile import describe_numeric
from taxroll.operators.quantiles import exact_percentile_columns
from taxroll.plans.properties import sales_per_parcel, single_unit_parcels
from taxroll.plans.roll import current_parcels_of
from taxroll.session import materialize
from taxroll.sources.tables import read_land_use_types, read_parcels, read_transfers


def parcel_counties(parcels: DataFrame) -> DataFrame:
    """``(parcelid, county)`` from each parcel's current record; parcels of other counties
    keep a null county."""
    current = current_parcels_of(parcels.select("id", "parcelid", "assessmentyear", "fips",
                                                "propertylandusetypeid"))
    return current.select(
        "parcelid",
        label_by_substring(F.col("fips").cast("string"), presets.COUNTY_SUBSTRING_RULES).alias("county"),
        "propertylandusetypeid",
    )


def distinct_sales(transfers: DataFrame) -> DataFrame:
    """One row per sale id: rows equal in id are copies of one sale."""
    return transfers.dropDuplicates(["id"])


def sales_by_county_month(transfers: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct sales of single-unit properties per county and calendar month of sale.

    Sales are first counted per parcel and month, so a bulk-sold parcel reaches the join with
    its county as at most one row per month and task."""
    per_parcel = distinct_sales(transfers).where(F.col("transactiondate").isNotNull()).groupBy(
        "parcelid", F.trunc("transactiondate", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("_sales"))
    counties = parcel_counties(parcels).where(
        F.col("county").isNotNull()
        & F.col("propertylandusetypeid").isin(list(presets.SINGLE_UNIT_LAND_USE)))
    return per_parcel.join(counties, "parcelid").groupBy("county", "month").agg(
        F.sum("_sales").cast("long").alias("sales"))


def sales_by_county_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When in the year are single-unit properties sold, county by county?"""
    return sales_by_county_month(read_transfers(spark, tables_dir), read_parcels(spark, tables_dir))


def sale_log_error_by_county(transfers: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distribution of the estimate's log error over distinct sales per county of the sold
    parcel: count, mean, sample std, min, linear quartiles, max and mean absolute error."""
    sales = distinct_sales(transfers).select("parcelid", nan_to_null("logerror").alias("logerror"))
    counties = parcel_counties(parcels).where(F.col("county").isNotNull()).select("parcelid", "county")
    rows = sales.join(counties, "parcelid")
    described = describe_numeric(rows, ["logerror"], by=["county"]).drop("column")
    mean_abs = rows.groupBy("county").agg(F.avg(F.abs("logerror")).alias("mean_abs"))
    return described.join(mean_abs, "county")


def sale_log_error_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far off was the external value estimate at the time of sale, per county?"""
    return sale_log_error_by_county(read_transfers(spark, tables_dir), read_parcels(spark, tables_dir))


def tax_rate_by_land_use(parcels: DataFrame, transfers: DataFrame, land_use_types: DataFrame) -> DataFrame:
    """Tax-rate distribution per land-use type of the single-unit extract: the cleaning job's
    rules (complete, distinct rows; rate in percent of value, null for a zero value) with the
    land-use type kept, then count, mean, sample std, min, linear quartiles and max per type.

    The lookup side is filtered to the listed codes, and its key is unique, so it holds at most
    as many rows as there are codes and is broadcast."""
    props = single_unit_parcels(parcels, land_use_types).select(
        *presets.EXTRACT_COLUMNS, "propertylandusetypeid")
    reached = props.join(sales_per_parcel(transfers).select("parcelid"), "parcelid", "left_semi")
    rows = drop_duplicate_rows(drop_null_rows(reached)).select(
        "propertylandusetypeid",
        (F.try_divide(F.col("taxamount"), F.col("taxvaluedollarcnt")) * F.lit(100.0)).alias("tax_rate"))
    names = land_use_types.where(
        F.col("propertylandusetypeid").isin(list(presets.SINGLE_UNIT_LAND_USE)))
    described = describe_numeric(rows, ["tax_rate"], by=["propertylandusetypeid"]).drop("column")
    return described.join(F.broadcast(names), "propertylandusetypeid").select(
        "propertylandusetypeid", "propertylandusedesc", "count", "mean", "std", "min", "q25",
        "q50", "q75", "max")


def tax_rate_by_land_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do tax rates differ by kind of single-unit dwelling?"""
    return tax_rate_by_land_use(read_parcels(spark, tables_dir), read_transfers(spark, tables_dir),
                                read_land_use_types(spark, tables_dir))


def value_index_by_zip(transfers: DataFrame, parcels: DataFrame) -> DataFrame:
    """Median assessed value of the single-unit properties sold per postal area and quarter.

    A property counts once a quarter however often it sold, so bulk sales do not move the median."""
    sold = distinct_sales(transfers.select("id", "parcelid", "transactiondate")).where(
        F.col("transactiondate").isNotNull()
    ).groupBy("parcelid", F.trunc("transactiondate", "quarter").alias("quarter")).agg(F.count(F.lit(1)).alias("sales"))
    current = current_parcels_of(parcels.select(
        "id", "parcelid", "assessmentyear", "propertylandusetypeid", "regionidzip", "taxvaluedollarcnt"))
    valued = current.where(
        F.col("propertylandusetypeid").isin(list(presets.SINGLE_UNIT_LAND_USE))
        & ~is_missing("regionidzip") & ~is_missing("taxvaluedollarcnt"))
    rows = materialize(sold.join(valued, "parcelid"), "sold_properties")
    keys = ["regionidzip", "quarter"]
    counts = rows.groupBy(*keys).agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("properties"))
    medians = exact_percentile_columns(rows, "taxvaluedollarcnt", [0.5], ["median_value"], keys)
    return counts.join(medians, keys).select(*keys, "sales", "properties", "median_value")


def sales_price_proxy_by_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do values of sold properties move from quarter to quarter in each postal area?"""
    return value_index_by_zip(read_transfers(spark, tables_dir), read_parcels(spark, tables_dir))

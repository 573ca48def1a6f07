"""What a home's nearest neighbours say about its assessed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import is_missing
from taxroll.operators.cleaning import drop_columns
from taxroll.operators.neighbours import with_neighbours
from taxroll.operators.quantiles import exact_percentiles
from taxroll.plans.roll import CURRENT_ORDER, current_parcels_of
from taxroll.session import materialize
from taxroll.sources.tables import read_parcels

COMPARABLES = 5
# A degree of longitude is 0.83 times as long as one of latitude here; both are squared.
DISTANCE_WEIGHTS = (10_000.0, 6_889.0)

HOME_COLUMNS = (
    "parcelid", "latitude", "longitude", "regionidzip", "propertylandusetypeid", "calculatedfinishedsquarefeet", "taxvaluedollarcnt",
)


def median_of(values: Column) -> Column:
    """Median of a short array without nulls; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def current_homes(parcels: DataFrame) -> DataFrame:
    """The current record of every parcel, with just the columns that ``comparable_valuation`` needs."""
    return current_parcels_of(parcels.select(*HOME_COLUMNS, *CURRENT_ORDER))


def comparable_valuation(current: DataFrame, comparables: int = COMPARABLES) -> DataFrame:
    """Value single-unit parcels by their area and the median price per area of their nearest neighbours.

    ``current`` holds one record per parcel. Parcels without position, area or value are neither valued nor compared."""
    area, value = F.col("calculatedfinishedsquarefeet"), F.col("taxvaluedollarcnt")
    homes = current.where(
        F.col("propertylandusetypeid").isin(*presets.SINGLE_UNIT_LAND_USE) & ~is_missing("latitude") & ~is_missing("longitude")
        & ~is_missing("calculatedfinishedsquarefeet") & (area > 0) & ~is_missing("taxvaluedollarcnt") & (value > 0)
    ).select("parcelid", "latitude", "longitude", "regionidzip", area.alias("area"), value.alias("tax_value"))
    near = with_neighbours(homes, comparables, "parcelid", "latitude", "longitude", F.col("tax_value") / F.col("area"), DISTANCE_WEIGHTS)
    prices = F.transform("neighbours", lambda n: n["value"])
    return near.select(
        "parcelid", "tax_value", F.size("neighbours").alias("comparables"), (F.col("area") * median_of(prices)).alias("estimate"), "regionidzip")


def comparable_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An independent check on modelled values: what would each home be worth at its five nearest neighbours' prices?"""
    return drop_columns(comparable_valuation(current_homes(read_parcels(spark, tables_dir))), ["regionidzip"])


def assessment_equity(valued: DataFrame) -> DataFrame:
    """Per postal area, how far assessments stray from the estimates, and whether dear homes are assessed lower."""
    ratio = F.col("tax_value") / F.col("estimate")
    homes = materialize(
        valued.where(F.col("estimate").isNotNull() & ~is_missing("regionidzip")).select("regionidzip", "tax_value", "estimate", ratio.alias("ratio")),
        "assessment_ratios",
    )
    medians = exact_percentiles(homes, "ratio", [0.5], by=["regionidzip"]).select("regionidzip", F.col("value").alias("median_ratio"))
    level = F.sum("tax_value") / F.sum("estimate")
    return homes.join(medians, "regionidzip").groupBy("regionidzip", "median_ratio").agg(
        F.count("*").alias("properties"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio")).alias("dispersion"),
        (F.avg("ratio") / level).alias("regressivity"),
    ).select("regionidzip", "properties", "median_ratio", "dispersion", "regressivity")


def assessment_equity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly is each postal area assessed, judged by comparable neighbours?"""
    return assessment_equity(comparable_valuation(current_homes(read_parcels(spark, tables_dir))))

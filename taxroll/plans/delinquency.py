"""Exploration of tax delinquency: a binary-target table built from the raw roll, and the
profiles, tests and distribution tables over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import flag, label_by_substring, nan_to_null, percent_ratio
from taxroll.operators.distributions import kernel_density, letter_values
from taxroll.operators.inference import (
    chi_square_test,
    expected_frequencies,
    mann_whitney_one_sided,
    mann_whitney_test,
    target_rate_by_category,
)
from taxroll.operators.joins import join_small
from taxroll.operators.profile import crosstab, crosstab_margins, describe_numeric, melt
from taxroll.operators.sampling import sample_by_group
from taxroll.plans.roll import current_parcels_of
from taxroll.sources.tables import read_parcels

# Text around the delinquency flag that is not part of it: any Unicode white space.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"
SAMPLE_SEED = 123


def delinquency_view(parcels: DataFrame) -> DataFrame:
    """One row per parcels row: id, target (1 when the delinquency flag is 'Y' ignoring case
    and surrounding white space), county from the county code, pool (1 when it has one), the
    value and area with NaN as null, and the tax rate in percent (null when either input is
    missing or the value is 0)."""
    flag_text = F.upper(F.regexp_replace(F.col("taxdelinquencyflag"), _SURROUNDING_SPACE, ""))
    value = nan_to_null("taxvaluedollarcnt")
    return parcels.select(
        "id",
        flag(flag_text == F.lit("Y")).alias("target"),
        label_by_substring(F.col("fips").cast("string"), presets.COUNTY_SUBSTRING_RULES).alias("county"),
        flag(nan_to_null("poolcnt") > 0).alias("pool"),
        value.alias("tax_value"),
        nan_to_null("calculatedfinishedsquarefeet").alias("finished_sqft"),
        percent_ratio(nan_to_null("taxamount"), value).alias("tax_rate"),
    )


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency_view(read_parcels(spark, tables_dir))


def delinquency_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary-target exploration table of the parcel roll."""
    return view(spark, tables_dir)


def describe_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each measure per delinquency target value."""
    d = describe_numeric(view(spark, tables_dir), presets.DELINQUENCY_MEASURES, by=["target"])
    return d.withColumnRenamed("column", "measure")


def crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each county and target pair, zeros included."""
    return crosstab(view(spark, tables_dir), "county", "target").select("county", "target", "count")


def crosstab_margins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County by target counts with row, column and grand totals."""
    return crosstab_margins(view(spark, tables_dir), "county", "target")


def melt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of the delinquency table in long form."""
    return melt(view(spark, tables_dir), ["id", "target"], presets.DELINQUENCY_MEASURES)


def chi_square_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence test of county and of pool against delinquency."""
    return chi_square_test(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES, "target")


def expected_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and expected counts per category level and target."""
    return expected_frequencies(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES, "target")


def mann_whitney_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-sum test of each measure between current and delinquent parcels."""
    return mann_whitney_test(view(spark, tables_dir), presets.DELINQUENCY_MEASURES, "target")


def mann_whitney_one_sided_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether current parcels have lower, or higher, measures than delinquent ones."""
    return mann_whitney_one_sided(view(spark, tables_dir), presets.DELINQUENCY_MEASURES, "target")


def target_rate_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delinquency rate per county and per pool level with a 95% interval."""
    return target_rate_by_category(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES, "target")


def letter_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-value quantiles of each measure per delinquency target."""
    return letter_values(view(spark, tables_dir), presets.DELINQUENCY_MEASURES, ["target"])


def density_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of tax rate per county and target."""
    rows = view(spark, tables_dir).where(F.col("county").isNotNull())
    return kernel_density(rows, "tax_rate", ["county", "target"]).select(
        "county", "target", "point", "x", "density")


def sample_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 records per county and target, with each group's mean tax value."""
    rows = view(spark, tables_dir).where(F.col("county").isNotNull())
    sample = sample_by_group(rows, ["county", "target"], "id", n=100, seed=SAMPLE_SEED)
    means = rows.groupBy("county", "target").agg(F.avg("tax_value").alias("group_mean"))
    return join_small(sample, means, ["county", "target"]).select(
        "id", "county", "target", "tax_value", "group_mean")


def delinquency_by_county_year(parcels: DataFrame) -> DataFrame:
    """Delinquent parcels per county and year of delinquency over the current record of each
    parcel, with the county's current parcels and the share they make up. The two-digit year
    becomes a calendar year (6 is 2006); delinquent records without a usable year are left
    out of the year rows but stay in the county totals."""
    current = current_parcels_of(parcels.select(
        "id", "parcelid", "assessmentyear", "fips", "taxdelinquencyflag", "taxdelinquencyyear"))
    flag_text = F.upper(F.regexp_replace(F.col("taxdelinquencyflag"), _SURROUNDING_SPACE, ""))
    year = nan_to_null("taxdelinquencyyear")
    rows = current.select(
        label_by_substring(F.col("fips").cast("string"), presets.COUNTY_SUBSTRING_RULES).alias("county"),
        (flag_text == F.lit("Y")).alias("_delinquent"),
        (F.lit(2000) + year).cast("int").alias("delinquency_year"),
    ).where(F.col("county").isNotNull())
    totals = rows.groupBy("county").agg(F.count(F.lit(1)).alias("county_parcels"))
    per_year = rows.where(F.col("_delinquent") & F.col("delinquency_year").isNotNull()).groupBy(
        "county", "delinquency_year").agg(F.count(F.lit(1)).alias("parcels"))
    return join_small(per_year, totals, "county").select(
        "county", "delinquency_year", "parcels", "county_parcels",
        (F.col("parcels") / F.col("county_parcels")).alias("share"))


def delinquency_by_county_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current parcels of each county fell delinquent, by year of delinquency?"""
    return delinquency_by_county_year(read_parcels(spark, tables_dir))

"""Summaries of the cleaned and split properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators.distributions import (
    box_summary,
    histogram,
    histogram_auto,
    pair_grid,
    scatter_density,
    trend_lines,
)
from taxroll.operators.inference import pearson_test, welch_t_test
from taxroll.operators.outliers import iqr_fences, trim_outliers
from taxroll.operators.profile import (
    column_statistics,
    correlation_matrix,
    describe_numeric,
    frequency_table,
    rank_target_correlations,
)
from taxroll.operators.quantiles import approx_percentiles, exact_percentiles
from taxroll.operators.sampling import head_rows, sample_rows
from taxroll.plans.properties import cleaned_from_roll, load_roll, train_rows
from taxroll.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned properties, written once and read back: the summaries below scan them
    several times (counts, then percentiles), and the join and distinct behind them should run
    once."""
    return materialize(cleaned_from_roll(load_roll(spark, tables_dir)), "cleaned_properties")


def tax_rate_summary_by_county(cleaned_rows: DataFrame) -> DataFrame:
    """Distribution of tax rates per non-null county: count, mean, sample std, min, linear
    quartiles and max."""
    described = describe_numeric(
        cleaned_rows.where(F.col("county").isNotNull()), ["tax_rate"], by=["county"]
    )
    return described.drop("column")


def tax_rate_summary_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How are tax rates distributed in each county? The minimum end-to-end answer."""
    return tax_rate_summary_by_county(cleaned(spark, tables_dir))


def frequency_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of each county among the cleaned properties."""
    return frequency_table(cleaned(spark, tables_dir), "county")


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each measure of the cleaned properties."""
    return describe_numeric(cleaned(spark, tables_dir), presets.MEASURES)


def exact_quantiles(cleaned_rows: DataFrame, measures=("tax_value", "tax_rate")) -> DataFrame:
    """Exact quartiles and median of each measure per county and over all rows."""
    # All segments of all measures in one long frame, so one percentile plan covers them.
    out = None
    for m in measures:
        seg = cleaned_rows.where(F.col("county").isNotNull()).select(
            F.col("county").alias("segment"), F.col(m).alias("value"))
        everything = cleaned_rows.select(F.lit("all").alias("segment"), F.col(m).alias("value"))
        part = seg.unionByName(everything).withColumn("measure", F.lit(m))
        out = part if out is None else out.unionByName(part)
    q = exact_percentiles(out, "value", QUARTILES, by=["measure", "segment"])
    return q.select("measure", "segment", "p", "value")


def exact_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and median of tax value and tax rate per county and overall."""
    return exact_quantiles(cleaned(spark, tables_dir))


def approx_quantiles_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of tax rate per county, rank error within 1% of n."""
    rows = cleaned(spark, tables_dir).where(F.col("county").isNotNull())
    return approx_percentiles(rows, "tax_rate", QUARTILES, by=["county"], relative_rank_error=0.01)


def iqr_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences of each measure of the cleaned properties, columns independent."""
    return iqr_fences(cleaned(spark, tables_dir), presets.MEASURES)


def trim_outliers_both_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned properties trimmed at both fences, column by column with recomputed fences."""
    base = materialize(cleaned(spark, tables_dir), "cleaned_properties")
    trimmed, _fences = trim_outliers(base, presets.MEASURES, both_sides=True)
    return trimmed


def head_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five cleaned rows by parcelid, tax_value, tax_amount and build_year."""
    return head_rows(
        cleaned(spark, tables_dir), ["parcelid", "tax_value", "tax_amount", "build_year"], n=5
    ).select("rank", *presets.CLEAN_COLUMNS)


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three cleaned rows drawn without replacement, repeatable under the seed."""
    return sample_rows(cleaned(spark, tables_dir), n=3, seed=presets.SPLIT_SEED)


def column_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, variance and max of training tax values, overall and per county."""
    return column_statistics(train_rows(spark, tables_dir), "tax_value", segment="county")


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of measures of the training rows, lower triangle."""
    return correlation_matrix(train_rows(spark, tables_dir), presets.MEASURES)


def rank_target_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each numeric training column with tax value, most negative first."""
    cols = ["num_bedroom", "num_bathroom", "finished_sqft", "tax_value", "build_year",
            "tax_amount", "fips", "tax_rate"]
    return rank_target_correlations(train_rows(spark, tables_dir), cols, presets.LABEL)


def histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-bin histogram of tax rates over all cleaned properties."""
    return histogram(cleaned(spark, tables_dir), "tax_rate", bins=40)


def histogram_auto_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of each measure with an automatically chosen bin width."""
    return histogram_auto(cleaned(spark, tables_dir), presets.MEASURES)


def histogram_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-bin histogram of tax value per county, each county with its own edges."""
    rows = cleaned(spark, tables_dir).where(F.col("county").isNotNull())
    return histogram(rows, "tax_value", bins=10, by=["county"])


def box_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of each measure of the cleaned properties."""
    return box_summary(cleaned(spark, tables_dir), presets.MEASURES)


def usual_tax_rates(rows: DataFrame) -> DataFrame:
    """Rows with a county, after one pooled two-sided IQR trim of the tax rate over all rows."""
    trimmed, _fences = trim_outliers(rows, ["tax_rate"], both_sides=True)
    return trimmed.where(F.col("county").isNotNull())


def tax_rate_by_county(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of the trimmed tax rates per county with each county's own edges."""
    return histogram(usual_tax_rates(rows), "tax_rate", bins=bins, by=["county"])


def histogram_auto_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tax rates of training rows per county, each with its own automatic bin width."""
    rates = usual_tax_rates(train_rows(spark, tables_dir))
    return histogram_auto(rates, ["tax_rate"], by=["county"]).drop("column")


def tax_rate_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-rate histogram per county on the training split after a pooled outlier trim."""
    return tax_rate_by_county(train_rows(spark, tables_dir))


def scatter_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts on a 50 x 50 grid of tax value against finished area and build year."""
    return scatter_density(train_rows(spark, tables_dir), ["finished_sqft", "build_year"],
                           presets.LABEL, bins=50)


def trend_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of tax value on each candidate measure, with standard errors."""
    return trend_lines(train_rows(spark, tables_dir),
                       ["num_bedroom", "num_bathroom", "finished_sqft", "build_year"], presets.LABEL)


def pair_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned joint counts of the key measures per county, with each measure's histogram."""
    return pair_grid(train_rows(spark, tables_dir),
                     ["num_bedroom", "num_bathroom", "finished_sqft", "tax_value"],
                     bins=20, by="county").select("county", "x", "y", "xbin", "ybin", "count")


def pearson_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is finished area linearly correlated with tax value on the training split?"""
    return pearson_test(train_rows(spark, tables_dir), "finished_sqft", presets.LABEL)


def welch_t_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do homes with fewer than four bedrooms have a lower mean tax value than larger ones?"""
    return welch_t_test(train_rows(spark, tables_dir), presets.LABEL,
                        F.col("num_bedroom") < 4, F.col("num_bedroom") > 3, alternative="less")

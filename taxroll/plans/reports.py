"""Exploration reports over the delinquency table: univariate, bivariate (category and measure
against the target) and multivariate. Each report gathers its sections into one long table:

``section``    which analysis the row belongs to (e.g. 'frequency', 'chi_square'),
``subject``    the column or measure analysed,
``level``      a category level, bin, depth, target value or sample id (as text, may be null),
``statistic``  the name of the number,
``value``      the number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.operators.distributions import box_whiskers, histogram_with_bins, kernel_density, letter_values, pair_grid, value_range
from taxroll.operators.inference import (
    chi_square_test,
    expected_frequencies,
    mann_whitney_test,
    target_rate_by_category,
)
from taxroll.operators.profile import crosstab_margins, describe_long, describe_numeric, frequency_table, long_measures, melt
from taxroll.operators.sampling import sample_by_group
from taxroll.plans.delinquency import SAMPLE_SEED, view
from taxroll.session import materialize

REPORT_COLUMNS = ("section", "subject", "level", "statistic", "value")


def report_rows(df: DataFrame, section, subject, level, stats: Sequence[str]) -> DataFrame:
    """Unpivot the ``stats`` columns of ``df`` into report rows. ``subject`` and ``level`` are
    column names or Column expressions, ``section`` a name or a Column; a null ``level`` leaves the level empty."""
    subj = F.col(subject) if isinstance(subject, str) else subject
    if level is None:
        lvl = F.lit(None).cast("string")
    elif isinstance(level, str):
        lvl = F.col(level).cast("string")
    else:
        lvl = level.cast("string")
    entries = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
                        for s in stats])
    return df.select((F.lit(section) if isinstance(section, str) else section).alias("section"), subj.cast("string").alias("subject"),
                     lvl.alias("level"), F.inline(entries))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def counted_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The combinations of levels with their number of ``rows``, written: all that category sections need."""
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("rows")), "report_levels")


def measure_rows(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Non-null measures as ``column`` and ``value``, written once for all sections over them."""
    return materialize(long_measures(df, measures, keys).where(F.col("value").isNotNull()), "report_measures")


def label(*parts: str) -> Column:
    return F.concat_ws("|", *[F.col(p).cast("string") for p in parts])


SUMMARY = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def univariate_report(df: DataFrame, categories: Sequence[str], measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Frequency table of each category; summary, histogram and box numbers of each measure.

    The rows are read twice, to count levels and to write the measures. Histogram edges and box fences
    come from the summary."""
    levels = counted_levels(df, categories)
    parts = [report_rows(frequency_table(levels, c, weight="rows"), "frequency", F.lit(c), c, ["count", "percent"]) for c in categories]
    long = measure_rows(df, measures)
    summary = materialize(describe_long(long, ["column"]), "report_summary")
    parts.append(report_rows(summary, "summary", "column", None, SUMMARY))
    edges = value_range(summary.select("column", F.col("min").alias("_min"), F.col("max").alias("_max"), F.lit(bins).alias("_bins")))
    parts.append(report_rows(histogram_with_bins(long, ["column"], edges), "histogram", "column", "bin", ["lo", "hi", "count"]))
    quartiles = summary.select("column", F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3"))
    parts.append(report_rows(box_whiskers(long, quartiles), "box", "column", None,
                             ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond"]))
    return _union(parts)


def bivariate_categorical_report(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """Per category against the binary target: margins table, chi-square test, expected
    counts and target rate per level, all from one count of the rows."""
    levels = counted_levels(df, [*categories, target])
    parts = []
    for c in categories:
        margins = crosstab_margins(levels, c, target, weight="rows").withColumn("_level", label(c, target))
        parts.append(report_rows(margins, "margins", F.lit(c), "_level", ["count"]))
    parts.append(report_rows(chi_square_test(levels, categories, target, weight="rows"), "chi_square", "category", None,
                             ["dof", "statistic", "p"]))
    expected = expected_frequencies(levels, categories, target, weight="rows").withColumn("_level", label("level", "target"))
    parts.append(report_rows(expected, "expected", "category", "_level", ["observed", "expected"]))
    parts.append(report_rows(target_rate_by_category(levels, categories, target, weight="rows"), "target_rate",
                             "category", "level", ["n", "rate", "overall_rate", "lower", "upper"]))
    return _union(parts)


def bivariate_numeric_report(df: DataFrame, measures: Sequence[str], target: str,
                             sample_size: int = 100) -> DataFrame:
    """Per measure against the binary target: summaries per target value, the overall mean,
    the rank-sum test, letter values and a sample of values per target value.

    The rows are written once, with the columns needed."""
    rows = materialize(df.select("id", target, *measures), "report_rows")
    summary = materialize(describe_numeric(rows, measures, by=[target]), "report_summary")
    overall = summary.groupBy("column").agg((F.sum(F.col("mean") * F.col("count")) / F.sum("count")).alias("overall_mean"))
    letters = letter_values(rows, measures, [target]).withColumn("_level", label(target, "depth"))
    long = long_measures(rows, measures, ["id", target]).where(F.col("value").isNotNull())
    sample = sample_by_group(long, ["column", target], "id", sample_size, SAMPLE_SEED).withColumn("_level", label(target, "id"))
    return _union([
        report_rows(summary, "summary_by_target", "column", target, SUMMARY),
        report_rows(overall, "overall", "column", None, ["overall_mean"]),
        report_rows(mann_whitney_test(rows, measures, target), "rank_sum", "measure", None, ["n0", "n1", "u", "tie_term", "z", "p"]),
        report_rows(letters, "letter_values", "measure", "_level", ["lower", "upper", "mean"]),
        report_rows(sample, "sample", "column", "_level", ["value"]),
    ])


def multivariate_report(df: DataFrame, categories: Sequence[str], measures: Sequence[str],
                        target: str, sample_size: int = 100) -> DataFrame:
    """Per category, target and measure: kernel densities and group samples; pairwise binned
    grids of the measures per target value; letter values over the melted measures.

    The rows are written once, with the columns needed. Densities and samples of all categories are each one pass."""
    rows = materialize(df.select("id", target, *categories, *measures), "report_rows")
    levels = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("level")) for c in categories])
    by_level = rows.select("id", target, *measures, F.inline(levels)).where(F.col("level").isNotNull())
    long = long_measures(by_level, measures, ["category", "level", target])
    density = kernel_density(long, "value", ["category", "level", target, "column"]).withColumn("_level", label("level", target, "point"))
    sample = long_measures(
        sample_by_group(by_level, ["category", "level", target], "id", sample_size, SAMPLE_SEED), measures, ["category", "level", target, "id"]
    ).withColumn("_level", label("level", target, "id"))
    grid = pair_grid(rows, list(measures), bins=20, by=target).withColumn("_level", label(target, "y", "xbin", "ybin"))
    melted = melt(rows, ["id", target], measures).withColumnRenamed("value", "all_measures")
    letters = letter_values(melted, ["all_measures"], [target, "measurement"]).withColumn("_level", label(target, "measurement", "depth"))
    return _union([
        report_rows(density, F.concat(F.lit("density:"), "category"), "column", "_level", ["x", "density"]),
        report_rows(sample, F.concat(F.lit("sample:"), "category"), "column", "_level", ["value"]),
        report_rows(grid, "pair_grid", "x", "_level", ["count"]),
        report_rows(letters, "melted_letter_values", "measure", "_level", ["lower", "upper", "mean"]),
    ])


def univariate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column of the delinquency table alone."""
    return univariate_report(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES,
                             presets.DELINQUENCY_MEASURES)


def bivariate_categorical_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and pool against delinquency."""
    return bivariate_categorical_report(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES, "target")


def bivariate_numeric_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure against delinquency."""
    return bivariate_numeric_report(view(spark, tables_dir), presets.DELINQUENCY_MEASURES, "target")


def multivariate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories, target and measures together."""
    return multivariate_report(view(spark, tables_dir), presets.DELINQUENCY_CATEGORIES,
                               presets.DELINQUENCY_MEASURES, "target")

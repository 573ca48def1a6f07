"""Keeping incomplete properties: missing measures filled with the median of their county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import label_by_prefix, label_by_substring, nan_to_null, percent_ratio
from taxroll.operators.joins import join_small
from taxroll.operators.profile import long_measures
from taxroll.operators.quantiles import exact_percentiles
from taxroll.plans.properties import RollTables, acquire_properties, assign_split, load_roll
from taxroll.session import materialize

FILLED = ("bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "yearbuilt")
REQUIRED = ("taxvaluedollarcnt", "taxamount", "fips")


def impute_properties(roll: RollTables) -> DataFrame:
    """The distinct rows of the property extract with a value, a tax and a county code.

    A missing room count, area or build year becomes the median of training rows with the same
    county code, or of all training rows where that county has none; ``filled`` counts them. The
    other columns are those of the cleaned properties. Null and NaN are both missing."""
    extract = acquire_properties(roll, repeat_per_sale=False).select(
        *[c if c == "parcelid" else nan_to_null(c).alias(c) for c in presets.EXTRACT_COLUMNS])
    rows = materialize(extract.dropna(subset=REQUIRED).dropDuplicates(), "incomplete_properties")
    train = assign_split(rows).where(F.col("split") == "train")
    measures = long_measures(train, FILLED, ["fips"]).where(F.col("value").isNotNull())
    overall = {r["column"]: r["value"] for r in exact_percentiles(measures, "value", [0.5], by=["column"]).collect()}
    medians = exact_percentiles(measures, "value", [0.5], by=["fips", "column"]).groupBy("fips").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"{c}_median") for c in FILLED])
    missing = sum((F.col(c).isNull().cast("int") for c in FILLED), F.lit(0))
    complete = join_small(rows.withColumn("filled", missing), medians, "fips", "left").withColumns({
        c: F.coalesce(c, f"{c}_median", F.lit(overall.get(c)).cast("double")) for c in FILLED})
    code = F.col("fips").cast("string")
    return complete.withColumnsRenamed(presets.RENAMES).withColumns({
        "state": label_by_prefix(code, presets.STATE_PREFIX_RULES),
        "county": label_by_substring(code, presets.COUNTY_SUBSTRING_RULES),
        "tax_rate": percent_ratio("tax_amount", "tax_value"),
    }).select(*presets.CLEAN_COLUMNS, "filled")


def impute_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property of the extract with a known value and tax, gaps filled."""
    return impute_properties(load_roll(spark, tables_dir))

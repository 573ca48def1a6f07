"""The property extract and its preparation: acquire, clean, trim, split.

Each ``*_job`` function takes ``(spark, tables_dir)``, reads the roll tables below
``tables_dir`` and returns a DataFrame. The functions without the suffix take DataFrames and
are the reusable steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll import presets
from taxroll.functions.columns import unit_hash
from taxroll.operators.cleaning import clean_properties as clean_extract
from taxroll.operators.cleaning import filter_date_range, filter_in_list
from taxroll.operators.expand import repeat_rows
from taxroll.operators.joins import local_frame
from taxroll.operators.outliers import trim_outliers
from taxroll.session import materialize, report_path, write_table
from taxroll.sources.tables import read_land_use_types, read_parcels, read_transfers


@dataclass
class RollTables:
    parcels: DataFrame
    transfers: DataFrame
    land_use_types: DataFrame


def load_roll(spark: SparkSession, tables_dir: str) -> RollTables:
    return RollTables(
        read_parcels(spark, tables_dir),
        read_transfers(spark, tables_dir),
        read_land_use_types(spark, tables_dir),
    )


def single_unit_parcels(parcels: DataFrame, land_use_types: DataFrame) -> DataFrame:
    """Parcel rows with a single-unit land-use code that exists in the lookup table.

    The lookup is filtered to the listed codes first; its key is unique, so the broadcast side
    holds at most as many rows as there are listed codes."""
    codes = filter_in_list(
        land_use_types.select("propertylandusetypeid"),
        "propertylandusetypeid",
        presets.SINGLE_UNIT_LAND_USE,
    )
    kept = filter_in_list(parcels, "propertylandusetypeid", presets.SINGLE_UNIT_LAND_USE)
    return kept.join(F.broadcast(codes), "propertylandusetypeid", "left_semi")


def sales_per_parcel(transfers: DataFrame) -> DataFrame:
    """``(parcelid, sales)``: sale rows in the extract's date range per parcel, duplicates
    counted. Counted map-side first, so a parcel holding a large share of all sales reaches
    the shuffle as one row per task."""
    in_range = filter_date_range(
        transfers, "transactiondate", presets.SALE_DATE_FROM, presets.SALE_DATE_TO
    )
    return in_range.groupBy("parcelid").agg(F.count(F.lit(1)).alias("_sales"))


def acquire_properties(roll: RollTables, repeat_per_sale: bool = True) -> DataFrame:
    """Single-unit properties with a sale from May to August 2017, with the extract's eight
    columns.

    With ``repeat_per_sale`` each parcels row appears once per matching sale row, as the
    inner join of the two tables gives. The sale rows are first reduced to a count per parcel,
    so the join is on a unique key and a bulk-sold parcel does not pile all its sales into one
    join task; the copies are then generated by ``repeat_rows``, which spreads the copies of a
    bulk-sold parcel over many tasks.

    Without ``repeat_per_sale`` each matching parcels row appears once (a semi join), which is
    all the cleaning job needs since it keeps distinct rows only.
    """
    props = single_unit_parcels(roll.parcels, roll.land_use_types).select(*presets.EXTRACT_COLUMNS)
    sales = sales_per_parcel(roll.transfers)
    if not repeat_per_sale:
        return props.join(sales.select("parcelid"), "parcelid", "left_semi").select(
            *presets.EXTRACT_COLUMNS
        )
    matched = props.join(sales, "parcelid")
    return repeat_rows(matched, "_sales", "parcelid").select(*presets.EXTRACT_COLUMNS)


def clean_properties(extract: DataFrame) -> DataFrame:
    """The cleaning job over an extract with the preset's names and rules."""
    return clean_extract(
        extract,
        renames=presets.RENAMES,
        state_rules=presets.STATE_PREFIX_RULES,
        county_rules=presets.COUNTY_SUBSTRING_RULES,
        output_columns=presets.CLEAN_COLUMNS,
    )


def cleaned_from_roll(roll: RollTables) -> DataFrame:
    """Cleaned properties straight from the roll. The cleaning keeps distinct rows, so the
    extract's repeats per sale are never generated."""
    return clean_properties(acquire_properties(roll, repeat_per_sale=False))


@dataclass
class Prepared:
    rows: DataFrame
    fences: list[tuple]


def prepare_properties(cleaned: DataFrame) -> Prepared:
    """Trim upper outliers column by column in the preset order and write the prepared
    table. The cleaned rows are written first, so every fence reads a materialized table."""
    base = materialize(cleaned, "cleaned_properties")
    trimmed, fences = trim_outliers(base, presets.MEASURES, both_sides=False)
    return Prepared(materialize(trimmed, "prepared_properties"), fences)


def assign_split(
    df: DataFrame,
    key: str = "parcelid",
    seed: int = presets.SPLIT_SEED,
    test_below: float = presets.SPLIT_TEST_BELOW,
    validate_below: float = presets.SPLIT_VALIDATE_BELOW,
) -> DataFrame:
    """Add ``split``: 'test', 'validate' or 'train' from a hash of the key, so every row of a
    key shares a split and the result does not depend on partitioning or row order."""
    u = unit_hash(seed, key)
    split = (
        F.when(u < F.lit(test_below), F.lit("test"))
        .when(u < F.lit(validate_below), F.lit("validate"))
        .otherwise(F.lit("train"))
    )
    return df.withColumn("split", split)


def fence_table(spark: SparkSession, fences: list[tuple]) -> DataFrame:
    """The fences of a trim in trim order."""
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("column", T.StringType()), *[
        T.StructField(c, T.DoubleType()) for c in ("q1", "q3", "lower", "upper")]])
    return local_frame(spark, [(i, *f) for i, f in enumerate(fences, 1)], schema)


# Jobs over the roll tables.


def acquire_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per single-unit parcels row and matching May-August 2017 sale."""
    return acquire_properties(load_roll(spark, tables_dir))


def clean_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete rows of the extract, renamed, with state, county and tax rate."""
    return cleaned_from_roll(load_roll(spark, tables_dir))


def prepare_properties_job(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Cleaned properties after the sequential upper-outlier trim, as a written table.

    The table ``upper_fences`` in ``reports`` tells where each column was cut."""
    prepared = prepare_properties(cleaned_from_roll(load_roll(spark, tables_dir)))
    write_table(fence_table(spark, prepared.fences), report_path(spark, reports, "upper_fences"))
    return prepared.rows


def split_properties_job(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Prepared properties with their train, validate or test split, as a written table.

    The table ``split_sizes`` in ``reports`` holds the number of rows of each split."""
    table = materialize(split_rows(spark, tables_dir), "split_properties")
    write_table(table.groupBy("split").agg(F.count("*").alias("rows")), report_path(spark, reports, "split_sizes"))
    return table


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``split_properties_job``, computed from the prepared table at each read."""
    return assign_split(prepare_properties(cleaned_from_roll(load_roll(spark, tables_dir))).rows)


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).where(F.col("split") == "train")

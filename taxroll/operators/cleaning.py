"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import (
    blank_to_null,
    is_missing,
    label_by_prefix,
    label_by_substring,
    percent_ratio,
)

_FLOATING = (T.DoubleType, T.FloatType)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; unlike ``df.drop`` an unknown name is an error, not a no-op."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    unknown = [c for c in mapping if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename unknown columns: {unknown}")
    return df.withColumnsRenamed(dict(mapping))


def filter_date_range(df: DataFrame, column: str, first: str, last: str) -> DataFrame:
    """Rows whose date lies from ``first`` to ``last``, both included; nulls leave."""
    return df.where(F.col(column).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is one of ``values``; nulls leave."""
    return df.where(F.col(column).isin(list(values)))


def filter_segment(df: DataFrame, condition: Column) -> DataFrame:
    return df.where(condition)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Empty and white-space-only text becomes null in every string column."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    if not strings:
        return df
    return df.select(*[blank_to_null(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def missing_value(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, _FLOATING):
        return is_missing(column)
    return F.col(column).isNull()


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop every row that has a missing value (null, or NaN) in any column."""
    cond = None
    for c in df.columns:
        miss = missing_value(df, c)
        cond = miss if cond is None else (cond | miss)
    return df.where(~cond) if cond is not None else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns. Duplicates are merged map-side before the shuffle, so a
    value repeated millions of times costs one row per task on the wire."""
    return df.dropDuplicates()


def clean_properties(
    extract: DataFrame,
    renames: Mapping[str, str],
    state_rules: Sequence[tuple[str, str]],
    county_rules: Sequence[tuple[str, str]],
    code_column: str = "fips",
    rate_numerator: str = "tax_amount",
    rate_denominator: str = "tax_value",
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean a property extract.

    In order: blank text becomes null; rows with any missing value (null or NaN) are dropped;
    exact duplicate rows are dropped; ``state`` and ``county`` are derived from the county code
    written as decimal text (``6037.0`` becomes ``'6037.0'``); measure columns are renamed; and
    ``tax_rate`` is the tax amount as a percentage of the value, null for a zero value.
    Rows equal except for their key both stay.
    """
    df = drop_duplicate_rows(drop_null_rows(blank_strings_to_null(extract)))
    text = F.col(code_column).cast("string")
    df = df.withColumns(
        {
            "state": label_by_prefix(text, state_rules),
            "county": label_by_substring(text, county_rules),
        }
    )
    df = rename_columns(df, renames)
    df = df.withColumn("tax_rate", percent_ratio(rate_numerator, rate_denominator))
    return df.select(*output_columns) if output_columns else df

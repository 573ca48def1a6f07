"""Reading the raw roll tables with declared schemas.

A raw export that lost a column or changed a type must stop the job at the read, not produce
nulls or wrong arithmetic later. ``read_table`` compares the stored schema with the declared
one, fails with a message naming every problem, and then selects only the declared columns so
the Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARCELS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("bathroomcnt", T.DoubleType()),
        T.StructField("bedroomcnt", T.DoubleType()),
        T.StructField("calculatedfinishedsquarefeet", T.DoubleType()),
        T.StructField("fips", T.DoubleType()),
        T.StructField("garagecarcnt", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("lotsizesquarefeet", T.DoubleType()),
        T.StructField("poolcnt", T.DoubleType()),
        T.StructField("propertycountylandusecode", T.StringType()),
        T.StructField("propertylandusetypeid", T.IntegerType()),
        T.StructField("propertyzoningdesc", T.StringType()),
        T.StructField("regionidzip", T.DoubleType()),
        T.StructField("yearbuilt", T.DoubleType()),
        T.StructField("structuretaxvaluedollarcnt", T.DoubleType()),
        T.StructField("taxvaluedollarcnt", T.DoubleType()),
        T.StructField("assessmentyear", T.DoubleType()),
        T.StructField("landtaxvaluedollarcnt", T.DoubleType()),
        T.StructField("taxamount", T.DoubleType()),
        T.StructField("taxdelinquencyflag", T.StringType()),
        T.StructField("taxdelinquencyyear", T.DoubleType()),
    ]
)

TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

LAND_USE_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("propertylandusetypeid", T.IntegerType()),
        T.StructField("propertylandusedesc", T.StringType()),
    ]
)

SCHEMAS = {
    "parcels": PARCELS_SCHEMA,
    "transfers": TRANSFERS_SCHEMA,
    "land_use_types": LAND_USE_TYPES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` listing every missing column and every type difference."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, table: str = "table"
) -> DataFrame:
    """Read a Parquet table, check it against ``schema`` and keep exactly its columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_roll_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the roll tables (parcels, transfers, land_use_types) from ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name], name)


def read_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_roll_table(spark, tables_dir, "parcels")


def read_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_roll_table(spark, tables_dir, "transfers")


def read_land_use_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_roll_table(spark, tables_dir, "land_use_types")

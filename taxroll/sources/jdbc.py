"""The property extract read from a relational database.

The three-table query runs inside the database. Spark reads its result in parallel: the query
becomes a derived table, and ``partitionColumn`` with bounds splits it into ``numPartitions``
ranges of parcel ids, each read by its own task over its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxroll import presets

# The extract as the database runs it: parcels joined to their sales and to the land-use
# lookup, single-unit codes, sales from May to August 2017.
EXTRACT_QUERY = f"""
SELECT p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet, p.taxvaluedollarcnt,
       p.yearbuilt, p.taxamount, p.fips, p.parcelid
FROM parcels p
JOIN transfers t ON p.parcelid = t.parcelid
JOIN land_use_types l ON p.propertylandusetypeid = l.propertylandusetypeid
WHERE t.transactiondate BETWEEN DATE '{presets.SALE_DATE_FROM}' AND DATE '{presets.SALE_DATE_TO}'
  AND p.propertylandusetypeid IN ({", ".join(str(c) for c in presets.SINGLE_UNIT_LAND_USE)})
"""


def read_extract_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Run the extract query in the database at ``url`` and read it in parallel.

    ``bounds`` are the lowest and highest parcel ids; when omitted they are asked of the
    database first with one small query."""
    options = dict(properties or {})
    if bounds is None:
        limits = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", "SELECT min(parcelid) AS lo, max(parcelid) AS hi FROM parcels")
            .options(**options)
            .load()
            .collect()[0]
        )
        bounds = (int(limits["lo"] or 0), int(limits["hi"] or 0))
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({EXTRACT_QUERY}) extract")
        .option("partitionColumn", "parcelid")
        .option("lowerBound", bounds[0])
        .option("upperBound", bounds[1] + 1)
        .option("numPartitions", num_partitions)
        .options(**options)
        .load()
        .select(*presets.EXTRACT_COLUMNS)
    )

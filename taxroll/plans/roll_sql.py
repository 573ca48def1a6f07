"""Reference SQL for the roll jobs and the sale-feed jobs, written for DuckDB over views named
``parcels``, ``transfers`` and ``land_use_types``. Tests compare the Spark jobs with these."""

from __future__ import annotations

# One current record per parcel: newest assessment year, then greatest id.
DEDUPE_PARCELS_LATEST_SQL = """
SELECT id, parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips,
       propertylandusetypeid, yearbuilt, taxvaluedollarcnt, assessmentyear, taxamount
FROM (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC, id DESC) AS rn
  FROM parcels
) WHERE rn = 1"""

PARCEL_SALE_COUNTS_SQL = """
SELECT parcelid, count(*) AS rows, count(DISTINCT id) AS sales,
       min(transactiondate) AS first_date, max(transactiondate) AS last_date
FROM transfers GROUP BY parcelid"""

ALIGN_COLUMNS_SQL = f"""
WITH cur AS ({DEDUPE_PARCELS_LATEST_SQL}),
sc AS ({PARCEL_SALE_COUNTS_SQL})
SELECT coalesce(cur.parcelid, sc.parcelid) AS parcelid, cur.taxvaluedollarcnt, sc.sales
FROM cur FULL OUTER JOIN sc ON cur.parcelid = sc.parcelid"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month,
       count(DISTINCT id) AS sales, count(*) AS rows
FROM transfers WHERE transactiondate IS NOT NULL GROUP BY 1"""

# White space as Java's Unicode-aware \\s sees it, plus the ASCII separator controls.
_BLANK = (r"^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$")

VALIDATE_PARCELS_SQL = f"""
WITH rep AS (SELECT id FROM parcels GROUP BY id HAVING count(*) > 1),
t AS (
  SELECT
    p.id IN (SELECT id FROM rep) AS id_repeated,
    NOT coalesce(p.fips IN (6037.0, 6059.0, 6111.0), false) AS fips_unknown,
    p.propertylandusetypeid IS NULL
      OR p.propertylandusetypeid NOT IN (SELECT propertylandusetypeid FROM land_use_types) AS land_use_unknown,
    p.taxvaluedollarcnt IS NULL OR isnan(p.taxvaluedollarcnt) AS value_missing,
    coalesce(NOT isnan(p.taxvaluedollarcnt) AND p.taxvaluedollarcnt <= 0, false) AS value_not_positive,
    p.taxamount IS NULL OR isnan(p.taxamount) AS tax_missing,
    p.calculatedfinishedsquarefeet IS NULL OR isnan(p.calculatedfinishedsquarefeet)
      OR coalesce(p.calculatedfinishedsquarefeet <= 0, false) AS area_missing,
    p.propertyzoningdesc IS NOT NULL
      AND regexp_matches(p.propertyzoningdesc, '{_BLANK}') AS zoning_blank
  FROM parcels p
)
SELECT rule, failed, total FROM (
  SELECT 'id_repeated' AS rule, count(*) FILTER (WHERE id_repeated) AS failed, count(*) AS total FROM t
  UNION ALL SELECT 'fips_unknown', count(*) FILTER (WHERE fips_unknown), count(*) FROM t
  UNION ALL SELECT 'land_use_unknown', count(*) FILTER (WHERE land_use_unknown), count(*) FROM t
  UNION ALL SELECT 'value_missing', count(*) FILTER (WHERE value_missing), count(*) FROM t
  UNION ALL SELECT 'value_not_positive', count(*) FILTER (WHERE value_not_positive), count(*) FROM t
  UNION ALL SELECT 'tax_missing', count(*) FILTER (WHERE tax_missing), count(*) FROM t
  UNION ALL SELECT 'area_missing', count(*) FILTER (WHERE area_missing), count(*) FROM t
  UNION ALL SELECT 'zoning_blank', count(*) FILTER (WHERE zoning_blank), count(*) FROM t
)"""

VALIDATE_TRANSFERS_SQL = """
WITH variants AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM transfers) GROUP BY id
),
t AS (
  SELECT
    tr.transactiondate IS NULL AS date_missing,
    tr.parcelid NOT IN (SELECT parcelid FROM parcels) AS parcel_unknown,
    coalesce(v.n > 1, false) AS id_conflict,
    coalesce(epoch_us(tr.recorded_at) // 86400000000 < (tr.transactiondate - DATE '1970-01-01'), false)
      AS recorded_before_sale,
    coalesce(epoch_us(tr.recorded_at)
      > CAST(tr.transactiondate - DATE '1970-01-01' + 60 AS BIGINT) * 86400000000, false) AS late
  FROM transfers tr JOIN variants v ON tr.id = v.id
)
SELECT rule, failed, total FROM (
  SELECT 'date_missing' AS rule, count(*) FILTER (WHERE date_missing) AS failed, count(*) AS total FROM t
  UNION ALL SELECT 'parcel_unknown', count(*) FILTER (WHERE parcel_unknown), count(*) FROM t
  UNION ALL SELECT 'repeated_row',
    (SELECT count(*) FROM transfers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)),
    count(*) FROM t
  UNION ALL SELECT 'id_conflict', count(*) FILTER (WHERE id_conflict), count(*) FROM t
  UNION ALL SELECT 'recorded_before_sale', count(*) FILTER (WHERE recorded_before_sale), count(*) FROM t
  UNION ALL SELECT 'late', count(*) FILTER (WHERE late), count(*) FROM t
)"""

# Parcel columns with their SQL type names, in schema order.
PARCEL_COLUMNS = (
    ("id", "bigint"), ("parcelid", "bigint"), ("bathroomcnt", "double"), ("bedroomcnt", "double"),
    ("calculatedfinishedsquarefeet", "double"), ("fips", "double"), ("garagecarcnt", "double"),
    ("latitude", "double"), ("longitude", "double"), ("lotsizesquarefeet", "double"),
    ("poolcnt", "double"), ("propertycountylandusecode", "string"), ("propertylandusetypeid", "int"),
    ("propertyzoningdesc", "string"), ("regionidzip", "double"), ("yearbuilt", "double"),
    ("structuretaxvaluedollarcnt", "double"), ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "double"), ("landtaxvaluedollarcnt", "double"), ("taxamount", "double"),
    ("taxdelinquencyflag", "string"), ("taxdelinquencyyear", "double"),
)


def _present(column: str, sql_type: str) -> str:
    if sql_type == "double":
        return f"{column} IS NOT NULL AND NOT isnan({column})"
    return f"{column} IS NOT NULL"


PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i} AS position, '{t}' AS type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_present(c, t)}) AS non_null, "
    f"count(*) - count(*) FILTER (WHERE {_present(c, t)}) AS nulls FROM parcels"
    for i, (c, t) in enumerate(PARCEL_COLUMNS, start=1)
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) FILTER (WHERE {_present(c, t)}) AS \"distinct\" FROM parcels"
    for c, t in PARCEL_COLUMNS
)

VALUE_COUNT_COLUMNS = (("bedroomcnt", "double"), ("bathroomcnt", "double"), ("fips", "double"),
                       ("propertylandusetypeid", "int"), ("propertycountylandusecode", "string"),
                       ("propertyzoningdesc", "string"))

VALUE_COUNTS_SQL = "WITH pairs AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM parcels WHERE {_present(c, t)}"
    for c, t in VALUE_COUNT_COLUMNS
) + """
),
counted AS (SELECT "column", value, count(*) AS count FROM pairs GROUP BY 1, 2)
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counted"""

ASSESSMENT_CHANGE_SQL = """
WITH y AS (
  SELECT parcelid,
         arg_max_null(CASE WHEN NOT isnan(taxvaluedollarcnt) THEN taxvaluedollarcnt END, id)
           FILTER (WHERE assessmentyear = 2015.0) AS before,
         arg_max_null(CASE WHEN NOT isnan(taxvaluedollarcnt) THEN taxvaluedollarcnt END, id)
           FILTER (WHERE assessmentyear = 2016.0) AS after,
         arg_max(fips, (assessmentyear, id)) AS fips
  FROM parcels GROUP BY parcelid
),
c AS (
  SELECT CASE WHEN contains(CAST(fips AS VARCHAR), '059') THEN 'Orange'
              WHEN contains(CAST(fips AS VARCHAR), '037') THEN 'Los Angeles'
              WHEN contains(CAST(fips AS VARCHAR), '111') THEN 'Ventura' END AS county,
         CASE WHEN before = 0 THEN NULL ELSE (after - before) / before * 100 END AS change
  FROM y
)
SELECT county, count(change) AS count, avg(change) AS mean, stddev_samp(change) AS std,
       min(change) AS min, quantile_cont(change, 0.25) AS q25, quantile_cont(change, 0.5) AS q50,
       quantile_cont(change, 0.75) AS q75, max(change) AS max
FROM c WHERE county IS NOT NULL AND change IS NOT NULL GROUP BY county"""

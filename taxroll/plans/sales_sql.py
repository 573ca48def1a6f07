"""Reference SQL for the sales-by-county jobs, written for DuckDB over views named ``parcels``
and ``transfers``. Tests compare the Spark jobs with these."""

from __future__ import annotations

PARCEL_COUNTIES_CTE = """
cur AS (
  SELECT parcelid, propertylandusetypeid,
         CASE WHEN contains(CAST(fips AS VARCHAR), '059') THEN 'Orange'
              WHEN contains(CAST(fips AS VARCHAR), '037') THEN 'Los Angeles'
              WHEN contains(CAST(fips AS VARCHAR), '111') THEN 'Ventura' END AS county
  FROM (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC, id DESC) AS rn
        FROM parcels) WHERE rn = 1
),
sales AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM transfers) WHERE k = 1)"""

SALES_BY_COUNTY_MONTH_SQL = "WITH" + PARCEL_COUNTIES_CTE + """
SELECT cur.county, CAST(date_trunc('month', s.transactiondate) AS DATE) AS month, count(*) AS sales
FROM sales s JOIN cur ON s.parcelid = cur.parcelid
WHERE s.transactiondate IS NOT NULL AND cur.county IS NOT NULL
  AND cur.propertylandusetypeid IN (260, 261, 262, 263, 264, 266, 273, 276, 279)
GROUP BY 1, 2"""

SALE_LOG_ERROR_BY_COUNTY_SQL = "WITH" + PARCEL_COUNTIES_CTE + """,
r AS (
  SELECT cur.county, CASE WHEN isnan(s.logerror) THEN NULL ELSE s.logerror END AS e
  FROM sales s JOIN cur ON s.parcelid = cur.parcelid WHERE cur.county IS NOT NULL
)
SELECT county, count(e) AS count, avg(e) AS mean, stddev_samp(e) AS std, min(e) AS min,
       quantile_cont(e, 0.25) AS q25, quantile_cont(e, 0.5) AS q50, quantile_cont(e, 0.75) AS q75,
       max(e) AS max, avg(abs(e)) AS mean_abs
FROM r GROUP BY county"""

TAX_RATE_BY_LAND_USE_SQL = """
WITH reached AS (
  SELECT DISTINCT p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet, p.taxvaluedollarcnt,
         p.yearbuilt, p.taxamount, p.fips, p.parcelid, p.propertylandusetypeid
  FROM parcels p
  WHERE p.propertylandusetypeid IN (260, 261, 262, 263, 264, 266, 273, 276, 279)
    AND p.propertylandusetypeid IN (SELECT propertylandusetypeid FROM land_use_types)
    AND p.parcelid IN (SELECT parcelid FROM transfers
                       WHERE transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-08-31')
    AND p.bedroomcnt IS NOT NULL AND NOT isnan(p.bedroomcnt)
    AND p.bathroomcnt IS NOT NULL AND NOT isnan(p.bathroomcnt)
    AND p.calculatedfinishedsquarefeet IS NOT NULL AND NOT isnan(p.calculatedfinishedsquarefeet)
    AND p.taxvaluedollarcnt IS NOT NULL AND NOT isnan(p.taxvaluedollarcnt)
    AND p.yearbuilt IS NOT NULL AND NOT isnan(p.yearbuilt)
    AND p.taxamount IS NOT NULL AND NOT isnan(p.taxamount)
    AND p.fips IS NOT NULL AND NOT isnan(p.fips)
),
r AS (
  SELECT propertylandusetypeid,
         CASE WHEN taxvaluedollarcnt = 0 THEN NULL ELSE taxamount / taxvaluedollarcnt * 100 END AS tax_rate
  FROM reached
)
SELECT r.propertylandusetypeid, l.propertylandusedesc, count(tax_rate) AS count, avg(tax_rate) AS mean,
       stddev_samp(tax_rate) AS std, min(tax_rate) AS min, quantile_cont(tax_rate, 0.25) AS q25,
       quantile_cont(tax_rate, 0.5) AS q50, quantile_cont(tax_rate, 0.75) AS q75, max(tax_rate) AS max
FROM r JOIN land_use_types l ON r.propertylandusetypeid = l.propertylandusetypeid
GROUP BY r.propertylandusetypeid, l.propertylandusedesc"""

"""Reference SQL for the delinquency exploration jobs, written for DuckDB over a view named
``parcels``. Tests compare the Spark jobs with these."""

from __future__ import annotations

DELINQUENCY_VIEW_CTE = """
dv AS (
  SELECT id,
         CASE WHEN upper(regexp_replace(taxdelinquencyflag, '^\\s+|\\s+$', '', 'g')) = 'Y'
              THEN 1 ELSE 0 END AS target,
         CASE WHEN contains(CAST(fips AS VARCHAR), '059') THEN 'Orange'
              WHEN contains(CAST(fips AS VARCHAR), '037') THEN 'Los Angeles'
              WHEN contains(CAST(fips AS VARCHAR), '111') THEN 'Ventura' END AS county,
         CASE WHEN poolcnt > 0 AND NOT isnan(poolcnt) THEN 1 ELSE 0 END AS pool,
         CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS tax_value,
         CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL
              ELSE calculatedfinishedsquarefeet END AS finished_sqft,
         CASE WHEN taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt) OR taxvaluedollarcnt = 0
                   OR taxamount IS NULL OR isnan(taxamount) THEN NULL
              ELSE taxamount / taxvaluedollarcnt * 100 END AS tax_rate
  FROM parcels
)"""

DELINQUENCY_VIEW_SQL = "WITH" + DELINQUENCY_VIEW_CTE + "\nSELECT * FROM dv"

CROSSTAB_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """,
c AS (SELECT DISTINCT county FROM dv WHERE county IS NOT NULL),
g AS (SELECT DISTINCT target FROM dv WHERE county IS NOT NULL),
n AS (SELECT county, target, count(*) AS cnt FROM dv WHERE county IS NOT NULL GROUP BY 1, 2)
SELECT c.county, g.target, coalesce(n.cnt, 0) AS count
FROM c CROSS JOIN g LEFT JOIN n ON n.county = c.county AND n.target = g.target"""

MELT_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """
SELECT id, target, 'tax_value' AS measurement, tax_value AS value FROM dv
UNION ALL SELECT id, target, 'finished_sqft', finished_sqft FROM dv
UNION ALL SELECT id, target, 'tax_rate', tax_rate FROM dv"""

DESCRIBE_BY_GROUP_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """,
long AS (
  SELECT target, 'tax_value' AS measure, tax_value AS value FROM dv
  UNION ALL SELECT target, 'finished_sqft', finished_sqft FROM dv
  UNION ALL SELECT target, 'tax_rate', tax_rate FROM dv
)
SELECT target, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY target, measure"""

CROSSTAB_MARGINS_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """,
c AS (SELECT DISTINCT county FROM dv WHERE county IS NOT NULL),
g AS (SELECT DISTINCT target FROM dv WHERE county IS NOT NULL),
n AS (SELECT county, target, count(*) AS cnt FROM dv WHERE county IS NOT NULL GROUP BY 1, 2),
cells AS (
  SELECT c.county, CAST(g.target AS VARCHAR) AS target, coalesce(n.cnt, 0) AS count
  FROM c CROSS JOIN g LEFT JOIN n ON n.county = c.county AND n.target = g.target
)
SELECT county, target, count FROM cells
UNION ALL SELECT county, 'All', sum(count) FROM cells GROUP BY county
UNION ALL SELECT 'All', target, sum(count) FROM cells GROUP BY target
UNION ALL SELECT 'All', 'All', sum(count) FROM cells"""

EXPECTED_FREQUENCIES_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """,
long AS (
  SELECT 'county' AS category, county AS level, target FROM dv WHERE county IS NOT NULL
  UNION ALL SELECT 'pool', CAST(pool AS VARCHAR), target FROM dv WHERE pool IS NOT NULL
),
lv AS (SELECT DISTINCT category, level FROM long),
tg AS (SELECT DISTINCT category, target FROM long),
obs AS (SELECT category, level, target, count(*) AS n FROM long GROUP BY 1, 2, 3),
cells AS (
  SELECT lv.category, lv.level, tg.target, coalesce(obs.n, 0) AS observed
  FROM lv JOIN tg ON lv.category = tg.category
  LEFT JOIN obs ON obs.category = lv.category AND obs.level = lv.level AND obs.target = tg.target
)
SELECT category, level, target, observed,
       CAST(sum(observed) OVER (PARTITION BY category, level) AS DOUBLE)
         * sum(observed) OVER (PARTITION BY category, target)
         / sum(observed) OVER (PARTITION BY category) AS expected
FROM cells"""

# Letter-value depths cover groups of up to 2^40 values.
_MAX_DEPTH = 37

LETTER_VALUES_SQL = "WITH" + DELINQUENCY_VIEW_CTE + """,
long AS (
  SELECT target, 'tax_value' AS measure, tax_value AS value FROM dv WHERE tax_value IS NOT NULL
  UNION ALL SELECT target, 'finished_sqft', finished_sqft FROM dv WHERE finished_sqft IS NOT NULL
  UNION ALL SELECT target, 'tax_rate', tax_rate FROM dv WHERE tax_rate IS NOT NULL
),
g AS (SELECT target, measure, count(*) AS n, avg(value) AS mean FROM long GROUP BY 1, 2),
d AS (SELECT range AS depth FROM range(0, """ + str(_MAX_DEPTH + 1) + """)),
wanted AS (
  SELECT g.target, g.measure, d.depth, g.mean,
         CASE WHEN d.depth = 0 THEN 0.5 ELSE pow(2.0, -(d.depth + 1)) END AS pl,
         CASE WHEN d.depth = 0 THEN 0.5 ELSE 1 - pow(2.0, -(d.depth + 1)) END AS pu
  FROM g, d
  WHERE d.depth <= greatest(CAST(floor(log2(g.n)) AS INTEGER) - 3, 1)
),
sorted AS (
  SELECT target, measure, list(value ORDER BY value) AS vs, count(*) AS n FROM long GROUP BY 1, 2
)
SELECT w.target, w.measure, CAST(w.depth AS INTEGER) AS depth,
       s.vs[CAST(floor((s.n - 1) * w.pl) AS BIGINT) + 1]
         + (s.vs[CAST(ceil((s.n - 1) * w.pl) AS BIGINT) + 1] - s.vs[CAST(floor((s.n - 1) * w.pl) AS BIGINT) + 1])
         * ((s.n - 1) * w.pl - floor((s.n - 1) * w.pl)) AS lower,
       s.vs[CAST(floor((s.n - 1) * w.pu) AS BIGINT) + 1]
         + (s.vs[CAST(ceil((s.n - 1) * w.pu) AS BIGINT) + 1] - s.vs[CAST(floor((s.n - 1) * w.pu) AS BIGINT) + 1])
         * ((s.n - 1) * w.pu - floor((s.n - 1) * w.pu)) AS upper,
       w.mean
FROM wanted w JOIN sorted s ON w.target = s.target AND w.measure = s.measure"""

DELINQUENCY_BY_COUNTY_YEAR_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC, id DESC) AS rn
    FROM parcels) WHERE rn = 1
),
r AS (
  SELECT CASE WHEN contains(CAST(fips AS VARCHAR), '059') THEN 'Orange'
              WHEN contains(CAST(fips AS VARCHAR), '037') THEN 'Los Angeles'
              WHEN contains(CAST(fips AS VARCHAR), '111') THEN 'Ventura' END AS county,
         coalesce(upper(regexp_replace(taxdelinquencyflag, '^\\s+|\\s+$', '', 'g')) = 'Y', false) AS delinquent,
         CASE WHEN taxdelinquencyyear IS NULL OR isnan(taxdelinquencyyear) THEN NULL
              ELSE CAST(2000 + taxdelinquencyyear AS INTEGER) END AS delinquency_year
  FROM cur
),
t AS (SELECT county, count(*) AS county_parcels FROM r WHERE county IS NOT NULL GROUP BY county)
SELECT r.county, r.delinquency_year, count(*) AS parcels, t.county_parcels,
       count(*) / t.county_parcels AS share
FROM r JOIN t ON r.county = t.county
WHERE r.delinquent AND r.delinquency_year IS NOT NULL
GROUP BY r.county, r.delinquency_year, t.county_parcels"""

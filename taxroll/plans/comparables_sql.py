"""DuckDB reference SQL of the jobs over comparable homes: every home compared with every other."""

from taxroll import presets
from taxroll.plans.roll_sql import DEDUPE_PARCELS_LATEST_SQL

COMPARABLE_VALUATION_SQL = f"""
WITH homes AS (
  SELECT p.parcelid, p.latitude AS y, p.longitude AS x, p.calculatedfinishedsquarefeet AS area, p.taxvaluedollarcnt AS v
  FROM parcels p JOIN ({DEDUPE_PARCELS_LATEST_SQL}) c ON p.id = c.id
  WHERE p.propertylandusetypeid IN {presets.SINGLE_UNIT_LAND_USE}
    AND p.latitude IS NOT NULL AND NOT isnan(p.latitude) AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
    AND p.calculatedfinishedsquarefeet > 0 AND NOT isnan(p.calculatedfinishedsquarefeet)
    AND p.taxvaluedollarcnt > 0 AND NOT isnan(p.taxvaluedollarcnt)
), near AS (
  SELECT a.parcelid, b.v / b.area AS price, row_number() OVER (
    PARTITION BY a.parcelid
    ORDER BY 10000 * ((a.y - b.y) * (a.y - b.y)) + 6889 * ((a.x - b.x) * (a.x - b.x)), b.parcelid) AS place
  FROM homes a JOIN homes b ON a.parcelid <> b.parcelid
  QUALIFY place <= 5
)
SELECT h.parcelid, h.v AS tax_value, CAST(count(price) AS INTEGER) AS comparables, any_value(h.area) * median(price) AS estimate
FROM homes h LEFT JOIN near n ON h.parcelid = n.parcelid GROUP BY h.parcelid, h.v"""

ASSESSMENT_EQUITY_SQL = f"""
WITH ratios AS (
  SELECT p.regionidzip, v.tax_value, v.estimate, v.tax_value / v.estimate AS ratio
  FROM ({COMPARABLE_VALUATION_SQL}) v JOIN ({DEDUPE_PARCELS_LATEST_SQL}) c ON c.parcelid = v.parcelid JOIN parcels p ON p.id = c.id
  WHERE v.estimate IS NOT NULL AND p.regionidzip IS NOT NULL AND NOT isnan(p.regionidzip)
), medians AS (SELECT regionidzip, median(ratio) AS median_ratio FROM ratios GROUP BY 1)
SELECT regionidzip, count(*) AS properties, median_ratio, 100 * avg(abs(ratio - median_ratio)) / median_ratio AS dispersion,
       avg(ratio) / (sum(tax_value) / sum(estimate)) AS regressivity
FROM ratios JOIN medians USING (regionidzip) GROUP BY regionidzip, median_ratio"""

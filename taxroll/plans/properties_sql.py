"""Reference SQL for the property jobs, written for DuckDB over views named ``parcels``,
``transfers`` and ``land_use_types``. Tests run these next to the Spark jobs and compare."""

from __future__ import annotations

# The property extract: one row per parcels row and matching sale.
EXTRACT_CTE = """
extract AS (
  SELECT p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet, p.taxvaluedollarcnt,
         p.yearbuilt, p.taxamount, p.fips, p.parcelid
  FROM parcels p
  JOIN transfers t ON p.parcelid = t.parcelid
  JOIN land_use_types l ON p.propertylandusetypeid = l.propertylandusetypeid
  WHERE t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-08-31'
    AND p.propertylandusetypeid IN (260, 261, 262, 263, 264, 266, 273, 276, 279)
)"""

# Distinct complete extract rows, renamed, with state, county and tax rate.
CLEAN_CTE = EXTRACT_CTE + """,
complete AS (
  SELECT DISTINCT * FROM extract
  WHERE bedroomcnt IS NOT NULL AND NOT isnan(bedroomcnt)
    AND bathroomcnt IS NOT NULL AND NOT isnan(bathroomcnt)
    AND calculatedfinishedsquarefeet IS NOT NULL AND NOT isnan(calculatedfinishedsquarefeet)
    AND taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)
    AND yearbuilt IS NOT NULL AND NOT isnan(yearbuilt)
    AND taxamount IS NOT NULL AND NOT isnan(taxamount)
    AND fips IS NOT NULL AND NOT isnan(fips)
    AND parcelid IS NOT NULL
),
clean AS (
  SELECT parcelid,
         bedroomcnt AS num_bedroom,
         bathroomcnt AS num_bathroom,
         calculatedfinishedsquarefeet AS finished_sqft,
         taxvaluedollarcnt AS tax_value,
         yearbuilt AS build_year,
         taxamount AS tax_amount,
         fips,
         CASE WHEN starts_with(CAST(fips AS VARCHAR), '6') THEN 'California' END AS state,
         CASE WHEN contains(CAST(fips AS VARCHAR), '059') THEN 'Orange'
              WHEN contains(CAST(fips AS VARCHAR), '037') THEN 'Los Angeles'
              WHEN contains(CAST(fips AS VARCHAR), '111') THEN 'Ventura' END AS county,
         CASE WHEN taxvaluedollarcnt = 0 THEN NULL
              ELSE taxamount / taxvaluedollarcnt * 100 END AS tax_rate
  FROM complete
)"""

ACQUIRE_PROPERTIES_SQL = "WITH" + EXTRACT_CTE + "\nSELECT * FROM extract"

CLEAN_PROPERTIES_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean"

TAX_RATE_SUMMARY_BY_COUNTY_SQL = "WITH" + CLEAN_CTE + """
SELECT county,
       count(tax_rate) AS count,
       avg(tax_rate) AS mean,
       stddev_samp(tax_rate) AS std,
       min(tax_rate) AS min,
       quantile_cont(tax_rate, 0.25) AS q25,
       quantile_cont(tax_rate, 0.5) AS q50,
       quantile_cont(tax_rate, 0.75) AS q75,
       max(tax_rate) AS max
FROM clean
WHERE county IS NOT NULL
GROUP BY county"""

FREQUENCY_TABLE_SQL = "WITH" + CLEAN_CTE + """
SELECT county, count(*) AS count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM clean
WHERE county IS NOT NULL
GROUP BY county"""

DESCRIBE_NUMERIC_SQL = "WITH" + CLEAN_CTE + """,
long AS (
  UNPIVOT (SELECT num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount,
                  tax_rate FROM clean)
  ON num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount, tax_rate
  INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long
GROUP BY "column\""""

EXACT_QUANTILES_SQL = "WITH" + CLEAN_CTE + """,
segs AS (
  SELECT 'tax_value' AS measure, county AS segment, tax_value AS value FROM clean WHERE county IS NOT NULL
  UNION ALL SELECT 'tax_value', 'all', tax_value FROM clean
  UNION ALL SELECT 'tax_rate', county, tax_rate FROM clean WHERE county IS NOT NULL
  UNION ALL SELECT 'tax_rate', 'all', tax_rate FROM clean
),
q AS (
  SELECT measure, segment, quantile_cont(value, [0.25, 0.5, 0.75]) AS qs
  FROM segs WHERE value IS NOT NULL GROUP BY measure, segment
)
SELECT measure, segment, unnest([0.25, 0.5, 0.75]) AS p, unnest(qs) AS value FROM q"""

IQR_FENCES_SQL = "WITH" + CLEAN_CTE + """,
long AS (
  UNPIVOT (SELECT num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount,
                  tax_rate FROM clean)
  ON num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount, tax_rate
  INTO NAME "column" VALUE value
),
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
         max(value) AS mx
  FROM long GROUP BY "column"
)
SELECT "column", q1, q3, greatest(q1 - 1.5 * (q3 - q1), 0.0) AS lower,
       least(q3 + 1.5 * (q3 - q1), mx) AS upper
FROM q"""

HEAD_ROWS_SQL = "WITH" + CLEAN_CTE + """
SELECT row_number() OVER (ORDER BY parcelid, tax_value, tax_amount, build_year) AS rank, *
FROM clean
ORDER BY parcelid, tax_value, tax_amount, build_year
LIMIT 5"""

# Order of the sequential outlier trim.
TRIM_ORDER = ("num_bedroom", "num_bathroom", "finished_sqft", "tax_value", "build_year",
              "tax_amount", "tax_rate")


def _trim_ctes(both_sides: bool) -> str:
    """One fence and one filter per column, each over the rows the previous column left."""
    parts = ["t0 AS (SELECT * FROM clean)"]
    for i, c in enumerate(TRIM_ORDER, start=1):
        parts.append(
            f"f{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, "
            f"max({c}) AS mx FROM t{i - 1})"
        )
        low = "greatest(f.q1 - 1.5 * (f.q3 - f.q1), 0.0)" if both_sides else "0.0"
        parts.append(
            f"t{i} AS (SELECT t.* FROM t{i - 1} t, f{i} f WHERE t.{c} > {low} "
            f"AND t.{c} <= least(f.q3 + 1.5 * (f.q3 - f.q1), f.mx))"
        )
    return ",\n".join(parts)


PREPARED_CTE = CLEAN_CTE + ",\n" + _trim_ctes(False) + f",\nprepared AS (SELECT * FROM t{len(TRIM_ORDER)})"

SPLIT_CTE = PREPARED_CTE + """,
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('123:' || CAST(parcelid AS VARCHAR)), 1, 8)) AS BIGINT)
            / 4294967296.0 AS u
  FROM prepared
),
split AS (
  SELECT parcelid, num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount,
         fips, state, county, tax_rate,
         CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END AS split
  FROM hashed
)"""

PREPARE_PROPERTIES_SQL = "WITH" + PREPARED_CTE + "\nSELECT * FROM prepared"

TRIM_OUTLIERS_BOTH_SQL = ("WITH" + CLEAN_CTE + ",\n" + _trim_ctes(True)
                          + f"\nSELECT * FROM t{len(TRIM_ORDER)}")

SPLIT_PROPERTIES_SQL = "WITH" + SPLIT_CTE + "\nSELECT * FROM split"

COLUMN_STATISTICS_SQL = "WITH" + SPLIT_CTE + """,
train AS (SELECT * FROM split WHERE split = 'train'),
segs AS (
  SELECT 'all' AS segment, tax_value FROM train
  UNION ALL SELECT county, tax_value FROM train WHERE county IS NOT NULL
)
SELECT segment, count(tax_value) AS n, avg(tax_value) AS mean,
       quantile_cont(tax_value, 0.5) AS median, var_samp(tax_value) AS variance,
       max(tax_value) AS max
FROM segs GROUP BY segment"""

BASELINE_ERRORS_SQL = "WITH" + SPLIT_CTE + """,
b AS (SELECT avg(tax_value) AS baseline FROM split WHERE split = 'train')
SELECT split, count(*) AS n, b.baseline,
       sum((b.baseline - tax_value) * (b.baseline - tax_value)) AS sse,
       sum((b.baseline - tax_value) * (b.baseline - tax_value)) / count(*) AS mse,
       sqrt(sum((b.baseline - tax_value) * (b.baseline - tax_value)) / count(*)) AS rmse
FROM split, b GROUP BY split, b.baseline"""

CORRELATION_COLUMNS = TRIM_ORDER


def _r(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) = 0 OR regr_syy({y}, {x}) = 0 THEN NULL "
            f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


CORRELATION_MATRIX_SQL = "WITH" + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train')\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, {_r(x, y)} AS r FROM train"
        for i, x in enumerate(CORRELATION_COLUMNS) for y in CORRELATION_COLUMNS[:i]
    )

RANK_TARGET_COLUMNS = ("num_bedroom", "num_bathroom", "finished_sqft", "tax_value", "build_year",
                       "tax_amount", "fips", "tax_rate")

RANK_TARGET_CORRELATIONS_SQL = "WITH" + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train'),\n" + \
    "rs AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {_r(c, 'tax_value')} AS r FROM train" for c in RANK_TARGET_COLUMNS
    ) + "\n)\nSELECT feature, r, row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS rank FROM rs"


def _histogram(source: str, value: str, bins: int, group: str | None) -> str:
    """Equal-width bins from each group's minimum to maximum, the last bin closed, a zero range
    widened by 0.5 each way; a division's guess corrected against the edges."""
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON true"
    return f"""
v AS (SELECT {g}{value} AS x FROM {source} WHERE {value} IS NOT NULL{f' AND {group} IS NOT NULL' if group else ''}),
b AS (
  SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v {f'GROUP BY {group}' if group else ''}
),
gs AS (SELECT {g}x, lo, hi, (hi - lo) / {bins} AS w,
         least(greatest(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS INTEGER) + 1, 1), {bins}) AS guess
       FROM v JOIN b {on}),
binned AS (SELECT {g}CASE WHEN x < lo + (guess - 1) * w AND guess > 1 THEN guess - 1
                    WHEN x >= lo + guess * w AND guess < {bins} THEN guess + 1
                    ELSE guess END AS bin FROM gs),
counts AS (SELECT {g}bin, count(*) AS cnt FROM binned GROUP BY {g}bin),
grid AS (SELECT {g}i AS bin, lo + (i - 1) * ((hi - lo) / {bins}) AS lo,
                CASE WHEN i = {bins} THEN hi ELSE lo + i * ((hi - lo) / {bins}) END AS hi
         FROM b, range(1, {bins + 1}) r(i))
SELECT {f'grid.{group}, ' if group else ''}grid.bin, grid.lo, grid.hi, coalesce(counts.cnt, 0) AS count
FROM grid LEFT JOIN counts ON grid.bin = counts.bin{f' AND grid.{group} = counts.{group}' if group else ''}"""


HISTOGRAM_SQL = "WITH" + CLEAN_CTE + "," + _histogram("clean", "tax_rate", 40, None)

HISTOGRAM_BY_GROUP_SQL = "WITH" + CLEAN_CTE + "," + _histogram("clean", "tax_value", 10, "county")

TAX_RATE_BY_COUNTY_SQL = "WITH" + SPLIT_CTE + """,
train AS (SELECT * FROM split WHERE split = 'train'),
tf AS (SELECT quantile_cont(tax_rate, 0.25) AS q1, quantile_cont(tax_rate, 0.75) AS q3,
              max(tax_rate) AS mx FROM train),
kept AS (SELECT t.* FROM train t, tf f
         WHERE t.tax_rate > greatest(f.q1 - 1.5 * (f.q3 - f.q1), 0.0)
           AND t.tax_rate <= least(f.q3 + 1.5 * (f.q3 - f.q1), f.mx)),""" + _histogram("kept", "tax_rate", 10, "county")

BOX_SUMMARY_SQL = "WITH" + CLEAN_CTE + """,
long AS (
  UNPIVOT (SELECT num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount,
                  tax_rate FROM clean)
  ON num_bedroom, num_bathroom, finished_sqft, tax_value, build_year, tax_amount, tax_rate
  INTO NAME "column" VALUE value
),
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY "column"
)
SELECT l."column", count(*) AS n, q.q1, q.median, q.q3,
       min(value) FILTER (WHERE value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR value > q.q3 + 1.5 * (q.q3 - q.q1)) AS beyond
FROM long l JOIN q ON l."column" = q."column"
GROUP BY l."column", q.q1, q.median, q.q3"""

TREND_LINES_SQL = "WITH" + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train')\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{x}' AS x, regr_count(tax_value, {x}) AS n,
       CASE WHEN regr_sxx(tax_value, {x}) > 0 THEN regr_sxy(tax_value, {x}) / regr_sxx(tax_value, {x}) END AS slope,
       CASE WHEN regr_sxx(tax_value, {x}) > 0 THEN regr_avgy(tax_value, {x})
            - regr_sxy(tax_value, {x}) / regr_sxx(tax_value, {x}) * regr_avgx(tax_value, {x}) END AS intercept,
       CASE WHEN regr_count(tax_value, {x}) >= 3 THEN sqrt(greatest(regr_syy(tax_value, {x})
            - CASE WHEN regr_sxx(tax_value, {x}) > 0 THEN regr_sxy(tax_value, {x}) * regr_sxy(tax_value, {x})
                   / regr_sxx(tax_value, {x}) ELSE 0 END, 0) / (regr_count(tax_value, {x}) - 2)) END AS s,
       CASE WHEN regr_sxx(tax_value, {x}) > 0 AND regr_count(tax_value, {x}) >= 3
            THEN sqrt(greatest(regr_syy(tax_value, {x}) - regr_sxy(tax_value, {x}) * regr_sxy(tax_value, {x})
                 / regr_sxx(tax_value, {x}), 0) / (regr_count(tax_value, {x}) - 2)) / sqrt(regr_sxx(tax_value, {x}))
            END AS se_slope,
       regr_avgx(tax_value, {x}) AS x_mean
FROM train""" for x in ("num_bedroom", "num_bathroom", "finished_sqft", "build_year"))


def _bin_expr(x: str, lo: str, hi: str, bins: int) -> str:
    w = f"((({hi}) - ({lo})) / {bins})"
    guess = f"least(greatest(CAST(floor(({x} - ({lo})) / {w}) AS INTEGER) + 1, 1), {bins})"
    return (f"CASE WHEN {x} < ({lo}) + ({guess} - 1) * {w} AND {guess} > 1 THEN {guess} - 1 "
            f"WHEN {x} >= ({lo}) + {guess} * {w} AND {guess} < {bins} THEN {guess} + 1 ELSE {guess} END")


def _lo(c: str) -> str:
    return f"CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END"


def _hi(c: str) -> str:
    return f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END"


SCATTER_DENSITY_SQL = "WITH" + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train'),\n" + \
    ",\n".join(
        f"""r_{x} AS (SELECT {x} AS x, tax_value AS y FROM train WHERE {x} IS NOT NULL AND tax_value IS NOT NULL),
b_{x} AS (SELECT {_lo('x')} AS xlo, {_hi('x')} AS xhi, {_lo('y')} AS ylo, {_hi('y')} AS yhi FROM r_{x})"""
        for x in ("finished_sqft", "build_year")
    ) + "\n" + "\nUNION ALL\n".join(
        f"""SELECT '{x}' AS x, {_bin_expr('r.x', 'b.xlo', 'b.xhi', 50)} AS xbin,
       {_bin_expr('r.y', 'b.ylo', 'b.yhi', 50)} AS ybin, count(*) AS count
FROM r_{x} r, b_{x} b GROUP BY 1, 2, 3"""
        for x in ("finished_sqft", "build_year")
    )

PAIR_COLUMNS = ("num_bedroom", "num_bathroom", "finished_sqft", "tax_value")

PAIR_GRID_SQL = "WITH" + SPLIT_CTE + """,
train AS (SELECT * FROM split WHERE split = 'train' AND county IS NOT NULL),
b AS (SELECT """ + ", ".join(f"{_lo(c)} AS lo_{c}, {_hi(c)} AS hi_{c}" for c in PAIR_COLUMNS) + """ FROM train),
binned AS (SELECT county, """ + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN {_bin_expr(c, f'b.lo_{c}', f'b.hi_{c}', 20)} END AS {c}"
    for c in PAIR_COLUMNS) + """ FROM train, b)
""" + "\nUNION ALL\n".join(
    f"SELECT county, '{x}' AS x, '{y}' AS y, {x} AS xbin, {y} AS ybin, count(*) AS count "
    f"FROM binned WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY 1, 2, 3, 4, 5"
    for i, x in enumerate(PAIR_COLUMNS) for y in PAIR_COLUMNS[:i + 1]
)

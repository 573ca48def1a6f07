"""Profiles, summaries, counts, cross tables, correlations and reshaping.

Multi-column summaries unpivot the columns into a long ``(column, value)`` frame and group by
the column name, so one job covers every column and the output has a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import nan_to_null
from taxroll.operators.joins import join_small, local_frame
from taxroll.operators.quantiles import exact_percentile_columns
from taxroll.session import materialize

_FLOATING = (T.DoubleType, T.FloatType)
# Column levels of a cross table that one row carries.
LEVELS_PER_BLOCK = 1_000


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, _FLOATING)


def value_or_null(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into null for floating-point columns."""
    return nan_to_null(column) if _is_floating(df, column) else F.col(column)


def long_measures(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """``(*ids, column, value)`` with every measure cast to double and NaN turned into null."""
    wide = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    return wide.unpivot(list(ids), list(columns), "column", "value")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column, in schema order: position, SQL type, table row count, non-null and null
    counts (NaN counts as null). One aggregate pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(value_or_null(df, f.name)).alias(f"_nn{i}"))
    counted = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_nn{i}").alias("_nn"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counted.select("_rows", F.explode(F.array(*entries)).alias("_e")).select(
        F.col("_e.column").alias("column"),
        F.col("_e.position").alias("position"),
        F.col("_e.type").alias("type"),
        F.col("_rows").alias("rows"),
        F.col("_e._nn").alias("non_null"),
        (F.col("_rows") - F.col("_e._nn")).alias("nulls"),
    )


def _as_text(df: DataFrame, column: str) -> Column:
    """Value as text: doubles in plain decimal with at least one fractional digit ('3.0',
    '6037.0'), integers plain, strings unchanged."""
    c = F.col(column)
    if _is_floating(df, column):
        c = c + F.lit(0.0)  # -0.0 is written as 0.0
        plain = F.regexp_replace(
            F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0"
        )
        shortest = c.cast("string")
        return F.when(
            (F.abs(c) >= 1e-3) & (F.abs(c) < 1e7) | (c == 0), shortest
        ).otherwise(plain)
    return c.cast("string")


def _long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` text pairs, nulls and NaN left out."""
    parts = F.array(
        *[
            F.struct(F.lit(c).alias("column"),
                     F.when(value_or_null(df, c).isNotNull(), _as_text(df, c)).alias("value"))
            for c in columns
        ]
    )
    return df.select(F.explode(parts).alias("_kv")).select("_kv.column", "_kv.value").where(
        F.col("value").isNotNull()
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column. Doubles compare by value (0.0 and
    -0.0 are one value), text compares exactly. Computed as one distinct over
    ``(column, value)`` pairs, which spreads evenly however skewed a single column is."""
    columns = list(columns or df.columns)
    pairs = _long_typed(df, columns)
    counted = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    names = local_frame(df.sparkSession, [(c,) for c in columns],
                        T.StructType([T.StructField("column", T.StringType())]))
    return names.join(counted, "column", "left").select(
        "column", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct")
    )


def _long_typed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, whole, num, text)`` rows, one of the last three set: whole numbers as longs, other
    numbers as doubles (so -0.0 equals 0.0), text as is."""
    entries = []
    for c in columns:
        dtype = df.schema[c].dataType
        whole = F.lit(None).cast("long")
        if isinstance(dtype, T.StringType):
            num, text = F.lit(None).cast("double"), F.col(c)
            present = F.col(c).isNotNull()
        elif isinstance(dtype, T.IntegralType):
            whole, num, text = F.col(c).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")
            present = F.col(c).isNotNull()
        else:
            v = value_or_null(df, c).cast("double")
            num, text = v + F.lit(0.0), F.lit(None).cast("string")
            present = v.isNotNull()
        entries.append(
            F.when(present, F.struct(F.lit(c).alias("column"), whole.alias("whole"), num.alias("num"), text.alias("text")))
        )
    return (
        df.select(F.explode(F.array(*entries)).alias("_kv"))
        .where(F.col("_kv").isNotNull())
        .select("_kv.column", "_kv.whole", "_kv.num", "_kv.text")
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct non-null values per column from HyperLogLog++ sketches.

    Values are unpivoted into ``(column, 64-bit hash of the typed value)`` pairs and one
    sketch is kept per column name, merged map-side; one wide aggregate with a sketch per
    column would make every row carry all the sketches' registers."""
    columns = list(columns or df.columns)
    pairs = _long_typed(df, columns).select(
        "column", F.xxhash64("whole", "num", "text").alias("_h"))
    counted = pairs.groupBy("column").agg(
        F.approx_count_distinct("_h", relative_sd).cast("long").alias("estimate"))
    names = local_frame(df.sparkSession, [(c,) for c in columns],
                        T.StructType([T.StructField("column", T.StringType())]))
    return names.join(counted, "column", "left").select(
        "column", F.coalesce(F.col("estimate"), F.lit(0)).cast("long").alias("estimate"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of each non-null value per column, as text, ranked by count descending and then
    by value text in code-point order."""
    counted = _long_text(df, columns).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    return rank_within(counted, "column", [F.col("count").desc(), F.col("value").asc()])


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` from 1 in ``order`` (which must be a total order).

    A window partitioned by ``group`` would sort a whole group in one task. Instead the rows are
    sorted globally (range-partitioned over many tasks) and written, each task's rows get
    consecutive ids, and a small table of row counts per task and group turns those ids into
    ranks."""
    ordered = df.orderBy(F.col(group).asc(), *order).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_id"))
    # Written once, so the counts below and the ranks see the same partitioning.
    ordered = materialize(ordered, "ranked_rows")
    spans = ordered.groupBy("_task", group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    # One row per task and group: small.
    w = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(w), F.lit(0))).drop("_rows")
    ranked = join_small(ordered, spans, ["_task", group])
    rank = (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("int")
    return ranked.select(*df.columns, rank.alias(name))


def row_count(weight: str | None) -> Column:
    """Number of rows, or of the rows that ``weight`` counts where they were counted before."""
    return F.sum(weight) if weight else F.count(F.lit(1))


def frequency_table(df: DataFrame, column: str, decimals: int = 2, weight: str | None = None) -> DataFrame:
    """Count of each non-null level and its percent of the non-null rows, rounded half to
    even. Each level carries its own count."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(row_count(weight).alias("count"))
    total = counted.agg(F.sum("count")).collect()[0][0] or 0
    return counted.select(
        column,
        "count",
        F.bround(F.lit(100.0) * F.col("count") / F.lit(total), decimals).alias("percent"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): count, mean, sample std (null below 2 values), min, linear
    quartiles and max over the non-null values."""
    return describe_long(long_measures(df, columns, by), [*by, "column"])


def describe_long(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``describe_numeric`` of the column ``value`` per group of ``keys``."""
    keys = list(keys)
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_percentile_columns(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], keys)
    return stats.join(q, keys, "left").select(
        *keys, "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def column_statistics(df: DataFrame, column: str, segment: str | None = None) -> DataFrame:
    """Mean, median, sample variance (null below 2 values) and max of a column, over all rows
    (segment 'all') and per non-null value of ``segment``."""
    v = nan_to_null(F.col(column).cast("double"))
    base = df.select(F.lit("all").alias("segment"), v.alias("value"))
    if segment:
        seg = df.where(F.col(segment).isNotNull()).select(
            F.col(segment).cast("string").alias("segment"), v.alias("value")
        )
        base = base.unionByName(seg)
    base = base.where(F.col("value").isNotNull())
    stats = base.groupBy("segment").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.max("value").alias("max"),
    )
    med = exact_percentile_columns(base, "value", [0.5], ["median"], ["segment"])
    return stats.join(med, "segment", "left").select(
        "segment", "n", "mean", "median",
        F.when(F.col("n") >= 2, F.col("variance")).alias("variance"), "max",
    )


def all_cells(pairs: DataFrame, keys: Sequence[str], row: str, column: str, count: str) -> DataFrame:
    """A cell for every pair of a row level and a column level, per table named by ``keys``.

    ``pairs`` holds the counted pairs. Returns ``keys``, ``row``, ``column``, ``count`` (0 for pairs without rows) and the
    totals ``_row`` and ``_column``. Column levels reach the row levels in blocks of bounded size, joined by block."""
    keys = list(keys)
    columns = pairs.groupBy(*keys, column).agg(F.sum(count).alias("_column"))
    blocks = -(-columns.count() // LEVELS_PER_BLOCK) or 1
    rows = pairs.groupBy(*keys, row).agg(
        F.sum(count).alias("_row"), F.map_from_entries(F.collect_list(F.struct(column, count))).alias("_counts"))
    lists = columns.groupBy(*keys, F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int").alias("_block")).agg(
        F.collect_list(F.struct(column, "_column")).alias("_levels"))
    cells = rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(lists, [*keys, "_block"])
    return cells.select(*keys, row, "_row", "_counts", F.inline("_levels")).select(
        *keys, row, column, F.coalesce(F.try_element_at("_counts", F.col(column)), F.lit(0)).alias(count), "_row", "_column")


def crosstab(df: DataFrame, row: str, column: str, weight: str | None = None) -> DataFrame:
    """Count of every pair of a row level and a column level, 0 for pairs with no rows.

    Rows with a null in either column are left out. The table is counted in one pass."""
    data = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    pairs = materialize(data.groupBy(row, column).agg(row_count(weight).alias("count")), "cross_table")
    return all_cells(pairs, [], row, column, "count").select(row, column, "count")


def crosstab_margins(df: DataFrame, row: str, column: str, total: str = "All", weight: str | None = None) -> DataFrame:
    """The cells of ``crosstab`` with the column level as text, plus row totals, column totals
    and the grand total labelled ``total``."""
    cells = crosstab(df, row, column, weight).select(
        F.col(row).cast("string").alias(row), F.col(column).cast("string").alias(column), "count"
    )
    by_row = cells.groupBy(row).agg(F.sum("count").alias("count")).select(
        row, F.lit(total).alias(column), "count")
    by_col = cells.groupBy(column).agg(F.sum("count").alias("count")).select(
        F.lit(total).alias(row), column, "count")
    grand = cells.agg(F.sum("count").alias("count")).select(
        F.lit(total).alias(row), F.lit(total).alias(column),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return cells.unionByName(by_row).unionByName(by_col).unionByName(grand)


def pearson_r(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pairwise-complete row count for each pair ``(x, y)`` with ``x`` after
    ``y`` in ``columns``: the strict lower triangle, in one aggregate."""
    cols = [nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]
    base = df.select(*cols)
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    aggs = []
    for k, (x, y) in enumerate(pairs):
        aggs.append(F.regr_count(F.col(y), F.col(x)).alias(f"_n{k}"))
        aggs.append(pearson_r(F.col(x), F.col(y)).alias(f"_r{k}"))
    counted = base.agg(*aggs)
    entries = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"_n{k}").alias("n"),
                 F.col(f"_r{k}").alias("r"))
        for k, (x, y) in enumerate(pairs)
    ]
    return counted.select(F.inline(F.array(*entries)))


def rank_target_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with ``target``, ranked by r ascending, nulls last, ties by
    feature name."""
    base = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in {*columns, target}])
    counted = base.agg(*[pearson_r(F.col(c), F.col(target)).alias(f"_r{i}")
                         for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"_r{i}").alias("r"))
               for i, c in enumerate(columns)]
    long = counted.select(F.inline(F.array(*entries)))
    w = Window.orderBy(F.col("r").asc_nulls_last(), F.col("feature").asc())
    # The window orders one row per feature, a list fixed by the caller.
    return long.withColumn("rank", F.row_number().over(w))


def melt(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
         name: str = "measurement", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and measure, nulls kept."""
    wide = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in measures])
    return wide.unpivot(list(ids), list(measures), name, value)

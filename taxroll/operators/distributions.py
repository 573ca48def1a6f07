"""The numbers behind distribution plots: histograms, box and letter values, kernel densities,
binned scatter grids and trend lines.

Every operator aggregates on the executors and returns a small table; none returns the input
rows. Per-group bounds (minimum, maximum, quantiles) are small tables joined back with a
size-checked broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import nan_to_null
from taxroll.operators.joins import join_small, local_frame
from taxroll.operators.profile import long_measures
from taxroll.operators.quantiles import exact_percentile_columns, exact_percentiles
from taxroll.session import materialize

# Values whose kernels a task adds at once, and groups whose sums it holds at a time.
KERNEL_BLOCK = 1_000
KERNEL_GROUPS = 10_000


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Bin number (1 to ``bins``) of ``v`` in equal-width bins from ``lo`` to ``hi``: bin i
    holds ``[lo + (i-1)w, lo + i*w)`` and the last bin also holds ``hi``. The first guess from
    the division is corrected against the edges themselves, so a value exactly on an edge
    lands where the edge says, whatever the rounding of the division."""
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((v - lo) / w).cast("int") + 1, F.lit(1)), bins)
    lower_edge = lo + (guess - 1) * w
    upper_edge = lo + guess * w
    fixed = (
        F.when((v < lower_edge) & (guess > 1), guess - 1)
        .when((v >= upper_edge) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return fixed.cast("int")


def value_range(stats: DataFrame) -> DataFrame:
    """Widen a zero range by 0.5 each way, as the plotting libraries do."""
    same = F.col("_min") == F.col("_max")
    return stats.withColumn("_lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))) \
        .withColumn("_hi", F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")))


def histogram_with_bins(long: DataFrame, keys: Sequence[str], stats: DataFrame) -> DataFrame:
    """Counts per group and bin, empty bins included. ``long`` holds ``keys`` and ``value``;
    ``stats`` holds ``keys``, ``_lo``, ``_hi`` and ``_bins`` per group."""
    keys = list(keys)
    edges = stats.select(*keys, "_lo", "_hi", "_bins")
    binned = join_small(long.where(F.col("value").isNotNull()), edges, keys).select(
        *keys,
        equal_width_bin(F.col("value"), F.col("_lo"), F.col("_hi"), F.col("_bins")).alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    grid = edges.select(*keys, "_lo", "_hi", "_bins",
                        F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    grid = grid.select(
        *keys, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
    )
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def histogram(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``value`` from its minimum to maximum, per group of ``by``
    (each group with its own edges). One row per group and bin, empty bins included."""
    by = list(by)
    long = df.select(*by, nan_to_null(F.col(value).cast("double")).alias("value"))
    if not by:
        # One range: its bounds come back as literals, so no join is needed.
        row = long.agg(F.min("value").alias("_min"), F.max("value").alias("_max")).collect()[0]
        if row["_min"] is None:
            return long.select(F.lit(0).alias("bin"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi"),
                               F.lit(0).cast("long").alias("count")).limit(0)
        lo, hi = float(row["_min"]), float(row["_max"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        binned = long.where(F.col("value").isNotNull()).select(
            equal_width_bin(F.col("value"), F.lit(lo), F.lit(hi), F.lit(int(bins))).alias("bin"))
        counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
        w = (hi - lo) / bins
        edges = [(i, lo + (i - 1) * w, hi if i == bins else lo + i * w) for i in range(1, bins + 1)]
        schema = T.StructType([T.StructField("bin", T.IntegerType()), T.StructField("lo", T.DoubleType()),
                               T.StructField("hi", T.DoubleType())])
        grid = local_frame(df.sparkSession, edges, schema)
        return grid.join(counts, "bin", "left").select(
            "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    stats = long.where(F.col("value").isNotNull()).groupBy(*by).agg(
        F.min("value").alias("_min"), F.max("value").alias("_max")
    ).withColumn("_bins", F.lit(int(bins)))
    return histogram_with_bins(long, by, value_range(stats))


def histogram_auto(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Histogram of each column, per group of ``by``, with its bin width chosen automatically: the
    smaller of Sturges' ``range/(log2(n)+1)`` and Freedman-Diaconis' ``2*IQR/n^(1/3)`` (floored
    at ``range/(2*sqrt(n))``); Sturges when the IQR is 0. Groups must not be null."""
    keys = [*by, "column"]
    long = long_measures(df, columns, by).where(F.col("value").isNotNull())
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    quartiles = exact_percentile_columns(long, "value", [0.25, 0.75], ["_q1", "_q3"], keys)
    n, width = F.col("_n").cast("double"), F.col("_max") - F.col("_min")
    iqr = F.col("_q3") - F.col("_q1")
    # Rounded, so that the logarithm of a power of two is whole.
    sturges = width / (F.round(F.log2(n), 12) + 1)
    freedman = F.greatest(2 * iqr / F.pow(n, F.lit(1 / 3)), width / (2 * F.sqrt(n)))
    chosen = F.when(iqr > 0, F.least(sturges, freedman)).otherwise(sturges)
    bins = F.when(width > 0, F.greatest(F.ceil(F.try_divide(width, chosen)), F.lit(1))).otherwise(1).cast("int")
    edges = materialize(value_range(stats.join(quartiles, keys).withColumn("_bins", bins)), "histogram_edges")
    return histogram_with_bins(long, keys, edges)


def box_summary(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: n, linear quartiles, whiskers at the furthest values within ``k`` IQR of
    the quartiles, and the count of values beyond the whiskers."""
    long = long_measures(df, columns).where(F.col("value").isNotNull())
    return box_whiskers(long, exact_percentile_columns(long, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["column"]), k)


def box_whiskers(long: DataFrame, quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """``box_summary`` of non-null ``column`` and ``value`` rows whose quartiles are known."""
    iqr = F.col("q3") - F.col("q1")
    fenced = quartiles.withColumn("_lf", F.col("q1") - F.lit(k) * iqr).withColumn(
        "_uf", F.col("q3") + F.lit(k) * iqr)
    joined = join_small(long, fenced, "column")
    whiskers = joined.groupBy("column", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
        F.count_if(F.col("value") < F.col("_lf")).alias("_below"),
        F.count_if(F.col("value") > F.col("_uf")).alias("_above"),
    )
    # Values beyond the whiskers are exactly those beyond the fences.
    return whiskers.select(
        "column", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        (F.col("_below") + F.col("_above")).alias("beyond"),
    )


def letter_values(df: DataFrame, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Letter-value quantiles per group and measure: depth 0 is the median; depth k (1 to
    ``max(floor(log2 n) - 3, 1)``) has the quantiles at ``2^-(k+1)`` and ``1 - 2^-(k+1)``.
    ``mean`` is the group's mean."""
    by = list(by)
    long = long_measures(df, measures, by).withColumnRenamed("column", "measure").where(
        F.col("value").isNotNull())
    keys = [*by, "measure"]
    # Written, as both the depth and the result need it.
    stats = materialize(long.groupBy(*keys).agg(F.count("value").alias("_n"), F.avg("value").alias("mean")), "letter_value_groups")
    largest = stats.agg(F.max("_n")).first()[0] or 1
    max_depth = max(int(math.floor(math.log2(largest))) - 3, 1)
    probs = [0.5]
    for d in range(1, max_depth + 1):
        probs += [2.0 ** -(d + 1), 1.0 - 2.0 ** -(d + 1)]
    q = exact_percentiles(long, "value", probs, by=keys)
    depth_of = F.when(F.col("p") == 0.5, F.lit(0)).otherwise(
        F.round(-F.log2(F.least(F.col("p"), 1.0 - F.col("p")))).cast("int") - 1)
    q = q.withColumn("depth", depth_of)
    levels = q.groupBy(*keys, "depth").agg(
        F.max(F.when(F.col("p") <= 0.5, F.col("value"))).alias("lower"),
        F.max(F.when(F.col("p") >= 0.5, F.col("value"))).alias("upper"),
    )
    allowed = F.greatest(F.floor(F.log2(F.col("_n"))).cast("int") - 3, F.lit(1))
    return levels.join(stats, keys).where(F.col("depth") <= allowed).select(
        *keys, "depth", "lower", "upper", "mean")


def kernel_density(
    df: DataFrame, value: str, by: Sequence[str], points: int = 100, cut: float = 2.0
) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced points from
    ``min - cut*h`` to ``max + cut*h``, bandwidth ``h = s * n^(-1/5)`` (Scott's rule with the
    sample standard deviation). Groups with fewer than 2 values or no spread give no rows.

    Tasks add up kernels as arrays, one per group, in blocks of values, and pass on one array for each
    group they saw. So the values themselves are never multiplied or shuffled."""
    by = list(by)
    base = df.select(*by, nan_to_null(F.col(value).cast("double")).alias("_v")).where(
        F.col("_v").isNotNull())
    stats = base.groupBy(*by).agg(
        F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    stats = stats.withColumn("_x0", F.col("_min") - cut * F.col("_h")).withColumn(
        "_step", (F.col("_max") - F.col("_min") + 2 * cut * F.col("_h")) / (points - 1))
    # Written, so that every use sees the same group numbers.
    stats = materialize(stats.select(*by, "_n", "_h", "_x0", "_step", F.monotonically_increasing_id().alias("_group")), "density_groups")
    values = join_small(base, stats, by).select("_group", "_h", "_x0", "_step", "_v")
    sums = values.mapInArrow(partial(kernel_sums, points=points), "_group long, _sums array<double>")
    summed = sums.select("_group", F.posexplode("_sums").alias("_i", "_k")).groupBy("_group", "_i").agg(F.sum("_k").alias("_k"))
    return summed.join(stats, "_group").select(
        *by, (F.col("_i") + 1).alias("point"), (F.col("_x0") + F.col("_i") * F.col("_step")).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def kernel_sums(batches: Iterator[pa.RecordBatch], points: int) -> Iterator[pa.RecordBatch]:
    """Sums of the normal densities around the values ``_v`` at each group's grid points."""

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], ["_group", "_sums"])

    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        group, h, x0, step, v = (batch.column(c).to_numpy() for c in ("_group", "_h", "_x0", "_step", "_v"))
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        for rows in np.split(order, starts[1:]) if len(order) else ():
            first = rows[0]
            x = x0[first] + np.arange(points) * step[first]
            total = sums.setdefault(int(group[first]), np.zeros(points))
            for i in range(0, len(rows), KERNEL_BLOCK):
                z = (x[:, None] - v[rows[i : i + KERNEL_BLOCK]]) / h[first]
                total += np.exp(-0.5 * z * z).sum(axis=1) / math.sqrt(2 * math.pi)
        if len(sums) > KERNEL_GROUPS:
            yield result()
            sums.clear()
    yield result()


def _column_bounds(df: DataFrame, columns: Sequence[str]) -> dict:
    row = df.agg(*[F.min(c).alias(f"_min{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"_max{i}") for i, c in enumerate(columns)]).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"_min{i}"], row[f"_max{i}"]
        if lo is not None and lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[c] = (lo, hi)
    return out


def _bin_literal(column: str, bounds: tuple, bins: int) -> Column:
    lo, hi = bounds
    if lo is None:
        return F.lit(None).cast("int")
    return F.when(F.col(column).isNotNull(),
                  equal_width_bin(F.col(column), F.lit(float(lo)), F.lit(float(hi)), F.lit(bins)))


def scatter_density(df: DataFrame, xs: Sequence[str], y: str, bins: int = 50) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of each ``x`` against ``y``, each axis over its own
    minimum and maximum among the rows where both are present; non-empty cells only."""
    parts = []
    for x in xs:
        rows = df.select(nan_to_null(F.col(x).cast("double")).alias("_x"),
                         nan_to_null(F.col(y).cast("double")).alias("_y")).where(
            F.col("_x").isNotNull() & F.col("_y").isNotNull())
        b = _column_bounds(rows, ["_x", "_y"])
        parts.append(rows.select(F.lit(x).alias("x"), _bin_literal("_x", b["_x"], bins).alias("xbin"),
                                 _bin_literal("_y", b["_y"], bins).alias("ybin")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("x", "xbin", "ybin").agg(F.count(F.lit(1)).alias("count"))


def trend_lines(df: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Least-squares line of ``y`` on each ``x`` with the residual standard error ``s`` and the
    slope's standard error, from one aggregate of co-moments."""
    yc = nan_to_null(F.col(y).cast("double"))
    aggs = []
    for i, x in enumerate(xs):
        xc = nan_to_null(F.col(x).cast("double"))
        aggs += [F.regr_count(yc, xc).alias(f"_n{i}"), F.regr_sxx(yc, xc).alias(f"_sxx{i}"),
                 F.regr_syy(yc, xc).alias(f"_syy{i}"), F.regr_sxy(yc, xc).alias(f"_sxy{i}"),
                 F.regr_avgx(yc, xc).alias(f"_ax{i}"), F.regr_avgy(yc, xc).alias(f"_ay{i}")]
    counted = df.agg(*aggs)
    entries = []
    for i, x in enumerate(xs):
        n, sxx, syy, sxy = (F.col(f"_n{i}"), F.col(f"_sxx{i}"), F.col(f"_syy{i}"), F.col(f"_sxy{i}"))
        slope = F.when(sxx > 0, sxy / sxx)
        intercept = F.col(f"_ay{i}") - F.coalesce(slope, F.lit(0.0)) * F.col(f"_ax{i}")
        sse = F.greatest(syy - F.coalesce(F.when(sxx > 0, sxy * sxy / sxx), F.lit(0.0)), F.lit(0.0))
        s = F.when(n >= 3, F.sqrt(sse / (n - 2)))
        se = F.when(sxx > 0, s / F.sqrt(sxx))
        entries.append(F.struct(
            F.lit(x).alias("x"), n.alias("n"), slope.alias("slope"),
            F.when(sxx > 0, intercept).alias("intercept"), s.alias("s"), se.alias("se_slope"),
            F.col(f"_ax{i}").alias("x_mean")))
    return counted.select(F.inline(F.array(*entries)))


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 20,
              by: str | None = None) -> DataFrame:
    """Binned joint counts for every pair ``(x, y)`` with ``x`` after ``y`` in ``columns`` and,
    with ``x = y``, each column's histogram; per class of ``by`` when given. Each column is
    binned once over its range across all rows; cells with a null on either axis are left
    out and only non-empty cells are returned."""
    cls = [by] if by else []
    data = df.select(*cls, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    if by:
        data = data.where(F.col(by).isNotNull())
    b = _column_bounds(data, columns)
    binned = data.select(*cls, *[_bin_literal(c, b[c], bins).alias(c) for c in columns])
    cells = []
    for i, x in enumerate(columns):
        for j in range(i + 1):
            y = columns[j]
            cells.append(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"),
                F.col(x).alias("xbin"), F.col(y).alias("ybin"))))
    exploded = binned.select(*cls, F.explode(F.array(*cells)).alias("_c")).where(
        F.col("_c").isNotNull())
    return exploded.groupBy(*cls, "_c.x", "_c.y", "_c.xbin", "_c.ybin").agg(
        F.count(F.lit(1)).alias("count"))

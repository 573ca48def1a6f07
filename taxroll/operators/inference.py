"""Hypothesis tests. Spark does all the work over rows: each test is one or two aggregates whose
small result (a few numbers per category or measure) reaches the driver, where the p-value is
the last scalar step."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.functions.columns import edges_below, nan_to_null
from taxroll.functions.probability import (
    chi_square_upper,
    f_upper,
    normal_quantile,
    normal_two_sided,
    student_t_two_sided,
)
from taxroll.operators.joins import join_small, local_frame
from taxroll.operators.profile import all_cells, long_measures, pearson_r, row_count
from taxroll.session import materialize

# Buckets per measure for the distributed running count of the rank test.
RANK_BUCKETS = 1_024


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Pearson r over rows where both are present, with the two-sided t test on n - 2
    degrees of freedom."""
    xc, yc = nan_to_null(F.col(x).cast("double")), nan_to_null(F.col(y).cast("double"))
    row = df.agg(F.regr_count(yc, xc).alias("n"), pearson_r(xc, yc).alias("r")).collect()[0]
    n, r = row["n"], row["r"]
    t = p = None
    if r is not None and n is not None and n > 2:
        if abs(r) >= 1.0:
            t, p = math.copysign(math.inf, r), 0.0
        else:
            t = r * math.sqrt((n - 2) / (1.0 - r * r))
            p = student_t_two_sided(t, n - 2)
    schema = T.StructType([
        T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType()),
        T.StructField("t", T.DoubleType()), T.StructField("p", T.DoubleType()),
        T.StructField("reject", T.BooleanType()),
    ])
    reject = None if p is None else bool(p < alpha)
    return local_frame(df.sparkSession, [(n, r, t, p, reject)], schema)


def welch_t_test(
    df: DataFrame, value: str, in_first, in_second, alternative: str = "less",
    alpha: float = 0.05,
) -> DataFrame:
    """Welch's unequal-variance t test of sample 1 (rows where ``in_first``) against sample 2.

    ``p`` is two-sided; ``p_less`` is the one-sided probability for ``mean1 < mean2``
    (``alternative='less'``) or ``mean1 > mean2`` (``'greater'``), and ``reject`` compares it
    with ``alpha``."""
    v = nan_to_null(F.col(value).cast("double"))
    s1 = F.when(in_first, v)
    s2 = F.when(in_second, v)
    row = df.agg(
        F.count(s1).alias("n1"), F.count(s2).alias("n2"), F.avg(s1).alias("mean1"),
        F.avg(s2).alias("mean2"), F.var_samp(s1).alias("var1"), F.var_samp(s2).alias("var2"),
    ).collect()[0]
    n1, n2, m1, m2, v1, v2 = (row[k] for k in ("n1", "n2", "mean1", "mean2", "var1", "var2"))
    t = dof = p = p_one = reject = None
    if n1 and n2 and n1 > 1 and n2 > 1:
        a, b = v1 / n1, v2 / n2
        if a + b > 0:
            t = (m1 - m2) / math.sqrt(a + b)
            dof = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
            p = student_t_two_sided(t, dof)
            lower_tail = t < 0 if alternative == "less" else t > 0
            p_one = p / 2.0 if lower_tail else 1.0 - p / 2.0
            reject = bool(p_one < alpha)
    schema = T.StructType([
        T.StructField("n1", T.LongType()), T.StructField("n2", T.LongType()),
        T.StructField("mean1", T.DoubleType()), T.StructField("mean2", T.DoubleType()),
        T.StructField("var1", T.DoubleType()), T.StructField("var2", T.DoubleType()),
        T.StructField("t", T.DoubleType()), T.StructField("df", T.DoubleType()),
        T.StructField("p", T.DoubleType()), T.StructField("p_less", T.DoubleType()),
        T.StructField("reject", T.BooleanType()),
    ])
    return local_frame(df.sparkSession, [(n1, n2, m1, m2, v1, v2, t, dof, p, p_one, reject)], schema)


def expected_frequencies(df: DataFrame, categories: Sequence[str], target: str, weight: str | None = None) -> DataFrame:
    """Observed and independence-expected counts of every (category level, target level)
    cell, empty cells included; levels as text. One pass counts all categories."""
    levels = F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("level")) for c in categories])
    rows = df.where(F.col(target).isNotNull())
    long = rows.select(F.col(target).alias("target"), *([F.col(weight).alias("_weight")] if weight else []), F.inline(levels))
    pairs = materialize(
        long.where(F.col("level").isNotNull()).groupBy("category", "level", "target").agg(
            row_count("_weight" if weight else None).alias("observed")), "cross_tables")
    totals = pairs.groupBy("category").agg(F.sum("observed").alias("_all"))
    return all_cells(pairs, ["category"], "level", "target", "observed").join(totals, "category").select(
        "category", "level", "target", "observed",
        (F.col("_row").cast("double") * F.col("_column") / F.col("_all")).alias("expected"))


def chi_square_test(df: DataFrame, categories: Sequence[str], target: str,
                    alpha: float = 0.05, weight: str | None = None) -> DataFrame:
    """Chi-square test of independence of each category and the target, with Yates' continuity
    correction for one degree of freedom. A category with a single level gives 0 and p = 1."""
    off = F.abs(F.col("observed") - F.col("expected"))
    corrected = off - F.least(off, F.lit(0.5))
    sums = expected_frequencies(df, categories, target, weight).groupBy("category").agg(
        ((F.count_distinct("level") - 1) * (F.count_distinct("target") - 1)).alias("dof"),
        F.sum(off * off / F.col("expected")).alias("plain"),
        F.sum(corrected * corrected / F.col("expected")).alias("corrected"))
    found = {r["category"]: r for r in sums.collect()}
    out = []
    for c in categories:
        dof, stat, p = 0, 0.0, 1.0
        if c in found and found[c]["dof"] > 0:
            dof = found[c]["dof"]
            stat = found[c]["corrected" if dof == 1 else "plain"]
            p = chi_square_upper(stat, dof)
        out.append((c, dof, stat, p, bool(p < alpha)))
    schema = T.StructType([
        T.StructField("category", T.StringType()), T.StructField("dof", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()), T.StructField("p", T.DoubleType()),
        T.StructField("reject", T.BooleanType()),
    ])
    return local_frame(df.sparkSession, out, schema)


def welch_anova(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Welch's test of equal means over any number of groups with unequal variances.

    Groups with one value or only equal values are left out; with fewer than two groups left, all
    but ``groups`` is null. ``p`` is the upper tail of the F distribution, 0 below 1e-12."""
    v = nan_to_null(F.col(value).cast("double"))
    stats = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"),
        F.min(v).alias("low"), F.max(v).alias("high"))
    stats = materialize(stats.where(F.col("low") < F.col("high")), "group_means")
    w = F.col("n") / F.col("var")
    k, total, mean = stats.agg(F.count(F.lit(1)), F.sum(w), F.sum(w * F.col("mean")) / F.sum(w)).first()
    f = df1 = df2 = p = reject = None
    if k > 1:
        spread, between = stats.agg(
            F.sum((1 - w / total) ** 2 / (F.col("n") - 1)), F.sum(w * (F.col("mean") - mean) ** 2)).first()
        f = between / (k - 1) / (1 + 2 * (k - 2) * spread / (k * k - 1))
        df1, df2 = k - 1, (k * k - 1) / (3 * spread)
        p = f_upper(f, df1, df2)
        p = 0.0 if p < 1e-12 else p
        reject = p < alpha
    schema = T.StructType([
        T.StructField("groups", T.IntegerType()), T.StructField("f", T.DoubleType()),
        T.StructField("df1", T.IntegerType()), T.StructField("df2", T.DoubleType()),
        T.StructField("p", T.DoubleType()), T.StructField("reject", T.BooleanType()),
    ])
    return local_frame(df.sparkSession, [(k, f, df1, df2, p, reject)], schema)


def _running_counts(long: DataFrame) -> DataFrame:
    """Per measure and distinct value: the rows of group 0 and 1 with that value (``c0``, ``c1``)
    and with smaller ones (``b0``, ``b1``).

    Values are first counted per distinct value, then cut into ordered buckets by approximate
    quantiles. A running count inside each bucket plus the total of earlier buckets gives each
    value's position, so no single task ever orders a whole measure."""
    counts = long.groupBy("measure", "value").agg(
        F.count_if(F.col("group") == 0).alias("c0"), F.count_if(F.col("group") == 1).alias("c1"))
    probs = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    edges = long.groupBy("measure").agg(F.percentile_approx("value", probs, 10 * RANK_BUCKETS)
                                        .alias("_edges"))
    edges = edges.select("measure", F.array_distinct("_edges").alias("_edges"))
    bucketed = join_small(counts, edges, "measure").select(
        "measure", "value", "c0", "c1",
        edges_below(F.col("_edges"), F.col("value"), RANK_BUCKETS).alias("_bucket"))

    def before(count: str, window) -> Column:
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    inside = Window.partitionBy("measure", "_bucket").orderBy("value")
    within = bucketed.withColumns({"_in0": before("c0", inside), "_in1": before("c1", inside)})
    totals = bucketed.groupBy("measure", "_bucket").agg(F.sum("c0").alias("_t0"), F.sum("c1").alias("_t1"))
    # One row per measure and bucket: at most RANK_BUCKETS rows per window partition.
    earlier = Window.partitionBy("measure").orderBy("_bucket")
    offsets = totals.select("measure", "_bucket", before("_t0", earlier).alias("_o0"), before("_t1", earlier).alias("_o1"))
    return within.join(offsets, ["measure", "_bucket"]).select(
        "measure", "value", "c0", "c1",
        (F.col("_in0") + F.col("_o0")).alias("b0"), (F.col("_in1") + F.col("_o1")).alias("b1"))


def _rank_sums(long: DataFrame) -> DataFrame:
    """Per measure: n0, n1, the rank sum R0 of group 0 (average ranks for ties, over both
    groups pooled) and the tie term sum(t^3 - t)."""
    t = (F.col("c0") + F.col("c1")).cast("double")
    avg_rank = F.col("b0") + F.col("b1") + (t + 1) / 2.0
    return _running_counts(long).groupBy("measure").agg(
        F.sum("c0").alias("n0"), F.sum("c1").alias("n1"),
        F.sum(F.col("c0") * avg_rank).alias("r0"), F.sum(t * t * t - t).alias("tie_term"))


def distribution_shift(first: DataFrame, second: DataFrame, measures: Sequence[str]) -> DataFrame:
    """How far the distribution of each measure in ``second`` lies from that in ``first``.

    ``ks`` is the exact Kolmogorov-Smirnov distance; ``outside`` counts the values of ``second``
    below the least or above the greatest of ``first``. Missing values are left out."""
    long = long_measures(first, measures).withColumn("group", F.lit(0)).union(
        long_measures(second, measures).withColumn("group", F.lit(1))).where(F.col("value").isNotNull())
    long = materialize(long.withColumnRenamed("column", "measure"), "two_samples")
    sizes = long.groupBy("measure").agg(
        F.count_if(F.col("group") == 0).alias("n_first"), F.count_if(F.col("group") == 1).alias("n_second"),
        F.avg(F.when(F.col("group") == 0, F.col("value"))).alias("mean_first"),
        F.avg(F.when(F.col("group") == 1, F.col("value"))).alias("mean_second"))
    counts = join_small(_running_counts(long), sizes, "measure")
    upto0, upto1 = F.col("b0") + F.col("c0"), F.col("b1") + F.col("c1")
    apart = F.abs(F.try_divide(upto0, F.col("n_first")) - F.try_divide(upto1, F.col("n_second")))
    beyond = (upto0 == 0) | (F.col("b0") == F.col("n_first"))
    return counts.groupBy(*sizes.columns).agg(
        F.max(apart).alias("ks"), F.sum(F.when(beyond, F.col("c1")).otherwise(0)).alias("outside"))


def mann_whitney_test(df: DataFrame, measures: Sequence[str], group: str) -> DataFrame:
    """Rank-sum test of each measure between group 0 and group 1 of ``group``: ``u`` for
    group 0, tie-corrected variance, continuity-corrected two-sided normal p."""
    long = long_measures(df, measures, [group]).where(
        F.col("value").isNotNull() & F.col(group).isin(0, 1)
    ).select(F.col("column").alias("measure"), F.col(group).alias("group"), "value")
    rows = _rank_sums(long).collect()
    out = []
    for r in rows:
        n0, n1, r0, tie = r["n0"], r["n1"], r["r0"], r["tie_term"]
        n = n0 + n1
        u = r0 - n0 * (n0 + 1) / 2.0
        z = p = None
        if n0 and n1 and n > 1:
            var = n0 * n1 / 12.0 * ((n + 1) - tie / (n * (n - 1)))
            if var > 0:
                z = (abs(u - n0 * n1 / 2.0) - 0.5) / math.sqrt(var)
                p = min(1.0, normal_two_sided(z))
        out.append((r["measure"], n0, n1, u, float(tie), z, p))
    schema = T.StructType([
        T.StructField("measure", T.StringType()), T.StructField("n0", T.LongType()),
        T.StructField("n1", T.LongType()), T.StructField("u", T.DoubleType()),
        T.StructField("tie_term", T.DoubleType()), T.StructField("z", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
    ])
    return local_frame(df.sparkSession, out, schema)


def mann_whitney_one_sided(df: DataFrame, measures: Sequence[str], group: str) -> DataFrame:
    """Rank-sum test of each measure against both one-sided alternatives: group 0 of ``group``
    tends to ``less`` or to ``greater`` values than group 1. ``p`` is the normal probability above
    ``z``; both are null when a group is empty or all values are equal."""
    out = []
    for r in mann_whitney_test(df, measures, group).collect():
        n = r["n0"] + r["n1"]
        for alternative, sign in (("less", -1), ("greater", 1)):
            z = p = None
            if r["z"] is not None:
                var = r["n0"] * r["n1"] / 12.0 * ((n + 1) - r["tie_term"] / (n * (n - 1)))
                z = (sign * (r["u"] - r["n0"] * r["n1"] / 2.0) - 0.5) / math.sqrt(var)
                p = math.erfc(z / math.sqrt(2)) / 2
            out.append((r["measure"], alternative, r["u"], z, p))
    schema = T.StructType([
        T.StructField("measure", T.StringType()), T.StructField("alternative", T.StringType()),
        T.StructField("u", T.DoubleType()), T.StructField("z", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
    ])
    return local_frame(df.sparkSession, out, schema)


def target_rate_by_category(df: DataFrame, categories: Sequence[str], target: str,
                            confidence: float = 0.95, weight: str | None = None) -> DataFrame:
    """Per category and non-null level: n, the mean of the 0/1 target, the overall mean over
    rows with a non-null level, and a Wilson score interval for the rate."""
    z = normal_quantile(0.5 + confidence / 2.0)
    parts = []
    for c in categories:
        parts.append(df.where(F.col(c).isNotNull()).select(
            F.lit(c).alias("category"), F.col(c).cast("string").alias("level"),
            F.col(target).cast("double").alias("_y"), (F.col(weight) if weight else F.lit(1)).alias("_w")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    per_level = long.groupBy("category", "level").agg(
        F.sum("_w").alias("n"), F.sum(F.col("_y") * F.col("_w")).alias("_s"),
        (F.sum(F.col("_y") * F.col("_w")) / F.sum(F.when(F.col("_y").isNotNull(), F.col("_w")))).alias("rate"))
    overall = per_level.groupBy("category").agg(
        (F.sum("_s") / F.sum("n")).alias("overall_rate"))
    n, rate = F.col("n"), F.col("rate")
    denom = 1 + z * z / n
    centre = (rate + z * z / (2 * n)) / denom
    half = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / denom
    return join_small(per_level, overall, "category").select(
        "category", "level", "n", "rate", "overall_rate",
        F.least(F.greatest(centre - half, F.lit(0.0)), rate).alias("lower"),
        F.greatest(F.least(centre + half, F.lit(1.0)), rate).alias("upper"),
    )

"""Rule checks over raw tables: a count of failures per rule and a quarantine of failing rows.

Each rule is a boolean column. One pass tags every row with the names of the rules it fails;
the same tagged rows feed the per-rule counts and the quarantine, and the rows failing no rule
pass on unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_failures(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules``: the names of the rules a row fails (a null rule result passes)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))


def rule_counts(tagged: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """One row per rule, every rule present: failed rows and the total rows."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.array_contains("failed_rules", r)).alias(f"_f{i}")
             for i, r in enumerate(rule_names)]
    counted = tagged.agg(*aggs)
    entries = [F.struct(F.lit(r).alias("rule"), F.col(f"_f{i}").alias("failed"),
                        F.col("_total").alias("total")) for i, r in enumerate(rule_names)]
    return counted.select(F.inline(F.array(*entries)))


def quarantine(tagged: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Rows failing at least one rule outside ``exempt``, with the names of all their rules."""
    if exempt:
        blocking = F.filter("failed_rules", lambda x: ~x.isin(list(exempt)))
    else:
        blocking = F.col("failed_rules")
    return tagged.where(F.size(blocking) > 0)


def passing(tagged: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Rows failing no rule outside ``exempt``, without the tag column."""
    if exempt:
        blocking = F.filter("failed_rules", lambda x: ~x.isin(list(exempt)))
    else:
        blocking = F.col("failed_rules")
    return tagged.where(F.size(blocking) == 0).drop("failed_rules")

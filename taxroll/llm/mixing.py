"""Mixing sources to target weights by pivotal rounding.

A source's documents should each appear the same fractional number of times, for example 1.4.
Every document gets the whole part; the fractions are rounded together. Two documents meet, and
chance moves as much of one fraction to the other as makes one of them 0 or 1, so that expected
copies are kept and their sum changes by less than one. The rest meets the next document. Groups
of documents are rounded in parallel, and what remains of each group is rounded in the next,
smaller level until one document of each source is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import read_documents, row_identity, unused_name, word_count
from taxroll.session import materialize

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP_ROWS = 2_000


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES
) -> dict[str | None, float]:
    """Words each source should give, together as many as there are.

    Sources take ``weights`` in turn, ordered by code point with null last. No target exceeds
    ``max_copies`` times the source's size; the others share what that leaves, by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        free = [s for s in order if s not in targets]
        left = sum(sizes.values()) - sum(targets.values())
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > max_copies * sizes[s]]
        targets |= {s: float(max_copies * sizes[s]) for s in full} if full else {s: left * weight[s] / total for s in free}
    return targets


def pivotal_rounding(fractions: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``fractions`` to 0 and 1, but for one element at most that keeps the residual."""
    out = fractions.tolist()
    held = None
    for i, (b, draw) in enumerate(zip(out, draws.tolist(), strict=True)):
        if not 0 < b < 1:
            continue
        if held is None:
            held = i
            continue
        a = out[held]
        both = a + b
        if both < 1:
            stays = draw * both < a
            out[held], out[i] = (both, 0.0) if stays else (0.0, both)
        else:
            fills = draw * (2 - both) < 1 - b
            out[held], out[i] = (1.0, both - 1) if fills else (both - 1, 1.0)
        held = held if 0 < out[held] < 1 else i if 0 < out[i] < 1 else None
    return np.array(out)


def round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Round one group. Neighbours in size meet, so that what one document gains in words another of about its
    size loses."""
    rows = rows.sort_values(["size", "draw"], kind="stable")
    random = np.random.default_rng([int(rows["draw"].min()) & (2**63 - 1), int(rows["level"].iloc[0])])
    chance = pivotal_rounding(rows["chance"].to_numpy(), random.random(len(rows)))
    if rows["groups"].iloc[0] == 1:
        chance = (random.random() < chance).astype(float)
    rows["chance"] = chance
    return rows


def copies_to_take(
    items: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to items with ``id``, ``source`` and ``size``.

    Every item of a source is taken ``target / source_size`` times on average, rounded up or down.
    Chance depends on ``id`` and ``seed`` alone, so that reruns agree. A source without words has
    the target 0 and gives no copies. One row for each source reaches Spark's driver."""
    spark = items.sparkSession
    items = materialize(items, "mixing-items")
    totals = items.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, max_copies)
    sources = pa.table({
        "of": pa.array([r["source"] for r in totals], pa.string()),
        "source_size": pa.array([r["size"] for r in totals], pa.int64()),
        "target": pa.array([targets[r["source"]] for r in totals], pa.float64()),
        "rows": pa.array([r["n"] for r in totals], pa.int64()),
    })
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (
        items.join(spark.createDataFrame(sources), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumns({"draw": F.xxhash64(F.lit(seed), "id"), "whole": F.floor(mean), "chance": mean - F.floor(mean)})
    )
    decided, rows, depth = [], max([r["n"] for r in totals], default=0), 0
    while True:
        groups = F.ceil(F.col("rows") / GROUP_ROWS)
        level = level.withColumns({"level": F.lit(depth), "groups": groups, "group": F.pmod(F.xxhash64("draw", F.lit(depth)), groups)})
        rounded = materialize(
            level.groupBy("source", "group").applyInPandas(round_group, level.schema), "mixing-level"
        )
        rows = -(-rows // GROUP_ROWS)
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(rounded.where(~open_))
        if rows <= 1:
            break
        level, depth = rounded.where(open_).withColumn("rows", F.col("groups")), depth + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(*items.columns, "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mixed_rows(docs: DataFrame, size: Column, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: each row as often as it is taken, rows taken never left out.

    Rows equal in id, source and text are taken equally often. Whole rows are shuffled once, and
    never written."""
    row, copies, number = (unused_name(docs, n) for n in ("row_identity", "copies", "copy"))
    identity = row_identity(F.col(key), F.col(source), F.col(text))
    items = (
        docs.select(F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size"), identity.alias("row"))
        .groupBy("id", "source", "row").agg(F.sum("size").alias("size"))
    )
    taken = copies_to_take(items).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    return (
        docs.withColumn(row, identity).join(taken, row)
        .withColumn(number, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document.

    A document without words has size 0 and gives none."""
    items = read_documents(spark, tables_dir).select(
        F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")
    )
    return copies_to_take(items).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )

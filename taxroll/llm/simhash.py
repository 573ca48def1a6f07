"""Near-duplicate documents by SimHash, searched in a hierarchical index in Gray order.

A text's fingerprint takes each of its 64 bits by majority from the hashes of its shingles, so
similar texts differ in few bits. To find all fingerprints within a distance:

* Cut the 64 bits into one block more than the distance. Two fingerprints within it agree in some
  block, so only those with an equal block are compared, once for each block.
* Sort the fingerprints that meet by their rank in Gray order, where neighbours differ little, and
  build a tree over them. An upper node keeps the bits that are 1 in all its fingerprints and those
  that are 1 in any.
* Go down the tree with pairs of nodes. The bits that are surely different add up on the way; a
  pair of groups beyond the distance is dropped whole.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.llm.components import connected_components
from taxroll.llm.text import read_documents, row_identity, unused_name, utf8_values
from taxroll.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
FAN_OUT = 8
GROUP_ROWS = 10_000
PAIRS_AT_ONCE = 16_384


def fingerprint(data: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of one text's word shingles as a signed 64-bit number; 0 without words."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words_each, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(ends), 65_536):
        part = zip(starts[first : first + 65_536], ends[first : first + 65_536], strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def simhash(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts; 0 for null."""

    def all_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", words_each) for t in utf8_values(texts)], pa.int64())

    return F.arrow_udf(all_fingerprints, "bigint")(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Hierarchical index over distinct fingerprints; ``root`` leads members of a group together."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints))]
        self.root = np.arange(len(prints))
        self.levels = [(self.prints, self.prints)]
        while len(self.levels[-1][0]) > FAN_OUT:
            every, some = self.levels[-1]
            starts = np.arange(0, len(every), FAN_OUT)
            self.levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))

    def joined(self) -> list[np.ndarray]:
        """By level: the root that all fingerprints of a node share, or -1."""
        low = high = self.root
        out = [low]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            out.append(np.where(low == high, low, -1))
        return out

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of each linked pair."""
        leader: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := leader.get(x, x)) != x:
                leader[x] = leader.get(up, up)
                x = up
            return x

        pairs = np.unique(np.sort(np.column_stack([self.root[a], self.root[b]]), axis=1), axis=0)
        for x, y in pairs.tolist():
            x, y = find(x), find(y)
            leader[max(x, y)] = min(x, y)
        moved = np.arange(len(self.root))
        for x in list(leader):
            moved[x] = find(x)
        self.root = moved[self.root]

    def link(self, distance: int, equal_bits: int) -> None:
        """Join all fingerprints within ``distance`` that agree in ``equal_bits``."""
        equal = np.uint64(equal_bits)
        top = len(self.levels) - 1
        waiting = [(top, *np.triu_indices(len(self.levels[top][0])))]
        joined = self.joined()
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE * (1 if level else FAN_OUT**2):
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            every, some = self.levels[level]
            apart = (every[a] & ~some[b]) | (every[b] & ~some[a])
            near = (np.bitwise_count(apart) <= distance) & (apart & equal == 0)
            near &= (joined[level][a] < 0) | (joined[level][a] != joined[level][b])
            a, b = a[near], b[near]
            if not len(a):
                continue
            if level == 0:
                self.unite(a, b)
                joined = self.joined()
                continue
            children = np.arange(FAN_OUT)
            a = np.broadcast_to((a[:, None] * FAN_OUT + children)[:, :, None], (len(a), FAN_OUT, FAN_OUT)).ravel()
            b = np.broadcast_to((b[:, None] * FAN_OUT + children)[:, None, :], (len(b), FAN_OUT, FAN_OUT)).ravel()
            inside = (a <= b) & (b < len(self.levels[level - 1][0]))
            a, b = a[inside], b[inside]
            close = b - a < FAN_OUT  # neighbours first: they join groups that later pairs can skip
            waiting += [(level - 1, a[~close], b[~close]), (level - 1, a[close], b[close])]


def block_masks(distance: int) -> list[int]:
    """The 64 bits cut into ``distance + 1`` blocks."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in pairwise(edges)]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints (``print``) within ``distance``.

    Groups are joined, not listed pair by pair: there is at most one link for each fingerprint and
    block."""
    groups = max(1, prints.count() // GROUP_ROWS)
    masks = block_masks(distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    dealt = prints.select("print", F.inline(blocks)).select("print", "block", F.pmod(F.xxhash64("part"), F.lit(groups)).alias("group"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        tree = GrayTree(rows["print"].to_numpy().view(np.uint64))
        tree.link(distance, masks[int(rows["block"].iloc[0])])
        member = np.flatnonzero(tree.root != np.arange(len(tree.root)))
        signed_prints = tree.prints.view(np.int64)
        return pd.DataFrame({"a": signed_prints[member], "b": signed_prints[tree.root[member]]})

    return dealt.groupBy("block", "group").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``component_id`` for rows of ``id`` and ``print``: the least id that links lead to.

    Equal fingerprints are searched once. A null id is taken only where a group has no other."""
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("print", "component_id"), "print")


def keep_one_of_each_group(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of each group of near-duplicates: that with the least id, one of them where it repeats.

    Texts without words form one group. Whole rows are shuffled once, and never written."""
    row, place = unused_name(docs, "row_identity"), unused_name(docs, "place")
    identity = row_identity(F.col(key), F.col(text))
    id_ = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), identity.alias("row"))
    prints = materialize(docs.select(id_.alias("id"), simhash(F.col(text), words_each).alias("print")), "simhash")
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left")
    first = rooted.groupBy(F.coalesce("root", "print")).agg(F.min("least").alias("least"))
    kept = docs.withColumn(row, identity).join(first.select(F.col("least.row").alias(row)), row, "left_semi")
    repeats = Window.partitionBy(row).orderBy(row)
    return kept.withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def document_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_documents(spark, tables_dir)
    prints = materialize(docs.select(F.col("doc_id").alias("id"), simhash(F.col("text")).alias("print")), "simhash")
    return near_duplicate_groups(prints).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

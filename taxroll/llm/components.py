"""Connected components of a graph whose edges fill many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``) that is not its component's least.

    Each round hangs a node's larger neighbours on its least one, then its smaller neighbours, and
    writes the edges that result. Edges never grow in number, and the rounds needed grow with the
    logarithm of the graph's size. When a round changes nothing, every edge leads to a root."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "components")
    state = None
    while state != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(small.union(least).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

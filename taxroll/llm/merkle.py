"""A manifest that commits to every document of a dataset, and proofs of single documents.

Each document is a leaf: a digest of its fields. The leaves of a source, in order, are hashed three at
a time until one node, the subroot, is left; the subroots are hashed likewise into the root. Whoever knows the root
can check a document with a proof: for each step up, the other nodes of its run.

Trees are built in blocks of ``3 ** BLOCK_LEVELS`` neighbouring leaves. A block needs few nodes from outside for
the proofs of all its leaves: those beside its way to the root. It works out their places, fetches each once, and
writes all its proofs from them and from the nodes that it hashes itself.

A proof is a text such as ``.b1c2/90ab.77de``: one part for each step, in which the dot stands for the digest
reached so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.llm.text import number_rows, read_documents
from taxroll.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
BLOCK_LEVELS = 7
TOP = "/"

NODES = "tree string, level int, position long, rows long, digest string"
PLACES = "tree string, block long, of string, level int, position long"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as ``-`` if null, else as its length in bytes, a colon and its value."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def height(rows: int) -> int:
    """Steps from a leaf to the root of a tree with so many leaves."""
    levels = 0
    while rows > 1:
        rows, levels = -(-rows // RUN), levels + 1
    return levels


def missing_places(first: int, last: int, rows: int) -> Iterator[tuple[int, int]]:
    """The fewest nodes, as (level, position), that the leaves ``first`` to ``last`` lack for all their proofs."""
    for level in range(height(rows)):
        start, end = first - first % RUN, min(last - last % RUN + RUN, rows)
        yield from ((level, p) for p in (*range(start, first), *range(last + 1, end)))
        first, last, rows = first // RUN, last // RUN, -(-rows // RUN)


def climb(
    digests: list[str], first: int, rows: int, fetched: Mapping[tuple[int, int], str], levels: int | None = None
) -> tuple[list[str], list[list[str]]]:
    """Hash neighbouring nodes upwards, with nodes from outside where a run needs them.

    ``digests`` lie from position ``first`` on in a tree of ``rows`` leaves. Returns each node's proof and the nodes
    of every level above."""
    steps, above = [], []
    for level in range(height(rows) if levels is None else min(levels, height(rows))):
        last = first + len(digests) - 1
        start, end = first - first % RUN, min(last - last % RUN + RUN, rows)
        whole = [fetched[level, p] for p in range(start, first)] + digests + [fetched[level, p] for p in range(last + 1, end)]
        parts = []
        for p in range(first, last + 1):
            run = p - p % RUN - start
            parts.append("".join(whole[run : p - start]) + "." + "".join(whole[p - start + 1 : run + RUN]))
        steps.append((first, parts))
        digests = [sha256_hex("".join(whole[i : i + RUN])) for i in range(0, len(whole), RUN)]
        above.append(digests)
        first, rows = first // RUN, -(-rows // RUN)
    proofs = [""] * len(digests)
    for start, parts in reversed(steps):
        proofs = [f"{part}/{rest}" if (rest := proofs[p // RUN - start // RUN]) else part for p, part in enumerate(parts, start)]
    return proofs, above


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    steps = F.filter(F.split(proof, "/"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("."), digest).cast("binary"), 256))


def grow(nodes: DataFrame, most_rows: int, keep_from: int) -> DataFrame:
    """All nodes from level ``keep_from`` on, and all roots, of the trees over ``nodes`` (level 0).

    ``most_rows`` is the number of leaves of the largest tree."""

    def grow_block(level: int) -> Callable[[pa.Table], pa.Table]:
        def hash_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("position")
            tree, first, leaves = (block.column(c)[0].as_py() for c in ("tree", "position", "rows"))
            rows = leaves
            for _ in range(level):
                rows = -(-rows // RUN)
            out = []
            for up, digests in enumerate(climb(block.column("digest").to_pylist(), first, rows, {}, BLOCK_LEVELS)[1], level + 1):
                if up >= keep_from or up == height(leaves):
                    start = first // RUN ** (up - level)
                    out += [(tree, up, p, leaves, digest) for p, digest in enumerate(digests, start)]
            fields = [pa.field(*f) for f in (("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64()), ("rows", pa.int64()), ("digest", pa.string()))]
            return pa.table([pa.array([r[i] for r in out], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields))

        return hash_block

    nodes = nodes.select("tree", F.lit(0).alias("level"), "position", "rows", "digest")
    grown, newest = nodes.where("rows = 1" if keep_from else "true"), nodes
    for level in range(0, height(most_rows), BLOCK_LEVELS):
        block = F.floor(F.col("position") / RUN**BLOCK_LEVELS)
        # A tree that has reached its root takes no further part.
        going = newest.where((F.col("level") == level) & (F.col("rows") > RUN**level))
        newest = materialize(going.groupBy("tree", block.alias("block")).applyInArrow(grow_block(level), NODES), "manifest-nodes")
        grown = grown.unionByName(newest)
    return grown


@dataclass
class Manifest:
    """The written tree of a dataset.

    ``leaves`` has the key, ``tree`` (the source with ``=`` before it, empty for null), ``position``, ``rows`` (leaves of the
    tree), ``leaf`` and the columns carried along; ``subroots`` has each tree's place among the sources."""

    leaves: DataFrame
    subroots: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame, source: str = "source", key: str = "doc_id", leaf: str = "leaf", carried: Sequence[str] = ()) -> Manifest:
    """Hash leaves into one subroot for each source and one root.

    A source's leaves are ordered by ``key``, null first, and equal keys by digest. Sources are ordered by their UTF-8 bytes,
    null first. Of the other columns, those named in ``carried`` stay. An empty table has no root."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = leaves.select(key, tree.alias("tree"), F.col(leaf).alias("leaf"), *carried)
    leaves = materialize(number_rows(leaves, "tree", [F.col(key), F.col("leaf")], "position", "rows"), "manifest-leaves")
    most = leaves.agg(F.max("rows")).first()[0] or 0
    nodes = grow(leaves.select("tree", "position", "rows", F.col("leaf").alias("digest")), most, BLOCK_LEVELS)
    # Nodes end at the root, the first level that one node covers.
    is_root = F.col("rows") <= F.pow(F.lit(RUN), "level")
    subroots = nodes.where(is_root).select(F.lit(TOP).alias("top"), "tree", F.col("digest").alias("subroot"))
    subroots = materialize(number_rows(subroots, "top", [F.col("tree")], "place", "places"), "manifest-subroots")
    places = subroots.count()
    top = grow(subroots.select(F.col("top").alias("tree"), F.col("place").alias("position"), F.col("places").alias("rows"), F.col("subroot").alias("digest")), places, 0)
    root = top.where(F.col("level") == height(places)).first()
    return Manifest(leaves, subroots, nodes.unionByName(top), root["digest"] if root else None)


def prove_all(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with ``subroot``, ``root`` and ``proof``.

    A proof for a dataset of one leaf is empty: the leaf is the root."""
    leaves = manifest.leaves.withColumn("block", F.floor(F.col("position") / RUN**BLOCK_LEVELS))
    size = RUN**BLOCK_LEVELS

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for b in batch.to_pylist():
                last = min((b["block"] + 1) * size, b["rows"]) - 1
                out += [(b["tree"], b["block"], b["tree"], *p) for p in missing_places(b["block"] * size, last, b["rows"])]
                out += [(b["tree"], b["block"], TOP, *p) for p in missing_places(b["place"], b["place"], b["places"])]
                out.append((b["tree"], b["block"], TOP, 0, b["place"]))
            types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["tree", "block", "of", "level", "position"])

    schema = T.StructType([*leaves.schema.fields, *[T.StructField(c, T.StringType()) for c in ("subroot", "root", "proof")]])

    def prove_block(block: pa.Table, outside: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, first, rows = (block.column(c)[0].as_py() for c in ("tree", "position", "rows"))
        fetched: dict[str, dict] = {tree: {}, TOP: {}}
        for node in outside.to_pylist():
            fetched[node["of"]][node["level"], node["position"]] = node["digest"]
            places, own = node["places"], node["place"]
        digests = block.column("leaf").to_pylist()
        proofs, above = climb(digests, first, rows, fetched[tree])
        subroot = above[-1][0] if above else digests[0]
        (rest,), above = climb([subroot], own, places, fetched[TOP])
        root = above[-1][0] if above else subroot
        columns = ([subroot] * len(digests), [root] * len(digests), [f"{p}/{rest}" if p and rest else p or rest for p in proofs])
        for name, values in zip(("subroot", "root", "proof"), columns, strict=True):
            block = block.append_column(name, pa.array(values, pa.string()))
        return block

    blocks = leaves.groupBy("tree", "block").agg(F.max("rows").alias("rows")).join(manifest.subroots.select("tree", "place", "places"), "tree")
    places = blocks.mapInArrow(list_places, PLACES)
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "position", "digest")
    outside = places.join(nodes, ["of", "level", "position"]).join(manifest.subroots.select("tree", "place", "places"), "tree")
    return leaves.groupBy("tree", "block").cogroup(outside.groupBy("tree", "block")).applyInArrow(prove_block, schema).drop("block")


def document_proofs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, tried on a copy of the dataset in which half of the documents lost their line breaks.

    A document is verified if the copy's fields and the original's proof lead to the original's root."""
    docs = read_documents(spark, tables_dir)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", leaf_digest([F.col(f) for f in FIELDS]).alias("leaf"),
        leaf_digest([text if f == "text" else F.col(f) for f in FIELDS]).alias("copy_leaf"),
    )
    proven = prove_all(build_manifest(materialize(leaves, "document-leaves"), carried=["copy_leaf"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "./", "").cast("binary"), 256).alias("proof_sha256"),
        fold_proof(F.col("copy_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Manifests and proofs against trees built with plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from taxroll.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "hé")], "a int, b string, c string").select(merkle.leaf_digest([F.col(c) for c in "abc"])).first()
    assert row[0] == sha("1:7-3:hé")


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_proof_leads_to_the_root(spark, monkeypatch, levels):
    """Also where trees span several blocks, with sources of 1 to 100 leaves, a null source, null and repeated keys."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 100, "b": 9, "é": 10, "z": 28, "\U0001f600": 2}
    rows = [(None if i == 3 else i // 2, s, sha(f"{s}{i}"), "kept", "other") for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, note string, rows string").repartition(5)
    manifest = merkle.build_manifest(leaves, carried=["note"])
    expected = {}
    for s in sizes:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        expected["" if s is None else "=" + s] = plain_root([r[2] for r in own])
    assert {r["tree"]: r["subroot"] for r in manifest.subroots.collect()} == expected
    assert manifest.root == plain_root([expected[t] for t in sorted(expected, key=str.encode)])
    proven = merkle.prove_all(manifest).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["leaf"] for r in proven) == sorted(r[2] for r in rows)
    assert all(r["folded"] == r["root"] == manifest.root and r["subroot"] == expected[r["tree"]] and r["note"] == "kept" for r in proven)


def test_a_block_fetches_as_few_nodes_as_it_can():
    """A node is fetched just if no leaf of the block lies under it and some proof names it."""
    for rows in (1, 2, 3, 10, 30):
        for first in range(rows):
            for last in range(first, rows):
                needed = set()
                for leaf in range(first, last + 1):
                    for level in range(merkle.height(rows)):
                        nodes, own = -(-rows // 3**level), leaf // 3**level
                        run = range(own - own % 3, min(own - own % 3 + 3, nodes))
                        needed |= {(level, p) for p in run if p != own and not first // 3**level <= p <= last // 3**level}
                assert sorted(merkle.missing_places(first, last, rows)) == sorted(needed)


def test_small_and_empty_datasets(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")
    assert [(r["root"], r["proof"]) for r in merkle.prove_all(merkle.build_manifest(one)).collect()] == [("ab", "")]
    manifest = merkle.build_manifest(one.limit(0))
    assert manifest.root is None and merkle.prove_all(manifest).count() == 0


def test_a_changed_document_is_found(spark, tmp_path):
    rows = [(i, f"line {i}\nnext" if i % 3 else None, "en", "s", 9) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    for r in merkle.document_proofs_job(spark, str(tmp_path)).collect():
        assert r["verified"] == (r["doc_id"] % 3 == 0 or zlib.crc32(str(r["doc_id"]).encode()) % 2 == 1)
        assert (r["folded_root"] == r["root"]) == r["verified"]

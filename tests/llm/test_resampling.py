"""Importance resampling against plain counts and a plain sort."""

import collections
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from taxroll.llm import resampling

DOCS = [(1, "The cat's 2 HATS Été"), (2, None), (None, "the the"), (4, ""), (5, " -- "), (5, "cat hat"), (6, "hat " * 400_000)]
TARGETS = [(1, "cats hats the"), (2, None), (3, "the cat")]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_weights_equal_plain_counts(spark, longest_run):
    def buckets(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]

    docs = spark.createDataFrame([(*d, i) for i, d in enumerate(DOCS)], "doc_id long, text string, weight int")
    targets = spark.createDataFrame(TARGETS, "item_id long, text string")
    found = resampling.importance_scores(docs, targets, buckets=50, longest_run=longest_run).collect()
    source, target = (collections.Counter(b for _, t in rows for b in buckets(t)) for rows in (DOCS, TARGETS))
    all_source, all_target = source.total() + 50, target.total() + 50
    gain = [math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in range(50)]
    expected = [(str(i), len(buckets(t)), sum(gain[b] for b in buckets(t))) for i, t in DOCS]
    assert sorted((str(r["doc_id"]), r["n_features"], r["weight"]) for r in found) == sorted(expected)


def test_kth_key_equals_sorting(spark, monkeypatch):
    """Few pivots make the search narrow several times; keys repeat and can be null."""
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rows = [(i * 7919 % 13, None if i % 50 == 0 else i % 97) for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4).cache()
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    for k in (1, 2, 150, 299, 300):
        assert tuple(resampling.kth_key(df, [F.col("a"), F.col("b")], k)) == ordered[k - 1]
    assert resampling.kth_key(df, [F.col("a")], 301) is None and resampling.kth_key(df.limit(0), [F.col("a")], 1) is None


def test_highest_scores_are_drawn(spark):
    """Ties go to the smaller id; of repeated rows no more are drawn than asked for."""
    rows = [(i, 50 if i % 4 else 3, i // 10) for i in range(200)] + [(199, 50, 19)] * 20
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    found = resampling.draw_highest(scored).collect()
    fits = sorted((-s, i) for i, n, s in rows if n >= 20)
    drawn = sorted((r["rank"], r["doc_id"]) for r in found if r["rank"] is not None)
    assert drawn == [(k, i) for k, (_, i) in enumerate(fits[: len(fits) // 10], 1)] and len(found) == len(rows)
    short = resampling.draw_highest(scored.where("n_words < 20")).collect()
    assert len(short) == 50 and all(r["rank"] is None for r in short)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_highest(resampling.importance_scores(none, none)).count() == 0

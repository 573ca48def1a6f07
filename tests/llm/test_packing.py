"""Packed sequences hold every token id once, in order and without gaps."""

import collections
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxroll.llm import packing

TEXTS = [
    "Hello, World's end!\r\nTwo words", None, "", " \t\n", "näive 中文字 \U0001f600 <|endoftext|> x\x1cy", "word " * 9_000,
    "b" * 5_000, *[f"short text {i} " * (i % 40) for i in range(300)],
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def test_every_id_is_packed_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TASKS", 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(5)
    rows = packing.pack_documents(docs, length=64).collect()
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")))
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    for i, text in enumerate(TEXTS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(pieces[i], key=lambda p: p[0])
        assert np.concatenate([p[2] for p in own]).tolist() == expected
        assert [p[0] for p in own] == np.cumsum([0, *[len(p[2]) for p in own]])[:-1].tolist()
        assert {p[1] for p in own} == {len(expected)}
    lengths = collections.Counter()
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        lengths[end] += 1
    assert all(n & (n - 1) == 0 and n <= 64 for n in lengths)  # no sequence needs padding
    assert max((c for n, c in lengths.items() if n < 64), default=0) <= 1


def test_documents_stay_whole_where_they_fit():
    """Each text of 3 ids fits beside one of 5, so best-fit cuts none of them."""
    full = []
    windows = packing.Windows(full.append, length=8, most=4)
    for i, n in enumerate([5, 5, 5, 3, 3, 3]):
        windows.add(i, b"idid" * n)
    assert sorted(sorted(p[0] for p in w) for w in full) == [[0, 3], [1, 4], [2, 5]] and not windows.close()


def test_no_more_windows_than_allowed_are_open():
    full = []
    windows = packing.Windows(full.append, length=100, most=3)
    rng = np.random.default_rng(0)
    for i, n in enumerate(rng.integers(1, 250, 500).tolist()):
        windows.add(i, b"idid" * n)
        assert len(windows.open) == len(windows.pieces) <= 3
    assert all(sum(len(p[3]) for p in w) == 400 for w in full)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

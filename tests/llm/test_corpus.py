"""Corpus operators against plain versions of the same rules, on small and odd rows.

All texts, numbers and pages are made up for these tests."""

import collections
import hashlib
import itertools
import math
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from taxroll.llm import decontamination, language, line_dedup, main_text, mixing, ngram_model, personal_data, quality, simhash, url_filter

SHARED = "A line that many documents share."
ITEM = " ".join(f"item{i}" for i in range(30))
ROWS = [
    (0, f"{SHARED}\nthe cat sat on the mat and looked at the moon", "en", "b"),
    (1, f"  {SHARED.upper()}\t\nle chat est sur la table et regarde la lune", "fr", "b"),
    (2, f"{SHARED}\n{SHARED}\nthe dog ran to the house and the cat ran away", "en", None),
    (3, "le chien court dans la maison et le chat part", "fr", None),
    (3, "le chien court dans la maison et le chat part", "fr", None),
    (4, f"prologue words {ITEM} epilogue words", "en", "a"),
    (5, None, None, "a"),
    (6, "", "en", "a"),
    (7, " \t\n\n ", None, "a"),
    (8, "12 34 !!", None, "a"),
    (9, "word " * 30_000, "en", "a"),
    (10, "héé \U0001f600 x@y.org and 10.0.0.1, +1 (743) 555-3824, 4111 1111 1111 1111", "fr", "c"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    clashing = {c: F.lit("kept") for c in ("row_number", "copies", "fingerprint", "matches")}
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("n_chars", F.length("text").cast("long")).withColumns(clashing)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark = docs.sparkSession
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "the cat")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1), (9, 0), (99, 1)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_language_is_told_on_held_out_documents(spark, small_dir):
    found = language.document_languages_job(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_code_lengths_are_those_of_the_counts():
    model = language.LanguageModel.fit({"x": ["abab"]})
    # "a" follows "b" once of once: cost 1 bit; the tree knows "aba" whole.
    import pyarrow as pa

    bits, sizes = model.code_lengths(pa.array(["", "ab", None]))
    assert sizes.tolist() == [0, 2, 0] and bits[0, 0] == bits[2, 0] == 0
    start = -math.log2(1 / 2)  # the start of a text is a context seen once
    assert bits[1, 0] == pytest.approx(2 * start, abs=1e-6)


def test_language_of_odd_texts(spark, folder):
    found = by_id(language.document_languages_job(spark, folder))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (5, 6, 7, 8))
    assert found[0]["lang_pred"] in ("en", "fr")


def test_every_language_is_learned(spark):
    """Also one whose few texts are much longer than the sample."""
    rows = [(i, "long text " * 50, f"lang{i}") for i in range(20)]
    texts = language.training_texts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "text", "lang", "doc_id", chars=5)
    assert sorted(texts) == sorted(r[2] for r in rows)


def test_quality_counts(spark, folder):
    found = by_id(quality.document_quality_job(spark, folder))
    for doc_id, text, *_ in ROWS:
        own, row = words(text), found[doc_id]
        windows = list(zip(own, own[1:], own[2:], strict=False))
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in quality.COUNTS) == expected
        assert row["base_failed"] == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert not (row["base_failed"] and row["kept"])


def test_quality_model_tells_junk_from_good(spark, small_dir):
    found = quality.document_quality_job(spark, small_dir).where("NOT base_failed")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    kept = {r["quality"]: r["kept"] for r in found.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.3


def test_all_good_documents_set_the_threshold(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality_model(quality.count_documents(docs), labels.select("doc_id", "quality"), max_rows=40)
    good = docs.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").select(quality.rule_statistics(F.col("text")).alias("s"))
    scores = good.where(~quality.base_failed(F.col("s"))).select(quality.anomaly_score(F.col("s"), model).alias("x")).toPandas().x
    assert len(scores) > 200 and 0 < (scores >= model.threshold).mean() <= 0.015


def plain_fingerprint(text):
    own = ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)]
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]).encode(), 42) for i in range(max(1, len(own) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, folder):
    found = by_id(simhash.document_near_duplicates_job(spark, folder))
    assert all(int(found[i]["fingerprint"], 16) == plain_fingerprint(t) for i, t, *_ in ROWS if i != 9)
    assert [found[i]["component_id"] for i in (5, 6, 7)] == [5, 5, 5]


def test_gray_tree_links_all_within_distance():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = prints[rng.integers(0, 300, 600)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, near]))
    expected = simhash.GrayTree(prints)
    close = np.bitwise_count(expected.prints[:, None] ^ expected.prints[None, :]) <= 4
    expected.unite(*np.nonzero(close))
    tree = simhash.GrayTree(prints)
    tree.link(4, 0)
    assert (tree.root == expected.root).all() and len(set(tree.root)) < len(prints) / 2
    # Within any distance some block is equal, so the blocks together find the same groups.
    parts = simhash.GrayTree(prints)
    for mask in simhash.block_masks(4):
        parts.link(4, mask)
    assert (parts.root == expected.root).all()


def test_url_verdicts(spark):
    urls = [
        (1, "https://A.Example.NET/en/x?q#f"), (2, "http://example.net/de/"), (3, "http://x.example.com/de/a"), (4, "http://b.org/fr/"),
        (5, "http://free-bets.com/"), (6, "http://free.com/a"), (7, "http://casinoworld.com/"), (8, "http://casino-x.com"), (9, None), (10, "no scheme"),
    ]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "page_id bigint, url string")).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("example.com/de/", "block"), 4: ("org/fr/", "allow"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "block"), 9: (None, "allow"), 10: (None, "allow"),
    }
    assert (rows[0]["host"], rows[0]["path"]) == ("a.example.net", "/en/x")


def test_targets_stop_at_the_cap():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 90})
    assert targets == {"a": 30.0, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}


def test_pivotal_rounding_keeps_the_sum():
    rng = np.random.default_rng(2)
    fractions = rng.random(501)
    out = mixing.pivotal_rounding(fractions, rng.random(501))
    assert out.sum() == pytest.approx(fractions.sum()) and ((out > 0) & (out < 1)).sum() <= 1
    picked = np.mean([mixing.pivotal_rounding(np.array([0.2, 0.3, 0.5]), rng.random(3)) for _ in range(4000)], axis=0)
    assert picked == pytest.approx([0.2, 0.3, 0.5], abs=0.04)


def test_a_group_takes_long_and_short_documents_as_often_as_asked():
    """One document is 200 times as long as the others; over many draws each is taken in proportion to its chance."""
    rng = np.random.default_rng(4)
    for asked in (0.2, 0.6):
        taken = np.zeros(60)
        for _ in range(800):
            rows = pd.DataFrame({"size": [100] * 59 + [20_000], "chance": asked, "draw": rng.integers(0, 2**62, 60), "level": 0, "groups": 1, "number": range(60)})
            taken += mixing.round_group(rows).sort_values("number")["chance"].to_numpy()
        assert abs(taken[-1] / 800 - asked) < 0.06 and abs(taken[:-1].mean() / 800 - asked) < 0.01


def test_mix_comes_near_its_targets(spark, small_dir):
    mix = mixing.document_mix_job(spark, small_dir).toPandas()
    again = mixing.document_mix_job(spark, small_dir).toPandas()
    sources = mix.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken / sources.target - 1) < 0.25).all()
    assert (mix.taken <= 3 * mix["size"]).all()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_mix_repeats_whole_rows(spark):
    """Rows equal in id, source and text are taken equally often; null ids with other texts are rows of their own."""
    rows = [(1, "a b", "x", 1), (1, "a b", "x", 2), (None, "c d", "x", 3), (None, "e f", "x", 4), (1, "a b", None, 5), (2, None, "y", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int")
    taken = collections.Counter(r["copies"] for r in mixing.mixed_rows(docs, mixing.word_count(F.col("text"))).collect())
    assert taken[1] == taken[2] and taken[6] == 0 and max(taken.values()) <= 3
    assert 8 <= 2 * taken.total() <= 12


def test_one_document_of_each_group_stays(spark):
    text = "some words that are the same in every copy"
    rows = [(7, text), (3, text), (3, text), (None, text), (3, "quite another text with nothing shared"), (None, "a third one"), (None, "a third one")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, text), rows[4], rows[5]]))


def test_shared_lines(spark, folder):
    found = by_id(line_dedup.document_lines_job(spark, folder))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[0]["n_dropped"], found[1]["n_dropped"], found[2]["n_dropped"]) == (1, 1, 0)
    assert found[1]["kept_sha256"] == sha(ROWS[1][1].split("\n")[1])
    assert (found[5]["n_lines"], found[5]["kept_sha256"]) == (1, sha("")) and found[7]["n_lines"] == 3


def test_line_index_is_reversible(spark, tiny_dir, tmp_path):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    shared = lambda index: set(map(tuple, index.shared_lines().select(F.hex("line"), "n_docs", "last_doc").collect()))
    even, odd = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = line_dedup.LineIndex(spark, str(tmp_path / "lines"))
    index.insert(even)
    before = shared(index)
    index.insert(odd)
    assert shared(index) == shared(line_dedup.index_documents(docs)) != before
    index.delete(odd)
    assert shared(index) == before


def test_lines_that_look_alike_to_the_filter_survive_a_deletion(spark, tmp_path):
    seen, small = {}, line_dedup.CuckooFilter(size=1)
    for i in itertools.count():
        line = f"one of many lines, number {i}"
        other = seen.setdefault(small.places(hashlib.md5(line.encode()).digest(), small.tables[0]), line)
        if other != line:
            break
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id int, text string")
    index = line_dedup.LineIndex(spark, str(tmp_path / "alike"), shards=1)
    index.insert(docs((0, line)))
    index.insert(docs((1, other)))
    index.delete(docs((1, other)))
    index.insert(docs((2, line)))
    index.insert(docs((3, line)))
    assert [r["n_docs"] for r in index.shared_lines().collect()] == [3]


def test_documents_of_many_shared_lines(spark):
    """Three documents of 20,000 shared lines each, and one line of their own, are done in seconds."""
    shared = "\n".join(f"a line that is shared, number {i}" for i in range(20_000))
    docs = spark.createDataFrame([(i, f"{shared}\nown line of document {i}") for i in range(3)], "doc_id int, text string")
    start = time.monotonic()
    texts = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert texts == {0: "own line of document 0", 1: "own line of document 1", 2: f"{shared}\nown line of document 2"}
    assert time.monotonic() - start < 30


def test_cuckoo_filter_never_misses():
    digests = [hashlib.md5(str(i).encode()).digest() for i in range(5000)]
    held = line_dedup.CuckooFilter(size=100)
    for d in digests:
        held.add(d)
    for d in digests[:2500]:
        held.remove(d)
    held = line_dedup.CuckooFilter.load(held.dump())
    assert all(d in held for d in digests[2500:]) and sum(d in held for d in digests[:2500]) < 25


def test_language_model_scores(spark, small_dir):
    scored = ngram_model.document_scores_job(spark, small_dir).toPandas()
    held_out = scored[scored.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_rare_ngrams_count_in_a_large_corpus(spark, monkeypatch):
    """Scores equal those from plain counts over all texts, also for a word pair that a long corpus has only three times."""
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 50_000)
    texts = ["fill " * 400_000, *["one rare Pair"] * 3, "pair rare", "rare pair", "new rare pair", None]
    docs = spark.createDataFrame([(i, t, i < 4) for i, t in enumerate(texts)], "doc_id bigint, text string, training boolean")
    found = by_id(ngram_model.score_texts(docs.repartition(4, "doc_id"), F.col("training")))
    split = [[*(t or "").lower().split(), "\n"] for t in texts]
    times = collections.Counter(tuple(t[i : i + n]) for t in split[:4] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = [n for gram, n in times.items() if len(gram) == 1]
    once, twice = words.count(1), words.count(2)
    totals = ngram_model.Totals(sum(words), len(words), min(max(once / max(once + 2 * twice, 1), 0.1), 0.9))

    def chance(gram):
        if len(gram) == 1:
            return 10 ** totals.unigram(times[gram])
        prior = ngram_model.ROOT_PRIOR if len(gram) == 2 else ngram_model.PRIOR
        return (times[gram] + prior * chance(gram[1:])) / (times[gram[:-1]] + prior)

    for i, text in enumerate(split[1:], 1):
        expected = sum(math.log10(chance(tuple(text[max(0, k - 2) : k + 1]))) for k in range(len(text)))
        assert found[i]["score"] == pytest.approx(expected) and found[i]["n_tokens"] == len(text)
        assert found[i]["n_known"] == sum((w,) in times for w in text)
    assert found[5]["score"] > found[4]["score"] + 1


def test_longer_ngrams_take_little_room():
    """Tasks exchange every n-gram of a corpus, so each byte of one counts."""
    words = np.array([ngram_model.word_hash(b"%d" % i) for i in range(20_000)], np.uint64)
    grams = np.unique(ngram_model.grams_at(words, 2)[1])
    assert len(grams) == len(words)  # none for the first word, which counts as 0
    assert len(ngram_model.packed_sorted(grams)) < 5.8 * len(grams)
    assert (ngram_model.unpacked_sorted(ngram_model.packed_sorted(grams)) == grams).all()


def test_numbering_ngrams_takes_little_memory():
    """Tasks number millions of n-grams at a time, several tasks in one executor's memory."""
    grams = np.random.default_rng(3).integers(0, 1 << 64, 300_000, np.uint64)[np.arange(1_000_000) % 300_000]
    tracemalloc.start()
    found, which = ngram_model.numbered(grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.unique(grams)).all() and (found[which] == grams).all()
    assert peak < 2 * grams.nbytes
    assert [len(a) for a in ngram_model.numbered(grams[:0])] == [0, 0]


def test_automaton_gives_probabilities():
    number = {w: i for i, w in enumerate([b"a", b"b", b"\n"])}
    totals = ngram_model.Totals(10, 3, 0.5)
    automaton = ngram_model.BackoffAutomaton.build(number, [5, 3, 2], {(0, 1): 3, (0, 0): 1, (1, 2): 2, (0, 1, 2): 2}, totals)
    end_of = lambda *tokens: automaton.traverse([*tokens])[3]
    for context in ((), (b"a",), (b"a", b"b")):
        after = [10 ** (end_of(*context, w) - end_of(*context)) for w in number]
        unknown = 10 ** totals.unigram(0) * 10 ** (end_of(*context, b"?") - end_of(*context))
        assert sum(after) + unknown == pytest.approx(1)


def test_personal_data(spark, folder):
    row = by_id(personal_data.document_personal_data_job(spark, folder))[10]
    text = ROWS[-1][1]
    spans = [(kind, text.index(hit), text.index(hit) + len(hit)) for kind, hit in (
        ("email", "x@y.org"), ("ip", "10.0.0.1"), ("phone", "+1 (743) 555-3824"), ("card", "4111 1111 1111 1111"))]
    expected = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert row["spans"] == expected and row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()


def base_spans(text):
    """The plain patterns, searched from left to right, with those that fail their rule left out."""
    digits = lambda hit: [int(c) for c in hit if c in "0123456789"]
    luhn = lambda d: sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(x) <= 255 for x in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 14 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 10 <= len(digits(hit)) <= 15),
    }
    found = [(m.start(), i, m.end()) for i, (pattern, fits) in enumerate(rules.values()) for m in re.finditer(pattern, text or "") if fits(m[0])]
    return sorted(found)


def test_base_spans_are_those_of_the_plain_patterns(spark):
    """Random texts of the characters that matter, and one with more matches than are handled together."""
    rng = np.random.default_rng(3)
    pieces = [*"019.+-@ (ax_\U0001f600", "4111 1111 1111 1111", "10.0.0.1", "a@b.c", "+1 (743) 555-3824", " and "]
    texts = ["".join(rng.choice(pieces, 60)) for _ in range(300)] + ["".join(rng.choice(pieces, 6000)), None, ""]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert all([tuple(s) for s in r["base"]] == base_spans(texts[r["doc_id"]]) for r in found)
    assert all({tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]} for r in found)


def test_secrets_are_added(spark, small_dir):
    """Every access token of the documents is found, and no other long word."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    secret = personal_data.KINDS.index("secret")
    found = {(r["doc_id"], s["start"], s["stop"]) for r in personal_data.find_personal_data(docs).collect() for s in r["spans"] if s["rank"] == secret}
    planted = {(i, m.start(1), m.end(1)) for i, t in texts.items() for m in re.finditer('(?i)token = "([0-9a-f]{40})"', t)}
    assert found == planted and len(planted) > 5


def test_labelers_are_judged_by_agreement():
    patterns = {(1, 1, 1, 0): 400, (0, 0, 0, 1): 400, (1, 1, 1, 1): 400, (0, 0, 0, 0): 400, (1, 0, None, 1): 10}
    model = personal_data.Reliability.fit(patterns)
    assert min(model.hits[:3]) > 0.9 and max(model.false_alarms[:3]) < 0.1 and 0.3 < model.hits[3] < 0.7


def test_benchmark_leaks(spark, folder):
    rows = decontamination.benchmark_leaks_job(spark, folder).collect()
    found = sorted((r["doc_id"], r["item_id"], r["first_word"], r["similarity"]) for r in rows)
    assert found == [(0, 3, 6, 1.0), (2, 3, 19, 1.0), (4, 1, 2, 1.0)]


def test_short_items_are_matched_word_for_word():
    items = [(1, "One"), (2, "two three"), (3, "a b c d"), (4, "two  THREE"), (5, " ")]
    benchmark = decontamination.Benchmark(items)
    assert benchmark.matches(b"none two x three a b c") == []
    assert benchmark.matches(b"x Two three one a b c d") == [(1, 1.0, 3, 1), (2, 1.0, 1, 2), (3, 1.0, 4, 4), (4, 1.0, 1, 2)]
    assert benchmark.matches(b"one") == [(1, 1.0, 0, 1)] and benchmark.matches(b"") == []


def test_matches_are_those_of_all_windows_and_items():
    """Items with a few words changed, against the similarity of every window and item."""
    rng = np.random.default_rng(7)
    items = [[f"w{n}" for n in rng.integers(0, 500, size)] for size in rng.integers(6, 90, 60)]
    text = []
    for item in items:
        changed = list(item)
        for place in rng.integers(0, len(item), rng.integers(0, 3)):
            changed[place] = "other"
        text += [f"x{n}" for n in rng.integers(0, 99, 5)] + changed
    runs = lambda own: collections.Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
    expected = {}
    for number, item in enumerate(items):
        of_item = runs(item)
        for start in range(len(text) - len(item) + 1):
            shared = (of_item & runs(text[start : start + len(item)])).total()
            expected[number] = max(expected.get(number, 0), shared / (2 * of_item.total() - shared))
    found = {m[0]: m[1] for m in decontamination.Benchmark(list(enumerate(map(" ".join, items)))).matches(" ".join(text).encode())}
    assert found == pytest.approx({n: s for n, s in expected.items() if s >= 0.8}) and len(found) > 15


def test_a_long_text_of_many_items():
    items = [(i, " ".join(f"item{i}x{k}" for k in range(30))) for i in range(3000)]
    text = " ".join(text for _, text in items).encode()
    benchmark = decontamination.Benchmark(items)
    start = time.monotonic()
    assert len(benchmark.matches(text)) == 3000
    assert time.monotonic() - start < 25


def test_benchmark_in_several_parts(spark, docs, folder, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARS_PER_PASS", 60)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontamination.contaminated(docs, items).count() == 3
    assert 4 not in by_id(decontamination.without_benchmark(docs, items))


def test_long_items_are_found_among_other_words():
    """Items of 600 words with 50 cut off, inside text that shares no word with them."""
    for trial in range(10):
        item = [f"item{trial}x{i}" for i in range(600)]
        around = [f"other{trial}x{i}" for i in range(600)]
        text = " ".join(around[:300] + item[:550] + around[300:])
        assert decontamination.Benchmark([(1, " ".join(item))]).matches(text.encode()), trial


def test_main_text_leaves_surroundings_out():
    model = main_text.PageModel.fit(main_text.labelled_pages())
    body = "One&amp;two  three\nfour words of a sentence that goes on for a while."
    page = f"<nav><a href=x>Menu</a></nav><article><h1>Head</h1><p>{body}<p>{body}</article><div class=ad>Buy.</div><script>a='</p>'</script>"
    text = "One&two three four words of a sentence that goes on for a while."
    assert model.extract(page) == f"Head\n\n{text}\n\n{text}"
    assert model.extract("") == ""


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, folder):
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
        assert name != "language" or left.count() == 8
    ids = sorted(r["doc_id"] for r in left.collect())
    assert ids == [1, 3, 9, 10]


def test_empty_tables(spark, docs, folder):
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
    assert ngram_model.score_texts(none.select("doc_id", "text"), F.lit(True)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0

"""Quality filter: fixed length and repetition rules, then an isolation forest on rule statistics.

An isolation forest cuts the space of statistics at random. Ordinary documents lie close together
and take many cuts to be told apart; documents unlike the rest are alone after a few. The average
number of cuts gives an anomaly score, and labelled documents decide above which score a document
is dropped.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import read_documents, utf8_values
from taxroll.operators.quantiles import exact_percentiles
from taxroll.session import materialize
from taxroll.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!?.,;:\"'()-"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPE = ("n_lines", "n_capitals", "n_punctuation", "n_digits", "n_distinct")
STATISTICS = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS + SHAPE) + ">"

# Labelled documents used at most to fit the forest.
LABELLED_ROWS = 20_000
TREES = 200
ROWS_PER_TREE = 256
DEPTH = 8
# Share of good labelled documents that the threshold may cost.
GOOD_LOST = 0.005


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 3, bool)
    starts = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def rule_counts(data: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` and ``SHAPE`` for one text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words), len(b"".join(words).decode("utf-8", "replace")), without(SYMBOLS),
        len(lines) - len(set(lines)), repeated_words(words),
        len(lines), without(CAPITALS), without(PUNCTUATION), without(DIGITS), len(set(words)),
    )


def count_all(texts: pa.Array) -> pa.Array:
    rows = np.array([rule_counts(t or b"") for t in utf8_values(texts)], np.int64).reshape(-1, len(COUNTS + SHAPE))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS + SHAPE))


def rule_statistics(text: Column) -> Column:
    """The counts of each whole text; all 0 for null."""
    return F.arrow_udf(count_all, STATISTICS)(text)


def features(statistics: np.ndarray) -> np.ndarray:
    """Rates that do not grow with the text, from the columns of ``COUNTS`` and ``SHAPE``."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, punctuation, digits, distinct = statistics.T.astype(float)
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([
        np.minimum(chars / words, 20), np.minimum(symbols / words, 1), dup_lines / lines, repeats / words,
        capitals / chars, np.minimum(punctuation / words, 2), digits / chars, distinct / words,
    ])


@dataclass
class IsolationForest:
    """Complete binary trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    usual: float

    @staticmethod
    def usual_path(rows: np.ndarray | int) -> np.ndarray:
        """Average number of cuts that isolate a row among ``rows`` unstructured ones."""
        n = np.maximum(np.asarray(rows, float), 1)
        return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
        """Cut the box from ``low`` to ``high`` at random and count the ``rows`` in each part.

        Cuts are drawn from a part's whole extent, not only from where its rows lie, so that
        values which no row has are soon alone."""
        rng = np.random.default_rng(seed)
        nodes, size = 2 ** (DEPTH + 1) - 1, min(ROWS_PER_TREE, len(rows))
        usable = np.flatnonzero(high > low)
        feature, cut = np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf)
        path = np.zeros((TREES, nodes))
        for t in range(TREES):
            inside = {0: (rows[rng.choice(len(rows), size, replace=False)], low, high)}
            for node in range(nodes):
                if node not in inside:
                    continue
                own, start, end = inside.pop(node)
                depth = (node + 1).bit_length() - 1
                path[t, node] = depth + cls.usual_path(len(own))
                if depth == DEPTH or len(own) <= 1 or not len(usable):
                    continue
                f = rng.choice(usable)
                at = rng.uniform(start[f], end[f])
                feature[t, node], cut[t, node] = f, at
                below, above = end.copy(), start.copy()
                below[f] = above[f] = at
                inside[2 * node + 1] = own[own[:, f] <= at], start, below
                inside[2 * node + 2] = own[own[:, f] > at], above, end
        return cls(feature, cut, path, float(cls.usual_path(size)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; one half is an ordinary row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                inner = np.isfinite(cut[node])
                right = rows[every, feature[node]] > cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return np.exp2(-total / len(self.path) / self.usual)


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float


def base_failed(statistics: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (statistics.n_words < MIN_WORDS) | (
        100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * statistics.n_words
    )


def count_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ``key`` and rule ``statistics``, counted once and written."""
    return materialize(docs.select(key, rule_statistics(F.col(text)).alias("statistics")), "rule_statistics")


def fit_quality_model(counted: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = LABELLED_ROWS) -> QualityModel | None:
    """Learn from the counted documents that ``labels`` (``key``, ``quality`` 1 or 0) marks.

    The forest is fitted to at most ``max_rows`` labelled documents, the same ones at each run: to the good ones
    among them, so that "ordinary" means good. All good documents then set the threshold, which loses ``GOOD_LOST`` of
    them. None without usable labels."""
    usable = labels.select(F.col(key).alias("label_key"), "quality").dropna().distinct()
    known = counted.join(usable, F.col(key) == F.col("label_key")).where(~base_failed(F.col("statistics")))
    known = materialize(known.select("label_key", "quality", "statistics"), "labelled_statistics")
    drawn = known.orderBy(F.xxhash64("label_key"), "label_key", "quality").limit(max_rows).select("quality", "statistics.*").toPandas()
    if drawn.empty:
        return None
    rows, good = features(drawn.drop(columns="quality").to_numpy()), drawn["quality"].to_numpy() == 1
    model = QualityModel(IsolationForest.fit(rows[good] if good.any() else rows, rows.min(axis=0), rows.max(axis=0)), 1.0)
    scores = known.where("quality = 1").select(anomaly_score(F.col("statistics"), model).alias("score"))
    for row in exact_percentiles(scores, "score", [1 - GOOD_LOST]).collect():
        model.threshold = row["value"]
    return model


def anomaly_score(statistics: Column, model: QualityModel) -> Column:
    """Anomaly score of the counts that ``rule_statistics`` gives."""

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        columns = [np.asarray(c) for c in counts.flatten()]
        return pa.array(model.forest.score(features(np.column_stack(columns))))

    return score(statistics)


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether to keep it.

    A null text has no words and fails the base rules. Without usable labels only the base rules
    decide."""
    counted = count_documents(read_documents(spark, tables_dir))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    model = fit_quality_model(counted, labels)
    score = anomaly_score(F.col("statistics"), model) if model else F.lit(0.0)
    failed = base_failed(F.col("statistics"))
    return counted.withColumn("anomaly", score).select(
        "doc_id", *[f"statistics.{c}" for c in COUNTS], failed.alias("base_failed"),
        (~failed & (F.col("anomaly") <= F.lit(model.threshold if model else 1.0))).alias("kept"),
        "anomaly",
    )

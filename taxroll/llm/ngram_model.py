"""Log-probabilities of texts under an n-gram model, read off a weighted backoff automaton.

A state stands for the last words, as far as the corpus has them. An arc leads on with a word and
carries its probability; where a state has no arc for a word, its failure arc leads to the state of
one word less, at the price of a backoff weight. An arc's weight mixes how often the word followed
with its weight one state below, so both kinds of weights need no more than the counts of the
n-grams on the path.

Every n-gram of the corpus is in the model, however rare, so no task can hold it whole. Texts are
cut into chunks. A chunk sends each of its distinct n-grams once, with its count, to the part of the
model that the n-gram's hash belongs to. The part adds up the counts of all chunks and sends each
chunk those it asked for: the piece of the automaton that its texts walk through.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import blake2b
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from taxroll.llm.decontamination import mixed
from taxroll.llm.text import fold_of, read_documents, utf8_values
from taxroll.session import materialize

ORDER = 3
# Weight of the state one word below, in counts: of the root, and of all others.
ROOT_PRIOR, PRIOR = 1000.0, 20.0
END = b"\n"  # no word can hold it
CHUNK_BYTES = 8_000_000
# Tokens for each part of the model; a part holds up to ``ORDER`` n-grams for each.
PART_TOKENS = 1_000_000
CHUNK = "chunk bigint, n_tokens bigint, others binary, training binary, lengths binary, words binary, places binary"
COUNTS = "chunk bigint, part bigint, grams binary, times binary"
ANSWERS = "chunk bigint, part bigint, times binary, tokens bigint, words bigint, once bigint, twice bigint"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of equal weight."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def packed_sorted(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def word_hash(word: bytes) -> int:
    """63 bits of a hash, and a 1 that tells words from longer n-grams."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little") | 1


def longer(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams that go on with one word each: 56 bits, and a byte of zeros that compresses well."""
    return mixed(grams * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(255)


def numbered(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ``grams`` in order, and which of them stands at each place.

    Equals ``np.unique`` with its inverse, which needs several times the memory of ``grams``. Here only
    one range of hashes is sorted at a time."""
    ranges = (grams >> np.uint64(60)).astype(np.uint8)
    which, found, before = np.zeros(len(grams), np.uint32), [], 0
    for i in range(16):
        at = np.flatnonzero(ranges == i)
        own, places = np.unique(grams[at], return_inverse=True)
        which[at] = places + before
        found.append(own)
        before += len(own)
    return np.concatenate(found), which


def grams_at(words: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length the hashes of the n-grams that end at each place; 0 where a text is too short."""
    levels, first = [words], np.concatenate(([True], words[:-1] == np.uint64(word_hash(END))))[: len(words)]
    for _ in range(order - 1):
        before = np.concatenate((np.zeros(1, np.uint64), levels[-1][:-1]))[: len(words)]
        levels.append(np.where(first | (before == 0), np.uint64(0), longer(before, words)))
    return levels


@dataclass
class Totals:
    """What smoothing needs to know of all tokens."""

    tokens: int
    words: int
    discount: float

    def base(self, n: float) -> float:
        """Log-probability of a word counted ``n`` times, with a tenth added to each count."""
        return log10((n + 0.1) / (self.tokens + 0.1 * (self.words + 1)))

    def unigram(self, n: float) -> float:
        """Log-probability by absolute discounting; unknown words share what one word gets."""
        spare = self.discount * self.words / (self.words + 1)
        return log10((max(n - self.discount, 0) + spare) / self.tokens)


@dataclass
class BackoffAutomaton:
    """The arcs and states of some n-grams: ``times[i]`` counts the one with the hash ``grams[i]``,
    and ``followed[i]`` how often a word of the model came next. ``grams`` is sorted."""

    grams: np.ndarray
    times: np.ndarray
    followed: np.ndarray
    totals: Totals

    @classmethod
    def build(cls, number: dict[bytes, int], counts: list[int], grams: dict[tuple[int, ...], int], totals: Totals) -> BackoffAutomaton:
        """A whole model: ``counts`` are those of the numbered words, ``grams`` those of longer n-grams."""
        hashes = np.array([word_hash(w) for w in sorted(number, key=number.get)], np.uint64)
        times = {(w,): n for w, n in enumerate(counts)} | grams
        followed = dict.fromkeys(times, 0)
        for gram, n in grams.items():
            followed[gram[:-1]] += n
        codes = np.array([grams_at(hashes[list(g)], len(g))[-1][-1] for g in times], np.uint64)
        order = np.argsort(codes)
        return cls(codes[order], np.array([*times.values()])[order], np.array([*followed.values()])[order], totals)

    def find(self, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Where in ``grams`` the n-grams of ``grams_at`` stand, or would stand."""
        return [np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1) for grams in levels]

    def weights(self, levels: list[np.ndarray], found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, base score and score of the token at each place of ``grams_at``, the arcs of the
        root for unknown words left out. ``found`` is what ``find`` says of ``levels``."""
        below = None
        for n, (grams, at) in enumerate(zip(levels, found, strict=True)):
            met = (self.grams[at] == grams) & (grams > 0)
            times = np.where(met, self.times[at], 0).astype(float)
            if n == 0:
                counts, totals = times, self.totals
                spare = totals.discount * totals.words / (totals.words + 1)
                chance = np.where(counts > 0, (np.maximum(counts - totals.discount, 0) + spare) / totals.tokens, 1.0)
            else:
                # The state before a token is what ended one place earlier.
                state = np.where(grams > 0, np.concatenate(([0.0], below[:-1])), 0.0)
                prior = ROOT_PRIOR if n == 1 else PRIOR
                chance = (times + prior * chance) / (state + prior)
            below = np.where(met, self.followed[at], 0).astype(float)
        return counts, np.log10((counts + 0.1) / (totals.tokens + 0.1 * (totals.words + 1))), np.log10(chance)

    def traverse(self, tokens: list[bytes]) -> tuple[int, int, float, float]:
        """Tokens, known ones, and both scores of one text without its unknown words."""
        if not tokens:
            return 0, 0, 0.0, 0.0
        levels = grams_at(np.array([word_hash(t) for t in tokens], np.uint64), ORDER)
        counts, base, score = self.weights(levels, self.find(levels))
        return len(tokens), int((counts > 0).sum()), float(base[counts > 0].sum()), float(score.sum())


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``CHUNK`` from batches whose last two columns are the text and whether it trains the model.

    A text is lower-cased words and ``END``. ``words`` has the chunk's distinct ones, ``places`` which
    of them stands where."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.column(batch.num_columns - 2)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
        borders = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        for start, stop in zip(borders, borders[1:], strict=False):
            if start == stop:
                continue
            place: dict[bytes, int] = {}
            lengths, places = [], []
            for text in utf8_values(texts.slice(start, stop - start)):
                tokens = [*(text or b"").lower().split(), END]
                lengths.append(len(tokens))
                places.append(np.fromiter((place.setdefault(t, len(place)) for t in tokens), np.int64, len(tokens)))
            own = batch.slice(start, stop - start)
            others = pa.RecordBatch.from_arrays([own.column(i) for i in range(own.num_columns - 2)], own.schema.names[:-2])
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, others.schema) as writer:
                    writer.write_batch(others)
                rows = sink.getvalue().to_pybytes()
            words = np.array([word_hash(w) for w in place], np.uint64)
            training = np.array(own.column(own.num_columns - 1).to_pylist(), bool)
            row = [number, sum(lengths), rows, packed(training), packed(np.array(lengths)), packed(words), packed(np.concatenate(places))]
            yield pa.RecordBatch.from_pylist([dict(zip(CHUNK_SCHEMA.names, row, strict=True))], CHUNK_SCHEMA)
            number += 1


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


CHUNK_SCHEMA, COUNTS_SCHEMA, ANSWERS_SCHEMA = map(arrow_schema, (CHUNK, COUNTS, ANSWERS))


def gram_counts(chunks: DataFrame, parts: int, order: int) -> DataFrame:
    """For each chunk and part of the model the distinct n-grams and their counts in training texts."""
    borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, which = numbered(np.concatenate(grams_at(unpacked(row["words"])[unpacked(row["places"])], order)))
                training = np.repeat(unpacked(row["training"]) > 0, unpacked(row["lengths"]).astype(np.int64))
                times = sum(np.bincount(level[training], minlength=len(grams)) for level in np.split(which, order))
                cuts = [0, *np.searchsorted(grams, borders).tolist(), len(grams)]
                found = [
                    {"chunk": row["chunk"], "part": i, "grams": packed_sorted(grams[a:b]), "times": packed(times[a:b])}
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b
                ]
                yield pa.RecordBatch.from_pylist(found, COUNTS_SCHEMA)

    return chunks.select("chunk", "training", "lengths", "words", "places").mapInArrow(count, COUNTS)


def add_counts(part: pa.Table) -> pa.Table:
    """The counts of one part of the model over all chunks, as each chunk's n-grams need them."""
    asked = [unpacked_sorted(g) for g in part["grams"].to_pylist()]
    grams, which = numbered(np.concatenate(asked))
    times = np.bincount(which, np.concatenate([unpacked(t) for t in part["times"].to_pylist()]))
    words = times[(grams & np.uint64(1)) == 1]
    answers = np.split(times[which], np.cumsum([len(a) for a in asked])[:-1])
    about = [int(words.sum()), *(int(x.sum()) for x in (words > 0, words == 1, words == 2))]
    columns = [part["chunk"], part["part"], [packed(a) for a in answers], *([x] + [0] * (len(asked) - 1) for x in about)]
    return pa.table(columns, schema=ANSWERS_SCHEMA)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile free their shuffle files at once: those of all n-grams exceed the texts."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score_texts(docs: DataFrame, training: Column, text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``training`` holds.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (independent words) and
    ``score`` (the automaton) in place of the text. A null text is empty: it has the end alone.
    Without training rows, every token is unknown and both scores are 0."""
    others = docs.select(*[c for c in docs.columns if c != text])
    rows = docs.select(*others.columns, F.col(text), F.coalesce(training, F.lit(False)))
    chunks = materialize(rows.mapInArrow(text_chunks, CHUNK), "text-chunks")
    parts = (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS + 1
    with shuffles_dropped(docs.sparkSession):
        answers = materialize(gram_counts(chunks, parts, order).groupBy("part").applyInArrow(add_counts, ANSWERS), "gram-counts")
    tokens, words, once, twice = (n or 0 for n in answers.agg(*map(F.sum, ("tokens", "words", "once", "twice"))).first())
    totals = Totals(tokens, words, min(max(once / max(once + 2 * twice, 1), 0.1), 0.9))
    schema = StructType([*others.schema.fields])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema.add(name, LongType())
    for name in ("base_score", "score"):
        schema.add(name, DoubleType())

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        places = np.concatenate(grams_at(unpacked(row["words"])[unpacked(row["places"])], order))
        lengths = unpacked(row["lengths"]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        known, base, model = np.zeros(len(lengths), np.int64), np.zeros(len(lengths)), np.zeros(len(lengths))
        if totals.tokens:
            times = np.concatenate([unpacked(t) for t in answers.sort_by("part")["times"].to_pylist()])
            # Only the end of a text is followed by nothing, so an n-gram is followed as often as it occurs.
            # Sorting the chunk's n-grams also tells where each stands, which spares a search for every place.
            grams, which = numbered(places)
            counts, plain, weight = BackoffAutomaton(grams, times, times, totals).weights(np.split(places, order), np.split(which, order))
            known = np.add.reduceat((counts > 0).astype(np.int64), starts)
            base = np.add.reduceat(plain, starts)
            model = np.add.reduceat(weight, starts) + (lengths - known) * totals.unigram(0)
        table = pa.ipc.open_stream(row["others"]).read_all()
        columns = [*table.columns, lengths, known, np.full(len(lengths), totals.tokens), base, model]
        return pa.table([pa.chunked_array([c]) if isinstance(c, np.ndarray) else c for c in columns], names=schema.names)

    return chunks.groupBy("chunk").cogroup(answers.select("chunk", "part", "times").groupBy("chunk")).applyInArrow(score, schema)


def document_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of nine of ten folds."""
    docs = read_documents(spark, tables_dir).select("doc_id", (fold_of(F.col("doc_id"), 10) == 0).alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))

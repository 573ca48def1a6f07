"""Language identification by prediction by partial matching.

For each language a context tree over lower-cased UTF-8 bytes holds how often each byte followed
each context of up to three bytes. A text's code length under a language is the number of bits an
arithmetic coder would spend on it with that language's frozen counts: the longest known context
codes the byte, or codes an escape and hands over to the next shorter context. The language with
the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import byte_runs, fold_of, read_documents, unused_name

ORDER = 3
UNDETERMINED = "und"
# Characters of training text taken for each language (on average over samples).
TRAINING_CHARS = 600_000
RESULT = "struct<lang:string,score:double,bits_per_byte:double>"
RUN_BYTES = 1_000_000


def letters_only(data: np.ndarray, starts: np.ndarray, symbol_of: np.ndarray):
    """Symbols of ``data`` with runs of non-letters as one 0, and the texts' new starts."""
    symbols = symbol_of[data]
    before = previous(symbols, starts, 1)
    keep = (symbols != 0) | (before != 0)
    kept = np.concatenate(([0], np.cumsum(keep)))
    return symbols[keep], kept[starts]


def previous(symbols: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """The symbol ``back`` places earlier in the same text; 0 before its start."""
    out = np.zeros_like(symbols)
    out[back:] = symbols[:-back]
    lengths = np.diff(starts)
    for i in range(back):
        out[starts[:-1][lengths > i] + i] = 0
    return out


def context_codes(symbols: np.ndarray, starts: np.ndarray, base: int) -> np.ndarray:
    """The last ``ORDER`` symbols as one number, the nearest in the lowest place."""
    code = np.zeros(len(symbols), np.int32)
    for back in range(ORDER, 0, -1):
        code = code * base + previous(symbols, starts, back)
    return code


@dataclass
class ContextTree:
    """Code lengths in bits: ``bits[node_of[context], symbol]``."""

    node_of: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, symbols: np.ndarray, codes: np.ndarray, base: int) -> ContextTree:
        node_of = np.zeros(1, np.int32)
        bits = [np.full((1, base), np.log2(base))]  # equal lengths end the chain of escapes
        rows = 1
        for order in range(ORDER + 1):
            contexts, of_context = np.unique(codes % base**order, return_inverse=True)
            shorter = contexts % base ** max(order - 1, 0)
            seen, times = np.unique(of_context * base + symbols, return_counts=True)
            node, symbol = seen // base, seen % base
            distinct = np.bincount(node, minlength=len(contexts))
            total = np.bincount(node, weights=times, minlength=len(contexts)) + distinct
            level = np.log2(total / distinct)[:, None] + np.concatenate(bits)[node_of[shorter]]
            level[node, symbol] = np.log2(total[node] / times)
            if order:
                node_of = np.tile(node_of, base)
            node_of[contexts] = rows + np.arange(len(contexts))
            bits.append(level)
            rows += len(contexts)
        return cls(node_of, np.concatenate(bits).astype(np.float32))


@dataclass
class LanguageModel:
    """The context trees of all learned languages, over shared symbols.

    A tree takes a few megabytes: its nodes are the contexts met in ``TRAINING_CHARS``."""

    languages: list[str]
    symbol_of: np.ndarray
    base: int
    trees: list[ContextTree]

    @classmethod
    def fit(cls, texts: dict[str, list[str]]) -> LanguageModel:
        languages = sorted(texts)
        joined = {k: pa.array([t.lower() for t in sorted(set(texts[k]))]) for k in languages}
        used = np.zeros(256, bool)
        for array in joined.values():
            for data, _ in byte_runs(array, RUN_BYTES):
                used[np.unique(data)] = True
        letter = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
        known = np.flatnonzero(used & letter)
        symbol_of = np.where(letter, 1, 0).astype(np.int32)  # 0: no letter, 1: never seen
        symbol_of[known] = np.arange(2, len(known) + 2)
        base = len(known) + 2
        trees = []
        for array in joined.values():
            parts = [letters_only(*run, symbol_of) for run in byte_runs(array, RUN_BYTES)]
            codes = [context_codes(*part, base) for part in parts]
            trees.append(ContextTree.fit(np.concatenate([p[0] for p in parts]), np.concatenate(codes), base))
        return cls(languages, symbol_of, base, trees)

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and the number of bytes coded."""
        bits, sizes = [np.zeros((0, len(self.trees)))], [np.zeros(0, np.int64)]
        for data, starts in byte_runs(texts, RUN_BYTES):
            symbols, starts = letters_only(data, starts, self.symbol_of)
            codes = context_codes(symbols, starts, self.base)
            run = np.zeros((len(starts) - 1, len(self.trees)))
            for k, tree in enumerate(self.trees):
                spent = np.cumsum(tree.bits.ravel()[tree.node_of[codes] * self.base + symbols], dtype=np.float64)
                run[:, k] = np.diff(np.concatenate(([0.0], spent))[starts])
            bits.append(run)
            sizes.append(np.diff(starts))
        return np.concatenate(bits), np.concatenate(sizes)

    def predict(self, texts: pa.Array) -> pa.Array:
        bits, sizes = self.code_lengths(texts)
        best = bits.argmin(axis=1) if len(bits) else np.zeros(0, int)
        shortest = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(shortest[:, None] - bits).sum(axis=1)
        names = pa.array(self.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(score), pa.array(shortest / np.maximum(sizes, 1))],
            ["lang", "score", "bits_per_byte"],
        )


def training_texts(
    labelled: DataFrame, text: str, lang: str, key: str, chars: int = TRAINING_CHARS
) -> dict[str, list[str]]:
    """A repeatable random sample of whole texts for each language, about ``chars`` characters
    each and at least one text with a letter. Only this sample reaches Spark's driver."""
    labelled = labelled.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("draw")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    draw = F.pmod("draw", F.lit(1_000_000))
    lettered = F.when(F.col("text").rlike(r"\p{L}"), draw)
    rows = labelled.groupBy("lang").agg(F.sum(F.length("text")), F.min(lettered)).collect()
    sizes, least = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, chars / max(n, 1)))])
    first = F.create_map(*[F.lit(x) for k, n in least.items() for x in (k, -1 if n is None else n)])
    drawn = labelled.where((draw < share[F.col("lang")] * 1_000_000) | (draw == first[F.col("lang")]))
    texts: dict[str, list[str]] = {}
    for row in drawn.select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return {k: v for k, v in texts.items() if any(c.isalpha() for t in v for c in t)}


def fit_language_model(labelled: DataFrame, text: str, lang: str, key: str) -> LanguageModel:
    """Learn every language of ``labelled``; ``key`` decides which rows are drawn."""
    return LanguageModel.fit(training_texts(labelled, text, lang, key))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, bits_per_byte>`` of each whole text.

    ``score`` is the language's probability when all learned languages are equally likely
    beforehand. A text that is null or has no letter, and any text when no language was learned,
    gets ``und`` with score 0. Equal code lengths go to the first language by name."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")
    )
    if not model.trees:
        return undetermined

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(undetermined)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows whose language can be told: not ``und``, and ``score`` at least ``min_score``."""
    found = unused_name(docs, "language")
    return (
        docs.withColumn(found, identify_language(F.col(text), model))
        .where((F.col(found).lang != UNDETERMINED) & (F.col(found).score >= min_score))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")), "text", "lang", "doc_id")
    return docs.select("doc_id", "held_out", identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte"
    )

"""Search for benchmark items in documents.

Windows of an item's size slide over each document. A window's SimHash is looked up in an index of
the items' fingerprints, cut into blocks: fingerprints within the radius differ in few bits in at
least one block, so none is missed. The weighted similarity of the shingles (repeats counted)
decides about each item found. A window can only reach that similarity if enough of its shingles
occur in the benchmark at all; others are not fingerprinted. Items shorter than a shingle are
matched word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import read_documents, unused_name, utf8_values
from taxroll.session import materialize
from taxroll.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts of this similarity differ in some 10 of 64 bits, and in more than 20 about once in 3,000.
RADIUS = 20
BLOCKS = 8
# Benchmark text searched for in one pass over the documents.
CHARS_PER_PASS = 8_000_000
# Pairs of window and item compared at a time.
PAIRS_AT_ONCE = 1 << 22
MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"


def mixed(codes: np.ndarray) -> np.ndarray:
    """Hash of 64-bit codes, every input bit reaching every output bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
    return codes ^ (codes >> np.uint64(31))


def shingles_at(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``SHINGLE_WORDS`` word numbers that begin at ``places``."""
    code = np.zeros(len(places), np.uint64)
    for i in range(SHINGLE_WORDS):
        code = mixed(code + words[places + i].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return code


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start, as eight bytes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    ones = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (ones[starts + size] - ones[starts]) > size, axis=1)


class ItemIndex:
    """Items of one size: shingle counts, fingerprints, and for each block and byte value the items
    whose block differs in few enough bits."""

    def __init__(self, ids: list[int], hashes: list[np.ndarray]):
        self.ids, self.size = ids, len(hashes[0])
        self.shingles = [Counter(h.tolist()) for h in hashes]
        self.prints = np.concatenate([window_fingerprints(h, np.zeros(1, int), self.size) for h in hashes])
        values = np.arange(256, dtype=np.uint8)
        self.near = np.bitwise_count(values[None, :, None] ^ self.prints.T[:, None, :]) <= RADIUS // BLOCKS

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) pairs that differ in at most ``RADIUS`` bits."""
        step = PAIRS_AT_ONCE // len(self.ids) + 1
        for first in range(0, len(prints), step):
            some = prints[first : first + step]
            possible = np.zeros((len(some), len(self.ids)), bool)
            for block in range(BLOCKS):
                possible |= self.near[block][some[:, block]]
            possible &= np.bitwise_count(some.view(np.uint64) ^ self.prints.view(np.uint64).T) <= RADIUS
            window, item = np.nonzero(possible)
            yield from zip((window + first).tolist(), item.tolist(), strict=True)


class Benchmark:
    """The items of one pass."""

    def __init__(self, items: list[tuple[int, str]]):
        self.number: dict[bytes, int] = {}
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        by_size, every = defaultdict(list), [np.zeros(0, np.uint64)]
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number)) for w in text.encode().lower().split()]
            if len(words) >= SHINGLE_WORDS:
                hashes = shingles_at(np.array(words), np.arange(len(words) - SHINGLE_WORDS + 1))
                by_size[len(hashes)].append((item, hashes))
                every.append(hashes)
            elif words:
                self.short[len(words)][b" ".join(text.encode().lower().split())].append(item)
        self.short = {size: dict(found) for size, found in self.short.items()}
        self.known = np.unique(np.concatenate(every))
        self.indexes = [ItemIndex(*map(list, zip(*by_size[size], strict=True))) for size in sorted(by_size)]

    def matches(self, text: bytes) -> list[tuple[int, float, int, int]]:
        """Item, similarity, first word and number of words of the best window for each item found."""
        words = text.lower().split()
        return sorted(self.short_matches(words) + self.long_matches(words))

    def short_matches(self, words: list[bytes]) -> list[tuple[int, float, int, int]]:
        """The first place of each item shorter than a shingle."""
        found = {}
        for size, items in self.short.items():
            for start, run in enumerate(zip(*[words[i:] for i in range(size)], strict=False)):
                for item in items.get(b" ".join(run), ()):
                    found.setdefault(item, (item, 1.0, start, size))
        return list(found.values())

    def long_matches(self, words: list[bytes]) -> list[tuple[int, float, int, int]]:
        count = len(words) - SHINGLE_WORDS + 1
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        inside = numbers[:max(count, 0)] >= 0
        for i in range(1, SHINGLE_WORDS):
            inside &= numbers[i : i + len(inside)] >= 0
        places = np.flatnonzero(inside)
        if not len(places):
            return []
        met = shingles_at(numbers, places)
        at = np.minimum(np.searchsorted(self.known, met), len(self.known) - 1)
        places = places[self.known[at] == met] if len(self.known) else places[:0]
        if not len(places):
            return []
        # Words outside the benchmark need numbers of their own, or their runs would outweigh all others.
        other: dict[bytes, int] = {}
        for i in np.flatnonzero(numbers < 0).tolist():
            numbers[i] = -1 - other.setdefault(words[i], len(other))
        total = np.zeros(count + 1, np.int64)
        total[places + 1] = 1
        total, best, hashes = np.cumsum(total), {}, shingles_at(numbers, np.arange(count))
        own = hashes.tolist()
        for index in self.indexes:
            size = min(index.size, len(hashes))
            starts = np.arange(len(hashes) - size + 1)
            starts = starts[total[starts + size] - total[starts] >= MIN_SIMILARITY * index.size]
            if not len(starts):
                continue
            first, last = starts[0], starts[-1] + size
            prints = window_fingerprints(hashes[first:last], starts - first, size)
            # So many shingles may be missing that one of a few more must be the item's.
            missing = size - MIN_SIMILARITY * (size + index.size) / (1 + MIN_SIMILARITY)
            tried = int(missing + 1e-9) + 1
            for window, item in index.within_radius(prints):
                start = int(starts[window])
                if index.shingles[item].keys().isdisjoint(own[start : start + tried]):
                    continue
                shared = (Counter(own[start : start + size]) & index.shingles[item]).total()
                similarity = shared / (size + index.size - shared)
                found = (similarity, -start, size + SHINGLE_WORDS - 1)
                if similarity >= MIN_SIMILARITY and found > best.get(index.ids[item], (0,)):
                    best[index.ids[item]] = found
        return [(item, similarity, -start, n) for item, (similarity, start, n) in sorted(best.items())]


def benchmark_matches(text: Column, benchmark: Benchmark) -> Column:
    """The items that each whole text holds; empty for null."""

    def search(texts: pa.Array) -> pa.Array:
        names = ("item_id", "similarity", "first_word", "n_words")
        found = [[dict(zip(names, m, strict=True)) for m in benchmark.matches(t or b"")] for t in utf8_values(texts)]
        kinds = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
        return pa.array(found, pa.list_(pa.struct(list(zip(names, kinds, strict=True)))))

    return F.arrow_udf(search, MATCHES)(text)


def benchmark_parts(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[Benchmark]:
    """The benchmark in parts that a task can hold. Items without text are left out."""
    items = items.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS + 1
    for part in range(parts):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()])


def contaminated(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item found in it.

    What one part of the benchmark finds is written before the next part is read, so one part at a
    time is in memory."""
    found = None
    for benchmark in benchmark_parts(items):
        part = docs.select(key, F.inline(benchmark_matches(F.col(text), benchmark)))
        found = part if found is None else materialize(found, "benchmark-matches").union(part)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item; what one part leaves is written before the next is read."""
    columns, matches, left = docs.columns, unused_name(docs, "matches"), None
    for benchmark in benchmark_parts(items):
        left = docs if left is None else materialize(left, "benchmark-free")
        left = left.withColumn(matches, benchmark_matches(F.col(text), benchmark)).where(F.size(matches) == 0).drop(matches)
    return left.select(*[F.col(f"`{c}`") for c in columns])


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the place and similarity of the best window."""
    return contaminated(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))

"""Packing documents into training sequences of a fixed length with bounded memory.

Every task keeps a fixed number of open windows. What is left of a document after its full
sequences goes into the window that it fills best. Where none has room for it, the fullest
window is filled up with the document's first ids and leaves the task. The few ids that a task still holds at
its end are merged with those of other tasks, group by group, until one short remainder of the whole
table is left. It is cut into sequences whose lengths are powers of two, as these need no padding.
"""

from __future__ import annotations

import itertools
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import read_documents
from taxroll.session import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_LENGTH = 4096
OPEN_WINDOWS = 64
END_ID = 2
ID_BYTES = 4
VOCABULARY = "word_bpe_49k.json"

ENCODED_TOGETHER = 1_000
JOINED_TOGETHER = 100_000
MARKS = ".,;:!?"
MERGED_TASKS = 1_000
BATCH_BYTES = 8 << 20
# A sequence id is the number of the task that made it, followed by this many bits for its place there.
PLACE_BITS = 28
ROUND_TASKS = 1 << 30


class WordEncoder:
    """Encodes texts word by word, each distinct word of a batch once.

    For vocabularies that drop white space, ignore case and cut words between a letter and a mark after it, so
    words that differ only in these share one encoding."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary))
        whole, a, b, mark = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("A\nb.", "a", "b", "."))
        if whole != a + b + mark:
            raise ValueError(f"{vocabulary} does not encode words one by one and regardless of case")
        # Words of lower-case ASCII letters need no normalising and no cutting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()

    def encode_words(self, words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has. Words are encoded
        together and their ids told apart by where they begin."""
        ids, lengths = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for i in range(0, len(words), ENCODED_TOGETHER):
            part = words[i : i + ENCODED_TOGETHER]
            found = tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.searchsorted([begin for begin, _ in found.offsets], np.cumsum([len(w) + 1 for w in part]))
            ids.append(np.array(found.ids, "<u4"))
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def encode_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as little-endian bytes; a null is an empty text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        # A word is a stem, in lower case if all ASCII letters, and the marks after it.
        stems = pc.replace_substring_regex(words.dictionary, pattern=rf"([A-Za-z])[{MARKS}]+$", replacement=r"\1")
        marks = pc.replace_substring_regex(words.dictionary, pattern=rf"(?s)^.*[^{MARKS}]", replacement="")
        marks = pc.if_else(pc.equal(stems, words.dictionary), "", marks).dictionary_encode()
        stems = pc.if_else(pc.match_substring_regex(stems, "^[A-Za-z]+$"), pc.ascii_lower(stems), stems).dictionary_encode()
        plain = pc.match_substring_regex(stems.dictionary, "^[a-z]+$")
        ids, lengths = self.encode_words(stems.dictionary.filter(plain).to_pylist(), self.plain)
        other = [*stems.dictionary.filter(pc.invert(plain)).to_pylist(), *marks.dictionary.to_pylist()]
        more_ids, more_lengths = self.encode_words(other, self.tokenizer)
        ids, lengths = np.concatenate([ids, more_ids]), np.concatenate([lengths, more_lengths])
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        parts = np.stack([place[stems.indices.to_numpy()], marks.indices.to_numpy() + len(stems.dictionary)], axis=1)
        starts = np.cumsum(lengths) - lengths
        indices = words.indices.to_numpy()
        for first, last in itertools.pairwise(ends.tolist()):
            text = []
            for i in range(first, last, JOINED_TOGETHER):
                part = parts[indices[i : min(i + JOINED_TOGETHER, last)]].ravel()
                n = lengths[part]
                after = np.cumsum(n)
                text.append(ids[np.repeat(starts[part] - after + n, n) + np.arange(after[-1])].tobytes())
            yield b"".join(text)


class Windows:
    """Open windows of one task. A piece is (document, start, document's ids, ids as bytes).

    ``emit`` takes the pieces of each full window."""

    def __init__(self, emit: Callable[[list[tuple]], None], length: int = SEQUENCE_LENGTH, most: int = OPEN_WINDOWS):
        self.emit, self.size, self.most = emit, length * ID_BYTES, most
        self.open: list[tuple[int, int]] = []  # room in bytes and number of each window, least room first
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def put(self, at: int, piece: tuple) -> None:
        """Put a piece into the window at a place of the order, if there is one, else into a new window."""
        if at < len(self.open):
            room, window = self.open.pop(at)
        else:
            room, window = self.size, self.opened
            self.pieces[window], self.opened = [], self.opened + 1
        self.pieces[window].append(piece)
        room -= len(piece[3])
        if room:
            insort(self.open, (room, window))
        else:
            self.emit(self.pieces.pop(window))

    def add(self, document: object, ids: bytes, start: int = 0, total: int | None = None) -> None:
        """Place the ids of a document, or of its piece from ``start`` on."""
        total = len(ids) // ID_BYTES if total is None else total
        at = 0
        while len(ids) - at >= self.size:
            self.emit([(document, start + at // ID_BYTES, total, ids[at : at + self.size])])
            at += self.size
        while at < len(ids):
            fits = bisect_left(self.open, (len(ids) - at, -1))
            if fits == len(self.open) >= self.most:
                fits, end = 0, at + self.open[0][0]
            else:
                end = len(ids)
            self.put(fits, (document, start + at // ID_BYTES, total, ids[at:end]))
            at = end

    def close(self) -> list[tuple]:
        """Merge the windows still open; return the pieces of the one that stays short."""
        rest = Windows(self.emit, self.size // ID_BYTES, 1)
        for _, window in self.open:
            for document, start, total, ids in self.pieces[window]:
                rest.add(document, ids, start, total)
        return [piece for pieces in rest.pieces.values() for piece in pieces]


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut a short window into windows whose lengths are powers of two, longest first."""
    left = sum(len(p[3]) for p in pieces) // ID_BYTES
    pieces = pieces[::-1]
    while left:
        length = room = 1 << (left.bit_length() - 1)
        window = []
        while room:
            document, start, total, ids = pieces.pop()
            window.append((document, start, total, ids[: room * ID_BYTES]))
            if len(ids) > room * ID_BYTES:
                pieces.append((document, start + room, total, ids[room * ID_BYTES :]))
            room -= len(window[-1][3]) // ID_BYTES
        yield window
        left -= length


class Output:
    """Rows of packed pieces in batches of bounded size."""

    def __init__(self, key: pa.DataType, task: int):
        self.schema = pa.schema([
            ("document", key), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
            ("sequence_id", pa.int64()), ("offset", pa.int64()), ("short", pa.int64()),
        ])
        self.task, self.sequence, self.rows, self.bytes = task, task << PLACE_BITS, [], 0

    def add(self, pieces: list[tuple], short: int | None = None) -> None:
        """Add one sequence; ``short`` is the number of the task that could not fill it."""
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.sequence, offset, short))
            offset += len(piece[3]) // ID_BYTES
        self.bytes += offset * ID_BYTES
        self.sequence += 1

    def flush(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        if self.rows and self.bytes >= least:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows, strict=True), self.schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.bytes = [], 0


def pack_documents(
    docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str = VOCABULARY, end_id: int = END_ID, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack all documents into sequences of ``length`` token ids, each document followed by ``end_id``.

    Returns the pieces: the document's ``key``, ``start`` (its ids before the piece), ``doc_tokens`` (all of its ids), ``ids``
    (little-endian, 4 bytes each), ``sequence_id`` and ``offset`` in the sequence. Every id lies in one piece,
    and sequences have no gaps. A null or empty text gives the end id alone; rows with equal or null keys are packed like any
    other. ``vocabulary`` is a file for the tokenizers library, looked for in ``TOKENIZER_DIR``
    unless its path is absolute."""
    rows = docs.select(F.col(key).alias("document"), F.col(text).alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    schema = f"document {rows.schema['document'].dataType.simpleString()}, start long, doc_tokens long, ids binary, sequence_id long, offset long, short long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, out = TaskContext.get().partitionId(), WordEncoder(vocabulary), None
        for batch in batches:
            if out is None:
                out = Output(batch.schema.field("document").type, task)
                windows = Windows(out.add, length)
            for document, ids in zip(batch.column("document").to_pylist(), encoder.encode_texts(batch.column("text")), strict=True):
                windows.add(document, ids + end)
                yield from out.flush(BATCH_BYTES)
        if out is not None:
            out.add(windows.close(), task)
            yield from out.flush()

    def merge(first_task: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
        def merge_group(group: tuple, short: pa.Table) -> pa.Table:
            number = group[0].as_py()
            out = Output(short.schema.field("document").type, first_task + number)
            windows = Windows(out.add, length, 1)
            for r in short.sort_by([("short", "ascending"), ("offset", "ascending")]).to_pylist():
                windows.add(r["document"], r["ids"], r["start"], r["doc_tokens"])
            rest = windows.close()
            for pieces in powers_of_two(rest) if last else [rest]:
                out.add(pieces, None if last else number)
            return pa.Table.from_batches(list(out.flush()), out.schema)

        return merge_group

    packed = materialize(rows.mapInArrow(pack, schema), "packed-documents")
    short = packed.where("short IS NOT NULL")
    packed, tasks = packed.where("short IS NULL"), short.agg(F.max("short")).first()[0]
    done = tasks is None
    merges = 0
    while not done:
        tasks, merges = tasks // MERGED_TASKS, merges + 1
        done = tasks == 0
        merged = short.groupBy((F.col("short") / MERGED_TASKS).cast("long").alias("group")).applyInArrow(merge(merges * ROUND_TASKS, done), schema)
        merged = materialize(merged, "packed-remainders")
        packed, short = packed.unionByName(merged.where("short IS NULL")), merged.where("short IS NOT NULL")
    return packed.drop("short").withColumnRenamed("document", key)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the token ids of every document lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_documents(spark, tables_dir))
    length = (F.octet_length("ids") / ID_BYTES).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

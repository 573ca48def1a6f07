"""What the corpus operators share: table reads, word counts and access to text as bytes.

A word is a maximal run of characters other than the six ASCII white-space characters (space and
U+0009 to U+000D). ``bytes.split()`` without an argument cuts UTF-8 text in exactly this way, and
``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.session import materialize
from taxroll.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
ASCII_SPACE = re.compile(rb"[\x20\x09-\x0D]")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, LOWER)


def fold_of(key: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of ``key`` as text; -1 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))


def row_identity(key: Column, *values: Column) -> Column:
    """What tells a row from those with another key or other values, the same in every read; never null."""
    return F.concat_ws(":", key.cast("string"), *[F.xxhash64(v).cast("string") for v in values])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8_values(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_pylist()


def byte_runs(texts: pa.Array, max_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes in runs of whole texts, as (bytes, start of each text and end of the last).

    A run exceeds ``max_bytes`` only where a single text does. A null is an empty text."""
    if not len(texts):
        return
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_slices(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in slices of about ``size`` bytes that end at white space, so no word is cut."""
    start = 0
    while start < len(text):
        space = ASCII_SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def number_rows(df: DataFrame, group: str, order: Sequence[Column], position: str, rows: str) -> DataFrame:
    """Add each row's ``position`` in its group, from 0 in the given order, and the group's number of ``rows``.

    ``group`` is never null, and the order decides between all rows that differ. Rows are sorted over all
    tasks and written; the counts of a group in each task tell where its next task goes on. So a
    group of any size never meets in one task."""
    task, row, first, before = (unused_name(df, n) for n in ("task", "row", "first", "before"))
    numbered = df.orderBy(group, *order).select("*", F.spark_partition_id().alias(task), F.monotonically_increasing_id().alias(row))
    numbered = materialize(numbered, "numbered-rows")
    earlier = Window.partitionBy(group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        numbered.groupBy(group, task).agg(F.min(row).alias(first), F.count("*").alias(rows))
        .withColumn(before, F.coalesce(F.sum(rows).over(earlier), F.lit(0)))
        .withColumn(rows, F.sum(rows).over(Window.partitionBy(group)))
    )
    return numbered.join(runs, [group, task]).withColumn(position, F.col(row) - F.col(first) + F.col(before)).select(*df.columns, position, rows)

"""From a raw table of documents to a training mix, stage by stage.

Each stage takes what the one before kept, is written as Parquet and read again:

1. drop documents whose language cannot be told,
2. drop lines that many documents share,
3. keep one document of each group of near-duplicates,
4. drop documents that hold benchmark items,
5. repeat or leave out documents so that sources reach their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.decontamination import without_benchmark
from taxroll.llm.language import fit_language_model, keep_identified
from taxroll.llm.line_dedup import remove_shared_lines
from taxroll.llm.mixing import mixed_rows
from taxroll.llm.simhash import keep_one_of_each_group
from taxroll.llm.text import read_documents, word_count
from taxroll.session import materialize
from taxroll.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language learned from the labelled ones; null and wordless texts go."""
    return keep_identified(docs, fit_language_model(docs, "text", "lang", "doc_id"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that the index holds for three or more."""
    return remove_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixed_rows(docs, word_count(F.col("text")))


STAGES = [
    ("language", identify_language),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. It is written as Parquet and read back
as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchfold.llm import decontamination, exact_dedup, language, near_duplicates, packing
from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told; others go."""
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, compared without white space."""
    return exact_dedup.registry_of(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each remaining document goes in the training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``; returns the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

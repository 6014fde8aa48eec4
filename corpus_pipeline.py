"""Prepare a table of documents for training: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, line_dedup, near_dedup, packing
from tessera.sinks.tables import stored
from tessera.sources.tables import read_table


def identify_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language: null, or without a letter. The rest keep their rows as they are."""
    pieces = language.vocabulary()
    judged = language.identify(documents, pieces, language.train(documents, pieces))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*documents.columns)


def remove_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without any text go."""
    cut = line_dedup.remove_repeated_passages(documents)
    return cut.where((F.col("removed_lines") == 0) | (F.trim("text") != "")) \
        .withColumn("n_chars", F.length("text").cast("bigint")).select(*documents.columns)


def remove_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(documents)


def remove_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontaminate.remove_leaks(documents, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return packing.pack_documents(documents, packing.tokenizer_definition())


STAGES = [
    ("identify languages", identify_languages),
    ("remove repeated passages", remove_passages),
    ("remove near copies", remove_near_copies),
    ("remove benchmark leaks", remove_benchmarks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed pieces."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents

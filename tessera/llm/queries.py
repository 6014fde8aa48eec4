"""Corpus jobs ``job(spark, folder)`` over the named tables in a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, decontaminate, language, licenses, line_dedup, near_dedup, packing, pii, quality,
                         url_filter, whitening)
from tessera.sinks.tables import stored
from tessera.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, so that they can be kept out of training."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages cut out that an earlier document already has."""
    return line_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by rules and where none fits by a model trained on what they decide."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rule = url_filter.matching_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), URL_RULES)
    labelled = pages.select("url", (rule["verdict"] == "block").cast("int").alias("blocked"))
    return url_filter.judge(pages, URL_RULES, url_filter.train(labelled)) \
        .select("page_id", "host", "path", "rule", "verdict", "block_score")


def private_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by linked pseudonyms.

    The key is the secret in PSEUDONYM_KEY, or else a new one, whose pseudonyms are linked within this run only.
    """
    return pii.pseudonymise(read_table(spark, folder, "documents"), key=os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 4096 tokens."""
    documents = read_table(spark, folder, "documents")
    return packing.pack_documents(documents, packing.tokenizer_definition())


def _remainder(by: int) -> Column:
    """Documents are split into folds by the checksum of their id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % by, F.lit(0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(quality.with_statistics(documents), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").distinct()
    model = quality.train(measured.where(_remainder(5) != 0).join(labels, "doc_id"))
    return quality.score(measured, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    pieces = language.vocabulary()
    model = language.train(documents.where(_remainder(3) != 1), pieces)
    return language.identify(documents.drop("lang"), pieces, model) \
        .select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_dedup.classes(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs of tokens are."""
    definition, model = alignment.tokenizer_files()
    aligned = alignment.align(read_table(spark, folder, "documents"), definition, model)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    pieces = alignment.piece_count(model)
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, so that texts can be kept or left out by their terms."""
    found = licenses.scan(read_table(spark, folder, "documents"))
    places, everything = F.col("phrases.first_word"), F.concat("phrases", "notices")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), _listed(F.col("phrases")).alias("base_labels"), _listed(everything).alias("labels"),
        F.coalesce(F.array_max(everything["containment"]), F.lit(0.0)).alias("score"))


def _listed(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components, one row each."""
    vectors = whitening.on_grid(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", 1024, 100_000)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return whitening.whiten(vectors, "embedding").select("vec_id", "n", "deviation", "identity_error", each) \
        .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")

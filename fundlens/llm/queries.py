"""The operators applied to the tables of a folder, one report each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.llm import (decontamination, fingerprints, html_text, line_dedup, mixing, near_duplicates,
                          personal_data, quality, sharding, source_divergence, substring_dedup, toxicity,
                          whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_pages(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What removing lines known from smaller documents leaves of every document."""
    return line_dedup.line_table(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Updatable fingerprints of all documents, compared with edited and other texts."""
    return fingerprints.fingerprint_table(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_data_table(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing long passages known from smaller documents leaves of every document."""
    return substring_dedup.passage_table(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_table(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the evaluation benchmark."""
    return decontamination.contamination_table(table(spark, folder, "documents"),
                                               table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_table(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixing.mixing_table(table(spark, folder, "documents"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the others of its language."""
    return source_divergence.divergence_table(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of all embeddings, uncorrelated and of equal variance."""
    return whitening.whitening_table(table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_table(table(spark, folder, "documents"), table(spark, folder, "labels"))

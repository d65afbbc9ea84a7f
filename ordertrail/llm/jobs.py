"""Named jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordertrail.llm import filter_audit, language_id, language_model, line_templates, mixing, packing, privacy, quality, simhash, toxicity, vector_search


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def word_tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.document_languages(documents(spark, folder))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines whose template recurs in others."""
    return line_templates.drop_recurring_lines(documents(spark, folder).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mixed_documents(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in packed training sequences."""
    return packing.packed_documents(documents(spark, folder), word_tokenizer_file())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    return quality.judge_quality(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a backoff trigram model."""
    return language_model.scored_documents(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that reveal it, in every document."""
    return privacy.personal_data_report(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact best matches of every 50th embedding."""
    return vector_search.nearest_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a lexicon learned from labels."""
    return toxicity.toxic_documents(documents(spark, folder), labels(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes per source, in every order of all."""
    return filter_audit.document_filter_audit(documents(spark, folder), labels(spark, folder))

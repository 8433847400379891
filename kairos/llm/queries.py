"""The corpus operators with production parameters, each over the whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.llm import (
    bpe,
    exact_dedup,
    host_rules,
    language,
    mixture,
    near_dedup,
    personal_data,
    quality,
    sharding,
    shingle_join,
    substring_dedup,
    whitening,
)
from kairos.llm.tables import read

#: Names of the output shards that documents are placed on.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, read(spark, data_dir, "labels")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of the corpus to their target weights and tell what each document gives."""
    return mixture.mix_sources(read(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 64 output shards."""
    return sharding.place(read(spark, data_dir, "documents"), SHARDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learned from the documents that name theirs."""
    docs = read(spark, data_dir, "documents")
    return language.identify_language(docs, language.train_languages(docs, language.vocabulary_path()))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the public word vocabulary and decode it again."""
    return bpe.encode_documents(read(spark, data_dir, "documents"), bpe.vocabulary_path())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are the same but for white space."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document and its host by quality rules."""
    return host_rules.judge_documents(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), words_per_shingle=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document already has."""
    return substring_dedup.remove_repeats(read(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.find_personal_data(read(spark, data_dir, "documents"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles."""
    return shingle_join.similar_documents(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings to their eight main components.  An offset keeps their fixed-point entries positive."""
    vectors = read(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, form=whitening.FixedPoint(1024, 100_000)))

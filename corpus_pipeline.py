"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

``STAGES`` names the steps in order.  Each takes the session, the documents that the step before
kept and the data folder, and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.llm.bpe import encode_documents, vocabulary_path
from kairos.llm.exact_dedup import exact_duplicates
from kairos.llm.mixture import mixed_documents
from kairos.llm.near_dedup import near_duplicates
from kairos.llm.quality import good_documents, train_quality
from kairos.llm.tables import read, stored


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that a deduplication keeps."""
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, train_quality(docs, read(spark, data_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _kept(docs, exact_duplicates(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80 % in common."""
    return _kept(docs, near_duplicates(docs))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words of every source up to its target weight."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix as token ids of the public word vocabulary."""
    return encode_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder, each from the written result of the one before."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

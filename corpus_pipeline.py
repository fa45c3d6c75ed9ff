"""Prepares a document corpus for training: from raw documents to packed token sequences.

``run(spark, base_dir)`` applies the stages in order to ``<base_dir>/documents.parquet``.  Each
stage is written under the session's shared folder before the next one reads it, so a lost
executor or a restarted job never repeats more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyforge.llm import contamination, packing, pii, quality, simhash
from skyforge.llm.staging import staged, table
from skyforge.llm.tokens import tokenizer_file


def drop_poor_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules for their language and source."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not give benchmark items away."""
    return contamination.decontaminate(docs, table(spark, base_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return pii.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs

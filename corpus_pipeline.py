"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes the result of each stage as Parquet to the shared checkpoint folder and
gives it to the next one, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelwise.llm import mixing, near_duplicates, packing, quality, secrets
from panelwise.llm.tables import written
from panelwise.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with keys, tokens and passwords taken out of their texts."""
    return secrets.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of the mix."""
    return mixing.mixed(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("secret scan", secret_removal),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""The operators applied to the tables of a corpus folder, one function per result.

Every function takes ``(spark, data_dir)``, reads Parquet tables of that folder
whole and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import html_text, jaccard_join, mixing, packing, quality, repeats, secrets, tokens, top_k, warc
from panelwise.llm import near_duplicates as near_duplicates_of
from panelwise.session import read_table


def _vocabulary(name: str, folder: str | None) -> str:
    """A vocabulary file in a folder that all executors can read, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return quality.judge(documents).select("doc_id", *(f"quality.{f}" for f in fields))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and which exceed 1024."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its class of near duplicates."""
    return near_duplicates_of.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id that it reaches over documents with four fifths of their word runs in common."""
    return jaccard_join.link_components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one, and what is left."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), keep_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector among all others."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives with a record index, and read back from them."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract(read_table(spark, data_dir, "pages"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds keys, tokens or passwords."""
    return secrets.scan(read_table(spark, data_dir, "documents"))

"""Corpus jobs over a folder of Parquet tables (``documents``, ``benchmark``, ``pages``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import (
    alignment,
    bpe,
    decontaminate,
    language,
    lines,
    pages,
    quality,
    sentencepieces,
    simhash,
    substrings,
    tokencount,
)
from fleetlake.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark texts."""
    return decontaminate.contaminated_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that every document belongs to."""
    return simhash.near_duplicate_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.predicted_languages(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encoded_documents(_table(spark, folder, "documents"), path)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and decoded text.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encoded_documents(_table(spark, folder, "documents"), path)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.aligned_documents(_table(spark, folder, "documents"), *paths)


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokencount.document_sizes(_table(spark, folder, "documents"), path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like a language, and the measures behind the verdict."""
    return quality.document_quality(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and what is left without it."""
    return substrings.deduplicated_documents(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat others."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.deduplicate_lines(documents)

"""Prepare a corpus for training: each stage takes the documents that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, decontaminate, language, lines, simhash
from fleetlake.session import checkpoint_root, fresh_workspace

#: A text must be in one language for this share of its letters.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language or in a mix of many; ``lang`` becomes the one found."""
    model = language.learn_languages(docs)
    found = language.identify_languages(docs, model)
    found = found.where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE)
    )
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all equal or nearly equal lines; documents that lose every line go."""
    left = lines.deduplicate_lines(docs)
    left = left.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-equal documents."""
    groups = simhash.near_duplicate_documents(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_passages(docs, benchmark)
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.decode_documents(bpe.encode_documents(docs, path).drop("text"), path)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_texts),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``.

    Each stage is written as Parquet below the folder that ``spark.checkpoint.dir`` names, so a
    lost executor costs the work of one stage at most.
    """
    checkpoint_root(spark)
    workspace = fresh_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepares a document table for training: each stage reads what the one
before it kept, and its result is stored as Parquet in the shared work folder.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``
and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontamination, jobs, near_duplicates, personal_data, pieces, quality
from wordloom.session import fresh_path
from wordloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that break no quality rule."""
    return quality.judge_quality(docs, output="_quality").where("_quality.kept").select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id."""
    return near_duplicates.one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which benchmark text is no notable part."""
    found = decontamination.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), output="_found")
    return found.where(~jobs.contaminated("_found")).select(*docs.columns)


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = docs.withColumn("text", personal_data.mask_personal_data())
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode_texts(docs).select("doc_id", "pieces")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("SentencePiece encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

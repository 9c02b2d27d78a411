"""Prepare the table ``documents`` for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``documents``. ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and gives what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrollup.llm import decontamination, language, line_dedup, mixing, simhash
from tagrollup.session import scratch_path


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as texts without a letter."""
    return language.drop_unidentified(docs, language.fit(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and documents of which nothing else is left."""
    kept = line_dedup.drop_frequent_lines(docs, min_docs=10, min_chars=1)
    left = F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0
    return kept.where((F.col("n_dropped") == 0) | left).select(
        *(F.length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language ID", identified_language),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from ``documents``."""
    docs, path = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

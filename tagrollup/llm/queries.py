"""The text operators applied to the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each query is a function ``(spark, tables_dir)`` over whole tables with fixed parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrollup.llm import (decontamination, embedding, language, language_model, line_dedup, mixing, quality,
                           resampling, search, secret_scan, simhash, toxicity, warc)
from tagrollup.llm.texts import in_sample
from tagrollup.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after lines found in ten or more documents go."""
    kept = line_dedup.drop_frequent_lines(_table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by three-word SimHash within two bits."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(in_sample(F.col("doc_id"), 3, 1)))
    return language.predict(docs, model).select(
        "doc_id", (~in_sample(F.col("doc_id"), 3, 1)).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, in plain sight and under layers of encoding."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    learned = docs.where(in_sample(F.col("doc_id"), 3, 1))
    model = toxicity.fit(learned, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, threshold=0.7).select(
        "doc_id", (~in_sample(F.col("doc_id"), 3, 1)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst_start", "worst_end")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics without any label."""
    docs = _table(spark, tables_dir, "documents")
    return quality.score(docs, quality.fit(docs)).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-distance fingerprint of every document, how it takes a splice, and its near-duplicate group."""
    found = embedding.splice_fingerprints(_table(spark, tables_dir, "documents"))
    groups = embedding.near_duplicates(found.select("doc_id", "fingerprint"))
    return found.join(groups, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
        F.coalesce("group_id", "doc_id").alias("group_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or reworded."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model; a tenth of them is held out."""
    docs = _table(spark, tables_dir, "documents")
    learned = docs.where(in_sample(F.col("doc_id"), 10, 0))
    counts = language_model.word_counts_of(learned)
    model = language_model.fit(learned, counts)
    return language_model.score(docs, model, counts).select(
        "doc_id", (~in_sample(F.col("doc_id"), 10, 0)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=50)


def benchmark_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are distributed like the benchmark's."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=25, min_words=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from the files."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path)

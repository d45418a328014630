"""The corpus operators over the tables of a folder, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.llm import (bpe, decontamination, infilling, language, language_model, nearest, passages, quality, sharding, simhash,
                           urls, vector_codes)

SHARDS = 40


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that several documents share, with the document that keeps each."""
    return passages.repeated_passages(_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, decided by its id alone."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and digests of its tokens and of what they decode to."""
    return bpe.digests(bpe.with_tokens(_table(spark, source_dir, "documents")))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    hits = decontamination.benchmark_hits(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document and the shares of all its languages."""
    return language.detect_languages(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return nearest.top_matches(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: path and domain rules, then the list of unwanted hosts."""
    pages = _table(spark, source_dir, "pages")
    return urls.judge_urls(pages, urls.unwanted_hosts(pages))


def vector_code_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short code of every vector, its error and that of all vectors with its label."""
    codes, books = vector_codes.compress(_table(spark, source_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle example, and of the text restored from it."""
    examples = infilling.fill_in_middle(_table(spark, source_dir, "documents"))
    text = infilling.restored(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(text, 256).alias("restored_sha256"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from six of seven folds."""
    documents = _table(spark, source_dir, "documents")
    held_out = language_model.in_fold(F.col("doc_id"), 2, 7)
    scores = language_model.score_texts(documents, language_model.learn(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Corpus jobs over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm import (byte_bpe, decontaminate, filter_audit, hamming_search, quality_classifier,
                            repeated_passages, token_counts, toxicity, url_rules, warc, weighted_minhash)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.round_trip_digests(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    return token_counts.document_lengths(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.held_out_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by Hamming distance of their sign codes."""
    return hamming_search.similar_vectors(table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return weighted_minhash.near_duplicates(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page is stored in, and read back from, web archives."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with where they stand."""
    return decontaminate.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality_classifier.held_out_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.page_verdicts(table(spark, tables_dir, "pages"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at every place of every order, by language."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as digests."""
    return repeated_passages.kept_text_digests(table(spark, tables_dir, "documents"))

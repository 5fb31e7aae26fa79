"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the documents that the one before it kept, and the folder with the
other tables.  ``run`` writes every stage to the shared folder before the next one
reads it, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import byte_bpe, decontaminate, quality_classifier, toxicity, weighted_minhash
from shelfspark.llm.queries import table
from shelfspark.llm.scratch import written
from shelfspark.llm.training_sample import labelled_texts

QUALITY_FROM = 0.3
TOXIC_FROM = 0.3


def kept(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows whose text ``choose`` keeps, with all their own columns, whatever they are called."""
    others = [c for c in docs.columns if c != "text"]
    # The text stays outside of the struct, so that it is sent to Python once.
    rows = docs.select("text", F.struct(F.lit(0).alias("__"), *[F.col(f"`{c}`") for c in others]).alias("__row"))
    return choose(rows).select(*["text" if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is scored as an empty one, and repeated rows alike.  Without labels all stay.
    """
    model = quality_classifier.train(labelled_texts(docs, table(spark, tables_dir, "labels"), "quality",
                                                    most_rows=quality_classifier.TRAINING_ROWS))
    return kept(docs, lambda texts: quality_classifier.score_texts(texts, model).where(F.col("score") >= QUALITY_FROM))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    A null text is scored as an empty one, and repeated rows alike.  Without labels all stay.
    """
    model = toxicity.train(labelled_texts(docs, table(spark, tables_dir, "labels"), "toxic"))
    return kept(docs, lambda texts: toxicity.score_texts(texts, model).where(F.col("score") < TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id.

    Documents without an id stay; null and empty texts are one group.
    """
    return weighted_minhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item.  Null and empty texts hold none; documents without an id stay."""
    return decontaminate.without_items(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids (little-endian unsigned 32-bit) and their number; a null text has none."""
    return byte_bpe.encode_texts(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""Labelled texts for training a classifier on the driver."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column | bool = True,
                   most_rows: int = 8_000, longest: int = 10_000) -> list[tuple[str, int]]:
    """Up to ``most_rows`` labelled texts of at most ``longest`` characters, in a fixed random order.

    ``usable`` is a condition on ``labels``.  Only the sample that a model is fitted
    on is bounded in this way; scoring takes every row and every whole text.  Labels of
    documents that ``docs`` lacks, or whose text is longer, take no place in the sample.
    """
    docs = docs.where(F.length("text") <= longest)
    chosen = (labels.where(F.lit(usable) if isinstance(usable, bool) else usable)
              .where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.col(label).cast("int").alias("__label"), F.xxhash64("doc_id").alias("__order"))
              .orderBy("__order", "doc_id").limit(most_rows))
    # The sample has at most ``most_rows`` ids, so it is small enough for every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("__order", "doc_id", "text", "__label").collect())
    return [(r["text"], r["__label"]) for r in sorted(rows)]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` equal parts by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x >= 0 else math.exp(x) / (1 + math.exp(x))

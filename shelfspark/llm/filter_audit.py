"""How text filters overlap, and what each costs in every order of application.

Every text is measured once, in a finite-state pass over its bytes.  From then on a
document is a set of failed filters, and the report only needs the number of documents
for each such set: 32 per part of the corpus with five filters, however many documents
there are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.byte_scan import (CAPITAL, CONTINUATION, SYMBOL, Words, count_between, first_in_text, kind_table,
                                      slices, text_bytes, word_spans)
from shelfspark.llm.scratch import written

# Characters of code and markup that prose does without.
SYMBOLS = "#$%&*|"
# Texts are measured together up to this many bytes; a longer one is measured alone.
BYTES_AT_A_TIME = 1 << 20
MEASURES = ("n_words", "n_distinct_words", "n_capitals", "n_chars", "n_symbols")


def measure_column(column: pa.Array, kinds_of: np.ndarray) -> list[np.ndarray]:
    """The ``MEASURES`` of every text of a column."""
    data, borders = text_bytes(column)
    kinds = kinds_of[data]
    starts, ends = word_spans(kinds, borders)
    texts = np.searchsorted(borders, starts, "right") - 1
    first = first_in_text(Words(data, starts, ends), texts)
    return [np.bincount(texts, minlength=len(column)), np.bincount(texts[first], minlength=len(column)),
            count_between(kinds == CAPITAL, borders), np.diff(borders) - count_between(kinds == CONTINUATION, borders),
            count_between(kinds == SYMBOL, borders)]


def measure_texts(docs: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """doc_id, lang, the measures of each whole text, and its SHA-256 as ``text_digest``.

    Words are runs of characters other than white space, told apart by case.  A null text
    counts as an empty one.
    """
    sent = docs.select("doc_id", "lang", "text")
    ids, langs = (sent.schema[c].dataType.simpleString() for c in ("doc_id", "lang"))
    names = ["doc_id", "lang", *MEASURES, "text_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds_of = kind_table(symbols)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2), BYTES_AT_A_TIME):
                digests = [hashlib.sha256((t or "").encode()).digest() for t in texts.to_pylist()]
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], *(pa.array(m, pa.int64()) for m in measure_column(texts, kinds_of)),
                     pa.array(digests, pa.binary())], names)

    return sent.mapInArrow(run, f"doc_id {ids}, lang {langs}, " + ", ".join(f"{m} long" for m in MEASURES)
                           + ", text_digest binary")


def text_filters() -> dict[str, Column]:
    """The filters by letter, each true for a text that fails it.  E, repeats, needs the whole corpus."""
    return {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
    }


def mark_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` with ``is_repeat``: whether a row of smaller doc_id has the same text digest.

    The smallest id of each text is found with sums per task first, and then joined by text
    and id together, so that thousands of copies of one text are spread over all tasks.  A
    row without an id counts as later than any with one.
    """
    firsts = texts.groupBy(F.col("text_digest").alias("__text")).agg(F.min("doc_id").alias("__first"))
    is_first = (texts["text_digest"] == firsts["__text"]) & texts["doc_id"].eqNullSafe(firsts["__first"])
    return (texts.join(firsts, is_first, "left").withColumn("is_repeat", F.col("__text").isNull())
            .drop("__text", "__first"))


def interaction_report(failures: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every place of every order.

    ``failures`` has part, n, n_good, n_toxic and ``failed``, a number with bit i set for
    documents that fail filter i of ``filters``; rows may repeat a set.  Returns a row per
    part, order and step with kept, removed, redundant, unique_fails, good_lost, toxic_lost
    and shapley: what the filter removes, summed over all orders.
    """
    places = [{"filter_order": "".join(order), "step": at + 1, "own": 1 << filters.index(name),
               "earlier": sum(1 << filters.index(f) for f in order[:at])}
              for order in permutations(filters) for at, name in enumerate(order)]
    sets = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")])
    placed = sets.select("*", F.inline(F.from_json(
        F.lit(json.dumps(places)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")))
    failed, own, earlier = F.col("failed"), F.col("own"), F.col("earlier")
    fails = failed.bitwiseAND(own) != 0
    reached = failed.bitwiseAND(earlier) == 0
    # Of the orders, a document is removed by each of its k failed filters in one of k.
    share = F.lit(factorial(len(filters))) / F.bit_count(failed)

    def total(condition: Column, amount: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(amount) if isinstance(amount, str) else amount).otherwise(0)).cast("long")

    return placed.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"), total(failed == own).alias("unique_fails"),
        total(reached & fails, "n_good").alias("good_lost"), total(reached & fails, "n_toxic").alias("toxic_lost"),
        total(fails, F.col("n") * share).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report for the five filters of this module, by language.

    A null language is the empty one.  A document with several labels counts as good, or
    toxic, if one of them says so; null labels say nothing.  An empty table gives no rows.
    """
    filters = text_filters()
    texts = measure_texts(docs).select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text_digest",
                                       sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values()))
                                       .alias("failed"))
    # Read twice, and small next to the texts.
    marked = mark_repeats(written(texts, "filter-audit"))
    said = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n)
                                          for c, n in (("quality", "n_good"), ("toxic", "n_toxic"))])
    failures = marked.join(said, "doc_id", "left").select(
        "part", F.lit(1).alias("n"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_good", "n_toxic")],
        (F.col("failed") + F.when(F.col("is_repeat"), 1 << len(filters)).otherwise(0)).alias("failed"))
    return interaction_report(failures, "".join(filters) + "E")

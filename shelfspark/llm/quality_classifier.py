"""Text quality by a support vector machine on naive Bayes features.

Each text is the set of its words, word pairs and runs of signs.  An n-gram's indicator is scaled by the
log ratio of how often it occurs in good and in poor texts, and a linear model with
hinge loss is fitted on the scaled indicators by dual coordinate descent.  A sigmoid
fitted to its margins gives a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import append_columns
from shelfspark.llm.training_sample import in_fold, labelled_texts, sigmoid

SIGNS = re.compile(r"[^\w\s]+").findall
REPEAT = "<again>"
# Labelled texts that a model is fitted on at most.
TRAINING_ROWS = 8_000


def ngrams(text: str) -> set:
    """A text's words, neighbouring word pairs and runs of signs, and marks for words said again at once."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    found = {*words, *zip(words, words[1:]), *SIGNS(text)}
    if repeats >= 3:
        found.add(REPEAT)
    if repeats > 0.1 * len(words):
        found.add((REPEAT, REPEAT))
    return found


@dataclass
class QualityModel:
    """The weight of each n-gram, and the line from margin to log odds."""

    weights: dict
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, text: str) -> float:
        weights = self.weights
        found = ngrams(text) & weights.keys()
        return self.bias + math.fsum(map(weights.__getitem__, found)) / max(1, len(found)) ** 0.5

    def score(self, text: str | None) -> float:
        return sigmoid(self.slope * self.margin(text or "") + self.offset)


def count_frequent(texts: list[tuple[str, int]], least: int) -> tuple[Counter, Counter]:
    """In how many poor and in how many good texts each n-gram occurs, if ``least`` texts or more have it.

    A pair can only be frequent if both its words are.  Most pairs are rare, so they are
    counted as whole numbers, which take a fraction of the driver's memory.
    """
    counts = Counter(), Counter()
    for text, label in texts:
        counts[label].update(g for g in ngrams(text) if isinstance(g, str))
    often = sorted(g for g in counts[0] | counts[1] if counts[0][g] + counts[1][g] >= least)
    counts = tuple(Counter({g: c[g] for g in often if g in c}) for c in counts)
    words = sorted({*often, REPEAT})
    place = {word: i for i, word in enumerate(words)}
    coded = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, label in texts:
        coded[label].append(np.array([place[g[0]] * len(words) + place[g[1]] for g in ngrams(text)
                                      if isinstance(g, tuple) and g[0] in place and g[1] in place], np.int64))
    pairs, total = np.unique(np.concatenate(coded[0] + coded[1]), return_counts=True)
    for c, codes in zip(counts, coded):
        found, times = np.unique(np.concatenate(codes), return_counts=True)
        kept = np.isin(found, pairs[total >= least])
        c.update({(words[code // len(words)], words[code % len(words)]): n
                  for code, n in zip(found[kept].tolist(), times[kept].tolist())})
    return counts


def train(texts: list[tuple[str, int]], least: int = 3, smoothing: float = 1.0, cost: float = 1.0,
          epochs: int = 15, seed: int = 7) -> QualityModel:
    """Fit on labelled texts; n-grams in fewer than ``least`` of them are left out."""
    if len({label for _, label in texts}) < 2:
        return QualityModel({}, 4.0 if not texts or texts[0][1] else -4.0)
    labels = np.array([label for _, label in texts])
    in_poor, in_good = count_frequent(texts, least)
    names = sorted(in_good | in_poor, key=repr)
    place = {g: i for i, g in enumerate(names)}
    good = np.array([in_good[g] for g in names]) + smoothing
    poor = np.array([in_poor[g] for g in names]) + smoothing
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())
    rows = [np.array(sorted(place[g] for g in ngrams(text) & place.keys()), np.int32) for text, _ in texts]

    signs = np.where(labels == 1, 1.0, -1.0)
    # A rare class weighs as much as a frequent one.
    limits = cost * np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    values = [ratio[r] / max(1, len(r)) ** 0.5 for r in rows]
    lengths = np.array([v @ v + 1 for v in values])
    weights, bias, duals = np.zeros(len(names)), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - slope / lengths[i], 0.0), limits[i])
            if dual != duals[i]:
                move = (dual - duals[i]) * signs[i]
                weights[rows[i]] += move * values[i]
                bias += move
                duals[i] = dual
    margins = np.array([weights[r] @ v + bias for r, v in zip(rows, values)])
    slope, offset = _fit_odds(margins, labels)
    return QualityModel(dict(zip(names, (weights * ratio).tolist())), float(bias), slope, offset)


def _fit_odds(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on the margin alone, with softened targets, by Newton steps."""
    ones = labels.sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs, line = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (odds - targets) + 1e-3 * (line - [1, 0])
        line -= np.linalg.solve((inputs * (odds * (1 - odds))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
        line[0] = np.clip(line[0], 0.1, 20)
    return float(line[0]), float(line[1])


def score_texts(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability that each whole text is good.

    Null and empty texts get the score of a text without evidence.  A column already
    named ``score`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def start():
        score = sent.value.score
        return lambda texts: [[score(t) for t in texts]]

    return append_columns(df, [text], "score double", start)


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                    threshold: float = 0.3) -> DataFrame:
    """Every document's quality by a model that never saw the labels of the held-out part."""
    model = train(labelled_texts(docs, labels, "quality", ~in_fold(F.col("doc_id"), folds, held_out),
                                 TRAINING_ROWS))
    return (score_texts(docs.select("doc_id", "text"), model)
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

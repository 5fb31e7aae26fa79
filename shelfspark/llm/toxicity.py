"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of its
words, and a linear softmax turns that mean into a probability.  Vectors and softmax
are trained together.  A misspelt word that never occurred in training still shares
most of its n-grams with the word it stands for.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import BoundedCache, append_columns
from shelfspark.llm.training_sample import in_fold, labelled_texts, sigmoid

BUCKETS = 1 << 17
# Neutral words added to every text, so that one odd word does not decide a very short one.
NEUTRAL_WORDS = 20
EDGE_SIGNS = ".,;:!?\"'()[]*#$%&|-_"


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams of three to five characters and of the whole word."""
    marked = f"<{word.lower().strip(EDGE_SIGNS)}>"
    grams = [marked] + [marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


def distinct_neighbours(text: str | None) -> list[str]:
    """The words of a text; a word said several times in a row counts once."""
    words = (text or "").split()
    return [word for word, before in zip(words, [None, *words]) if word != before]


@dataclass
class SubwordModel:
    """A bucket's share in the difference of the two class scores, and the constant part."""

    bucket_scores: np.ndarray
    bias: float

    def word_score(self, word: str) -> float:
        return float(self.bucket_scores[subwords(word)].mean())


def train(texts: list[tuple[str, int]], dimensions: int = 8, steps: int = 1_250, rate: float = 0.03,
          batch: int = 64, seed: int = 7) -> SubwordModel:
    """Fit vectors and softmax with Adam on log loss.

    Both layers are linear, so a step needs only one number per bucket: the vector
    of a bucket moves along the softmax direction by the errors of its texts.
    """
    if len({label for _, label in texts}) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 4.0 if texts and texts[0][1] else -4.0)
    known = BoundedCache(lambda word: np.array(subwords(word), np.int32), 100_000)

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of a text and the weight of each in its mean."""
        parts = [known[w] for w in distinct_neighbours(text)]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.float32)
        sizes = np.array([len(p) for p in parts])
        ids, where = np.unique(np.concatenate(parts), return_inverse=True)
        weight = np.bincount(where, np.repeat(1 / sizes / (len(parts) + NEUTRAL_WORDS), sizes))
        return ids, weight.astype(np.float32)

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, (dimensions, 2)).astype(np.float32)
    labels = np.array([label for _, label in texts], np.float32)
    bias = np.array([0, np.log(labels.mean() / (1 - labels.mean()))], np.float32)
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    order = random.permutation(len(texts))
    batches = []
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        rows = [features(texts[i][0]) for i in chosen]
        used, where = np.unique(np.concatenate([ids for ids, _ in rows]), return_inverse=True)
        batches.append((chosen, used, where.astype(np.int32), np.concatenate([weight for _, weight in rows]),
                        np.repeat(np.arange(len(chosen), dtype=np.int16), [len(ids) for ids, _ in rows])))
    step, epochs = 0, -(-steps // len(batches))  # a small sample is gone through more often
    for epoch in range(epochs):
        for at in random.permutation(len(batches)):
            chosen, used, where, weight, owner = batches[at]
            direction = softmax[:, 1] - softmax[:, 0]
            margin = np.bincount(owner, weight * (vectors[used] @ direction)[where], len(chosen)) + bias[1] - bias[0]
            error = (1 / (1 + np.exp(-margin)) - labels[chosen]) / len(chosen)
            pull = np.bincount(where, weight * error[owner], len(used)).astype(np.float32)
            to_softmax = vectors[used].T @ pull
            slopes = (np.outer(pull, direction), np.stack([-to_softmax, to_softmax], 1),
                      np.array([-error.sum(), error.sum()], np.float32))
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for (value, mean, square), slope, part in zip(state, slopes, (used, slice(None), slice(None))):
                mean[part] = 0.9 * mean[part] + 0.1 * slope
                square[part] = 0.999 * square[part] + 0.001 * slope ** 2
                value[part] -= pace * mean[part] / (np.sqrt(square[part]) + 1e-8)
    return SubwordModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(df: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability that each whole text is toxic.

    Null, empty and blank texts get the score of a text without evidence.  A column
    already named ``score`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value
        words = BoundedCache(model.word_score)

        def score(text: str | None) -> float:
            parts = distinct_neighbours(text)
            return sigmoid(model.bias + sum(map(words.__getitem__, parts)) / (len(parts) + NEUTRAL_WORDS))

        return lambda texts: [[score(t) for t in texts]]

    return append_columns(df, [text], "score double", start)


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                    threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of the held-out part."""
    model = train(labelled_texts(docs, labels, "toxic", ~in_fold(F.col("doc_id"), folds, held_out)))
    return (score_texts(docs.select("doc_id", "text"), model)
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

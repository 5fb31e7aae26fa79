"""Removed passages against a search for every window of every document."""

import random

import numpy as np
import pytest

from shelfspark.llm import repeated_passages


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            key = tuple(words[i:i + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=repr)


def made_up_documents(dice, window):
    """Documents from shared passages around the window's length, whole copies and single repeated words."""
    def words(n):
        return [str(dice.randrange(10_000)) for _ in range(n)]

    passages = [words(window + extra) for extra in (-1, 0, 1, window // 2, 3 * window)]
    docs = []
    for i in range(60):
        parts = [words(dice.randrange(2 * window))]
        for _ in range(dice.randrange(4)):
            passage = dice.choice(passages)
            cut = dice.choice((0, 0, 1, window // 3))
            parts += [passage[cut:], words(dice.randrange(window))]
        docs.append(dice.choice((" ", "\n", "  \t")).join(w for part in parts for w in part))
    docs += docs[:5] * 3 + ["a " * 400, "a " * 300, "a " * (window - 1), "é A a " * 100, "É A a " * 100, None, "", " "]
    ids = dice.sample(range(-100, 10**12), len(docs))
    return list(zip(ids, docs)) + [(None, docs[0]), (None, None), (ids[0], docs[0]), (ids[1], docs[0])]


@pytest.mark.parametrize("window, bytes_per_group", [(50, 1 << 24), (50, 500), (7, 300), (1, 1 << 24)])
def test_equals_searching_every_window(spark, monkeypatch, window, bytes_per_group):
    monkeypatch.setattr(repeated_passages, "BYTES_PER_GROUP", bytes_per_group)
    rows = made_up_documents(random.Random(window), window)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, text_hash string").repartition(5)
    assert sorted(map(tuple, repeated_passages.remove_repeats(docs, window).collect()), key=repr) == brute_force(rows, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.kept_text_digests(docs).count() == 0


def test_window_hashes_tell_windows_apart():
    words = np.array([1, 2, 3, 1, 2, 3, 1, 3, 2, 1, 2, 3], np.uint64)
    for size in range(1, 13):
        hashes = repeated_passages.window_hashes(words, size).tolist()
        windows = [tuple(words[i:i + size].tolist()) for i in range(len(words) - size + 1)]
        assert len(hashes) == len(windows)
        assert all((a == b) == (x == y) for a, x in zip(hashes, windows) for b, y in zip(hashes, windows))

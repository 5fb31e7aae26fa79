"""Near words and their forms against a comparison of all words with each other."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict, times: int = 5) -> dict:
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if one_edit(word, o))
        if near and -near[0][0] >= times * n:
            forms[word] = near[0][1]
        rows[word] = [forms.get(word), n, len(near), counts[forms[word]] if word in forms else None]
    for word in rows:
        root = word
        while root in forms:
            root = forms[root]
        rows[word].insert(1, root)
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("at_a_time", [50_000, 7])
def test_groups_equal_comparing_all_pairs(spark, at_a_time):
    dice = random.Random(3)
    # Few letters and lengths from one on, so that many words are near each other.
    counts = {"".join(dice.choices("abé日🙂", weights=(9, 9, 2, 1, 1), k=dice.randint(1, 9))): 5 ** dice.randint(0, 6)
              for _ in range(900)}
    counts |= {"a" * 3_000: 1, "a" * 2_999 + "b": 9, "a" * 3_001: 90}
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 3, None), ("", 4, None)],
                                  "word string, n long, form string")
    rows = spelling_variants.group_variants(words, at_a_time=at_a_time).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == brute_force(counts)
    assert len(rows) == len(counts)


def test_blocks_of_a_group_find_the_same_pairs():
    dice = random.Random(5)
    words = sorted({"".join(dice.choices("ab", k=dice.randint(0, 7))) for _ in range(150)})
    ordered = spelling_variants.SortedWords(np.zeros(len(words), int), words)
    pairs = {(words[a], words[b]) for at in range(0, len(words), 11)
             for a, b in zip(*ordered.neighbours(np.arange(at, min(at + 11, len(words)))))}
    assert pairs == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_counted_words(spark):
    texts = [None, "", "Straße STRASSE straße", "Äpfelchen äpfelchen naïveté" * 5, "123 日本語日本語 naïveté", "same sameness", "same sameness"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    expected = Counter({"straße": 2, "strasse": 1, "Äpfelchen": 5, "äpfelchen": 5, "naïveté": 2, "sameness": 2})
    expected["naïvetéÄpfelchen"], expected["Äpfelchen"] = 4, 1
    counted = spelling_variants.count_words(docs, min_count=1).collect()
    assert {r["word"]: r["n"] for r in counted} == {w: n for w, n in expected.items()}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0

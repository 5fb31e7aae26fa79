"""Grouping the spelling variants of words.

Every word is compared with the words one edit away.  Cut the shorter of two such words
in half: the edit leaves one half as it is, so the words meet in the group of that half.
What remains of them is compared in sorted order.  Words that start alike then lie side by
side, and one row of the edit matrix serves them all; once no cell of a row is below two,
every word that starts so is skipped.  The matrix is kept to the three cells around its
diagonal, and its rows are worked out for all words of many groups together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.scratch import written

# Letters of western European languages, as single bytes in Latin-1.
LATIN_WORDS = re.compile(rb"[a-z\xc0-\xff]+").findall
# Distinct words that a task counts before it hands its counts on.
WORDS_AT_A_TIME = 200_000
# Words compared together; a larger group is compared with itself in blocks of so many.
COMPARED_AT_A_TIME = 50_000
FAR = 2


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_length`` letters and how often they occur in all texts, from ``min_count`` times.

    A word is a run of letters between A and Z, a and z or U+00C0 and U+00FF; only A to Z
    are lower-cased.  Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                found = LATIN_WORDS((text.as_py() or "").encode("latin-1", "replace").lower())
                counts.update([w for w in found if len(w) >= min_length])
                if len(counts) >= WORDS_AT_A_TIME:
                    yield handed_on()
        yield handed_on()

    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _halves(words: DataFrame) -> DataFrame:
    """Each word in the groups of its halves, with what remains of it to compare.

    A word is the shorter of two, or as long as the other, with its own length, and the
    longer one with one letter less.  Ends are compared backwards.
    """
    length, word = F.length("word"), F.col("word")

    def half(shorter: Column, start: bool) -> Column:
        head = F.floor(shorter / 2).cast("int")
        kept = head if start else shorter - head
        group = word.substr(F.lit(1), kept) if start else word.substr(length - kept + 1, kept)
        rest = word.substr(kept + 1, length) if start else F.reverse(word.substr(F.lit(1), length - kept))
        return F.struct(F.lit(start).alias("start"), shorter.alias("shorter"), group.alias("half"), rest.alias("rest"))

    return words.select("word", "n", F.inline(F.array(*[half(s, start) for s in (length, length - 1)
                                                        for start in (True, False)]))).where("shorter > 0")


class SortedWords:
    """Sorted strings of several groups as code points, read letter by letter."""

    def __init__(self, groups: np.ndarray, words: list[str]):
        self.groups = groups
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.begins = np.concatenate([[0], np.cumsum(self.lengths)])
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")

    def letter(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Letters at a place of each word, or a number that is no letter beyond its ends."""
        inside = (at >= 0) & (at < self.lengths[words])
        if not len(self.letters):
            return np.full(len(words), -1)
        found = self.letters[np.where(inside, self.begins[words] + at, 0)].astype(np.int64)
        return np.where(inside, found, -1)

    def neighbours(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of ``asking`` and another of its group that is exactly one edit away."""
        # The words that share their first letters, from the groups on: where each such range begins.
        alive = np.arange(len(self.groups))
        new = np.concatenate([[True], self.groups[1:] != self.groups[:-1]])
        range_of = np.cumsum(new) - 1
        word, place = asking, range_of[asking]
        # Edits between the letters read so far and one fewer, as many, and one more of the asking word.
        rows = np.tile(np.array([[FAR], [0], [1]], np.int8), len(word))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        depth = 0
        while len(word):
            # A range's shortest word comes first; if it ends here, its distance stands in the row.
            first = alive[np.flatnonzero(new)]
            ends = self.lengths[first[place]] == depth
            cell = self.lengths[word] - depth + 1
            ends &= (cell >= 0) & (cell <= 2)
            ended = np.flatnonzero(ends)
            near = ended[rows[cell[ended], ended] == 1]
            found.append((word[near], first[place[near]]))
            # Split the ranges by their next letter.
            longer = self.lengths[alive] > depth
            parent, alive = range_of[longer], alive[longer]
            if not len(alive):
                break
            letters = self.letters[self.begins[alive] + depth]
            new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (letters[1:] != letters[:-1])])
            range_of = np.cumsum(new) - 1
            heads = np.flatnonzero(new)
            below = np.searchsorted(parent[heads], np.arange(len(first) + 1))
            many = below[place + 1] - below[place]
            entry = np.repeat(np.arange(len(word)), many)
            child = np.arange(len(entry)) - np.repeat(np.cumsum(many) - many, many) + below[place[entry]]
            letter = letters[heads][child]
            # The next row of the matrix, for all asking words and ranges at once.
            word, old = word[entry], rows[:, entry]
            rows = np.empty_like(old)
            for k in range(3):
                best = old[k] + (self.letter(word, np.full(len(word), depth + k - 1)) != letter)
                if k < 2:
                    best = np.minimum(best, old[k + 1] + 1)
                if k:
                    best = np.minimum(best, rows[k - 1] + 1)
                rows[k] = np.minimum(best, FAR)
            depth += 1
            near = np.flatnonzero(rows.min(axis=0) < FAR)
            word, place, rows = word[near], child[near], rows[:, near]
        one, other = (np.concatenate(side) for side in zip(*found))
        return one, other


def _whole_groups(batches: Iterator[pa.RecordBatch], at_a_time: int) -> Iterator[pa.Table]:
    """The sorted rows of a task in tables of about ``at_a_time`` rows that cut no group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < at_a_time:
            continue
        last = [batch.column(c)[-1] for c in ("start", "shorter", "half")]
        table = pa.Table.from_batches(waiting)
        in_last = pc.and_(pc.and_(pc.equal(table["start"], last[0]), pc.equal(table["shorter"], last[1])),
                          pc.equal(table["half"], last[2]))
        begin = pc.index(in_last, True).as_py()
        if begin:
            yield table.slice(0, begin)
            waiting = table.slice(begin).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _nearest(table: pa.Table, at_a_time: int) -> Iterator[pa.RecordBatch]:
    """For each word of whole groups: how many near words it has there, and the most frequent of them."""
    keys = [table[c].combine_chunks() for c in ("start", "shorter", "half")]
    changes = np.zeros(len(table), bool)
    for key in keys:
        changes[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    ordered = SortedWords(np.cumsum(changes), table["rest"].to_pylist())
    starts, shorter = keys[0].to_numpy(zero_copy_only=False), keys[1].to_numpy().astype(np.int64)
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    for at in range(0, len(words), at_a_time):
        one, other = ordered.neighbours(np.arange(at, min(at + at_a_time, len(words))))
        # A pair belongs to the groups of its shorter word, and to that of its ends only if its starts differ.
        kept_length = np.where(starts, shorter // 2, shorter - shorter // 2)
        pair = np.minimum(ordered.lengths[one], ordered.lengths[other]) + kept_length[one] == shorter[one]
        one, other = one[pair], other[pair]
        differ = starts[one].copy()
        head = shorter[one] // 2
        for i in range(int(head[~differ].max(initial=0))):
            look = np.flatnonzero(~differ & (head > i))
            if not len(look):
                break
            a, b = one[look], other[look]
            differ[look] = (ordered.letter(a, ordered.lengths[a] - 1 - i) != ordered.letter(b, ordered.lengths[b] - 1 - i))
        one, other = one[differ], other[differ]
        order = np.lexsort((place[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]])) if len(one) else one
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one))), pa.int64()),
             pa.array(n[other[first]], pa.int64()), words.take(pa.array(other[first]))], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, at_a_time: int = COMPARED_AT_A_TIME) -> DataFrame:
    """word, n_near, form_n and form: how many words are one edit away, and the most frequent of them.

    ``words`` has distinct words and their counts n.  Of equally frequent ones the first in
    code-point order is taken.  Words without a near one have no row.
    """
    keys = ["start", "shorter", "half"]
    grouped = _halves(words).repartition(*keys).sortWithinPartitions(*keys, "rest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, at_a_time):
            yield from _nearest(table, at_a_time)

    found = grouped.mapInArrow(run, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def final_forms(steps: DataFrame) -> DataFrame:
    """For steps (word, form) without circles, each word with the last form that they lead to, as ``root``.

    Every round doubles how far a word has been followed.
    """
    steps = written(steps.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        moved = written(steps.join(further, "root", "left").select("word", F.coalesce("__next", "root").alias("root"),
                                                                  F.col("__next").isNotNull().alias("__moved")), "word-forms")
        steps = moved.drop("__moved")
        if moved.where("__moved").isEmpty():
            return steps


def group_variants(words: DataFrame, times: int = 5, at_a_time: int = COMPARED_AT_A_TIME) -> DataFrame:
    """Each word with the more frequent spelling that it varies, and the last one that this leads to.

    ``words`` has ``word`` and its count ``n``; repeated words are added up, and null and
    empty ones left out.  ``form`` is the most frequent word one edit away if it occurs at
    least ``times`` as often, which must be above one; else it is null, as form_n.
    Returns word, form, root, n, n_near and form_n.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = written(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    near = words.join(near_words(words, at_a_time), "word", "left")
    varies = F.col("form_n") >= F.col("n") * times
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               *[F.when(varies, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    roots = final_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                   "n_near", "form_n")

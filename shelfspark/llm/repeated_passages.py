"""Removing passages that an earlier document already has.

A passage of 50 words holds a whole one of the 25-word blocks that its document is cut
into.  So these blocks are the anchors: every run of 25 words in any document is looked up
among them, and where it is found, the 50-word windows around it are extended and compared.
Overlapping windows join to the longest exact repeats.

Texts never travel to be compared.  Tasks send hashes to the task that looks after them, and
first settle among their own documents what they can: of a passage that thousands of
documents share, only a few places leave a task.  For that, each document's blocks begin at
an offset of its own; copies cut alike would never hold each other's anchors elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.byte_scan import Words, kind_table, slices, text_bytes, word_spans
from shelfspark.llm.scratch import written

WINDOW_WORDS = 50
# Texts that a task compares with each other before it sends anything.
BYTES_AT_A_TIME = 8 << 20
# Text whose hashes one group of the exchange looks after.
BYTES_PER_GROUP = 8 << 20
SENT = "group long, ids binary, texts binary, sizes binary, places binary, keys binary"
SENT_COLUMNS = pa.schema([("group", pa.int64()), *[(c, pa.binary()) for c in ("ids", "texts", "sizes", "places", "keys")]])
PLACES = "doc_id long, text_hash long, places binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(0xD6E8FEB86659FD93)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, from those of runs half as long."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left * _MIX) ^ (left >> np.uint64(31))
        mixed = (mixed + right) * _TURN
        return mixed ^ (mixed >> np.uint64(32))

    runs, length, whole, covered = words, 1, None, 0
    while True:
        if size & length:
            whole = runs if whole is None else joined(whole[:max(0, len(runs) - covered)], runs[covered:])
            covered += length
        if covered == size:
            return whole
        runs = joined(runs[:max(0, len(runs) - length)], runs[length:])
        length *= 2


def _packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Whole numbers as their steps, with all first bytes before all second ones; that compresses well."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)).astype(kind)
    return steps.view(np.uint8).reshape(len(steps), -1).T.tobytes()


def _unpacked(data: bytes, kind: str = "<i4") -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=np.int64)


class Batch:
    """Documents of a batch with the hashes of all their words, one after the other."""

    def __init__(self, ids: np.ndarray, text_hashes: np.ndarray, texts: pa.Array):
        data, borders = text_bytes(texts)
        starts, ends = word_spans(kind_table("")[data], borders)
        self.ids, self.text_hashes = ids, text_hashes
        self.words = Words(data, starts, ends).hashes()
        self.begins = np.searchsorted(starts, borders)
        self.sizes = np.diff(self.begins)
        self.doc = np.repeat(np.arange(len(ids)), self.sizes)
        self.place = np.arange(len(self.words)) - self.begins[self.doc]
        self.left = self.sizes[self.doc] - self.place

    def sent(self, at: np.ndarray, groups: int, keys: np.ndarray | None = None,
             flags: np.ndarray | int = 0) -> Iterator[pa.RecordBatch]:
        """Places of this batch on their way to the groups that look after their keys.

        Places without keys need no other task's answer.
        """
        doc = self.doc[at]
        group = np.zeros(len(at), np.int64) + int(self.ids[0]) % groups if keys is None else (
            (keys[:, 0] >> np.uint64(40)) % np.uint64(groups)).astype(np.int64)
        return _dealt(group, self.ids[doc], self.text_hashes[doc], self.place[at] * 2 + flags, keys)


def _dealt(group: np.ndarray, ids: np.ndarray, texts: np.ndarray, places: np.ndarray,
           keys: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A row for each group with its places, listed document by document."""
    order = np.argsort(group, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
        own, text = ids[part], texts[part]
        docs = _changes(own, text)
        rows.append((int(group[part[0]]), _packed(own[docs], "<i8"), text[docs].tobytes(),
                     _packed(np.diff(np.append(docs, len(part)))), _packed(places[part]),
                     None if keys is None else keys[part].tobytes() if keys.shape[1] > 1 else
                     keys[part].view(np.uint8)[:, :5].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SENT_COLUMNS)], schema=SENT_COLUMNS)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _opened(table: pa.Table, with_keys: bool) -> tuple[np.ndarray, ...]:
    """Ids, text hashes, places and, if asked for, keys of the rows that have them or of those that don't."""
    parts: list[list] = [[np.zeros(0, np.int64)] for _ in range(3)] + [[]]
    for row in table.to_pylist():
        if (row["keys"] is not None) != with_keys:
            continue
        sizes, places = _unpacked(row["sizes"]), _unpacked(row["places"])
        parts[0].append(np.repeat(_unpacked(row["ids"], "<i8"), sizes))
        parts[1].append(np.repeat(np.frombuffer(row["texts"], np.int64), sizes))
        parts[2].append(places)
        if with_keys:
            keys = np.frombuffer(row["keys"], np.uint8).reshape(len(places), -1)
            if keys.shape[1] < 8:
                keys = np.pad(keys, ((0, 0), (0, 8 - keys.shape[1])))
            parts[3].append(keys.view(np.uint64))
    return tuple(np.concatenate(p) for p in parts if p)


def _runs_of_equals(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal keys together, where each run of them begins, and the run of each."""
    order = np.lexsort(keys.T[::-1]) if keys.shape[1] > 1 else np.argsort(keys[:, 0], kind="stable")
    begins = _changes(*keys[order].T)
    return order, begins, np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))


def _shared_blocks(keys: np.ndarray, docs: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places hold an anchor that stands in several documents, and one anchor for each of those."""
    order, begins, run = _runs_of_equals(keys)
    if not len(order):
        return np.zeros(0, bool), order
    several = np.minimum.reduceat(docs[order], begins) != np.maximum.reduceat(docs[order], begins)
    anchored = np.maximum.reduceat(anchors[order], begins).astype(bool)
    shared = np.zeros(len(order), bool)
    shared[order] = (several & anchored)[run]
    held = order[shared[order] & anchors[order].astype(bool)]
    return shared, held[_changes(*keys[held].T)]


def _later_copies(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also stand in a document of smaller id."""
    order, begins, run = _runs_of_equals(keys)
    later = np.zeros(len(order), bool)
    if len(order):
        later[order] = ids[order] > np.minimum.reduceat(ids[order], begins)[run]
    return later


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Batch, pa.RecordBatch]]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column(2), BYTES_AT_A_TIME):
            rows = batch.slice(at, len(texts))
            at += len(texts)
            yield Batch(rows.column(0).to_numpy(), rows.column(1).to_numpy(), texts), rows


def _answered(sent: DataFrame, found: Callable[..., np.ndarray], groups: int) -> DataFrame:
    """The places that ``found`` picks among all with equal keys, a row for each document."""
    def answer(table: pa.Table) -> pa.Table:
        ids, texts, places = _opened(table, False)
        asked = _opened(table, True)
        if len(asked) == 4:
            chosen = found(asked[3], asked[0], asked[2] & 1)
            ids, texts, places = (np.concatenate([a, b[chosen]]) for a, b in zip((ids, texts, places), asked))
        order = np.lexsort((places, texts, ids))
        ids, texts, places = ids[order], texts[order], places[order]
        home = ((ids.astype(np.uint64) * _MIX >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)
        return pa.Table.from_batches(_dealt(home, ids, texts, places), SENT_COLUMNS)

    def by_document(table: pa.Table) -> pa.Table:
        ids, texts, places = _opened(table, False)
        order = np.lexsort((places, texts, ids))
        ids, texts, places = ids[order], texts[order], places[order] >> 1
        docs = _changes(ids, texts)
        packed = [_packed(part) for part in np.split(places, docs[1:])] if len(docs) else []
        return pa.table({"doc_id": pa.array(ids[docs], pa.int64()), "text_hash": pa.array(texts[docs], pa.int64()),
                         "places": pa.array(packed, pa.binary())})

    return sent.groupBy("group").applyInArrow(answer, SENT).groupBy("group").applyInArrow(by_document, PLACES)


def _marked(batch: Batch, places: pa.Array) -> np.ndarray:
    """Which words of a batch are at one of the places listed for their document."""
    marks = np.zeros(len(batch.words), bool)
    for begin, data in zip(batch.begins, places.to_pylist()):
        marks[begin + _unpacked(data)] = True
    return marks


def _within(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether a mark lies from ``before`` places before each place to ``after`` behind it."""
    sums = np.concatenate([np.zeros(before + 1, np.int64), np.cumsum(marks), np.full(after, marks.sum())])
    return sums[before + after + 1:] > sums[:len(marks)]


def repeated_windows(docs: DataFrame, window: int, groups: int) -> DataFrame:
    """Where windows begin that also stand in a document of smaller id: doc_id, text_hash and packed places.

    ``docs`` has doc_id, text_hash and text, without nulls.
    """
    block = (window + 1) // 2

    def look_up_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in _batches(batches):
            at = np.flatnonzero((batch.left >= block) & (batch.sizes[batch.doc] >= window))
            if not len(at):
                continue
            keys = window_hashes(batch.words, block)[at, None]
            offsets = (batch.ids.astype(np.uint64) * _MIX >> np.uint64(33)).astype(np.int64) % block
            anchors = batch.place[at] % block == offsets[batch.doc[at]]
            shared, kept = _shared_blocks(keys, batch.doc[at], anchors)
            yield from batch.sent(at[shared], groups)
            send = ~shared
            send[kept] = True
            yield from batch.sent(at[send], groups, keys[send], anchors[send])

    blocks = written(_answered(docs.mapInArrow(look_up_blocks, SENT), lambda *sent: _shared_blocks(*sent)[0], groups),
                     "shared-blocks")

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _batches(batches):
            near = _within(_marked(batch, rows.column(3)), 0, window - block)
            at = np.flatnonzero(near & (batch.left >= window))
            if not len(at):
                continue
            keys = np.stack([window_hashes(batch.words, window)[at], window_hashes(~batch.words * _TURN, window)[at]], axis=1)
            later = _later_copies(keys, batch.ids[batch.doc[at]])
            yield from batch.sent(at[later], groups)
            yield from batch.sent(at[~later], groups, keys[~later])

    around = docs.join(blocks, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "places")
    return _answered(around.mapInArrow(compare_windows, SENT), lambda keys, ids, _: _later_copies(keys, ids), groups)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that a document of smaller id has, too.

    ``docs`` has doc_id, a whole number, and text.  Words are runs of characters other than
    white space, compared exactly.  A word goes if it lies in ``window`` consecutive words
    that also stand, in the same order, in a document of smaller id, removed there or not.
    Returns doc_id, n_words, n_removed and kept_text, the words left joined by single spaces.
    Null texts have no words.  Rows without an id are kept whole and change no others; rows
    that share an id do not change each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text_hash", "text")
    repeats = repeated_windows(known, window, size // BYTES_PER_GROUP + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, places in zip(batch.column(1), batch.column(2).to_pylist()):
                words = text.as_py().encode().split()
                removed = 0
                if places is not None:
                    begins = np.zeros(len(words), bool)
                    begins[_unpacked(places)] = True
                    gone = _within(begins, window - 1, 0)
                    removed = int(gone.sum())
                    kept = [word for word, out in zip(words, gone.tolist()) if not out]
                else:
                    kept = words
                made.append((len(words), removed, b" ".join(kept).decode()))
            n_words, n_removed, texts = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    # The texts are shuffled once for this join and the one that compares windows.
    found = known.join(repeats, ["doc_id", "text_hash"], "left").select("doc_id", "text", "places")
    unnamed = docs.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("binary").alias("places"))
    return found.unionByName(unnamed).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_text_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its words, of those removed, and the SHA-256 of the text left."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Finding benchmark items inside documents.

Every benchmark item is compared with windows of its own length, or with the whole of a
shorter text.  A window whose shingles weigh too little in all items together to be
similar to any is left out.  The others get a SimHash fingerprint of eight blocks.  If it is
at most 23 of 64 bits from an item's, some block is at most two bits from that item's, so
looking up all eight blocks finds every such item.  What they find is verified by the
exact similarity of the weighted five-word shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfspark.llm.batches import ROWS_AT_A_TIME
from shelfspark.llm.scratch import written
from shelfspark.llm.shingles import SHINGLE_WORDS, hashed_words, shingle_hashes, word_hashes

# Of texts with a similarity of 0.8 hardly any have fingerprints farther apart.
RADIUS = 23
# Eight-bit blocks of fingerprints within the radius differ by at most so much in one place.
BLOCK_RADIUS = RADIUS // 8
# Windows of a text whose fingerprints are worked out together.
WINDOWS_AT_A_TIME = 8_192
# Benchmark text searched for in one pass over the documents; more takes more passes.
ITEM_BYTES_PER_PASS = 16 << 20


def _running_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of each hash bit's votes over the shingles before each position."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.where(bits, weights[:, None], -weights[:, None])
    return np.concatenate([np.zeros((1, 64)), np.cumsum(votes, axis=0)])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 1e-9, axis=1, bitorder="little").view("<u8")[:, 0]


class BlockIndex:
    """Fingerprints found by the eight-bit blocks that they are made of."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        blocks = prints.astype("<u8").view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)[:, None]
        # For each block and each value it may have, one bit for every fingerprint that comes close there.
        self.close = [np.packbits(np.bitwise_count(values ^ blocks[:, b]) <= BLOCK_RADIUS, axis=1) for b in range(8)]

    def within_radius(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``found`` and in the index that are at most ``RADIUS`` bits apart."""
        pairs = []
        step = max(1, (1 << 22) // len(self.prints))
        for at in range(0, len(found), step):
            some = found[at:at + step]
            blocks = some.astype("<u8").view(np.uint8).reshape(-1, 8)
            close = np.bitwise_or.reduce([self.close[b][blocks[:, b]] for b in range(8)])
            one, other = np.nonzero(np.unpackbits(close, axis=1, count=len(self.prints)))
            near = np.bitwise_count(some[one] ^ self.prints[other]) <= RADIUS
            pairs.append((one[near] + at, other[near]))
        return tuple(np.concatenate(side) for side in zip(*pairs))


class ItemIndex:
    """Items of a benchmark by length, with their fingerprints and weighted shingles.

    ``shared`` has the number of texts for each shingle that several texts of the whole
    benchmark have; those say less about any one of them.
    """

    def __init__(self, items: list[tuple[int, str]], shared: dict[int, int]):
        self.words = word_hashes()
        shingled = {}
        for item_id, text in items:
            words = hashed_words(text, self.words)
            if len(words) >= SHINGLE_WORDS:
                shingled[item_id] = (len(words), shingle_hashes(words))
        self.weights = {s: 1 / (1 + math.log(n)) for s, n in shared.items()}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found for _, found in shingled.values())]))
        self.known_weights = np.array([self.weights.get(s, 1.0) for s in self.known.tolist()])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.by_length: dict[int, tuple] = {}
        for length in sorted({n for n, _ in shingled.values()}):
            ids = [i for i, (n, _) in shingled.items() if n == length]
            prints = np.concatenate([_fingerprints(_running_votes(s, self.weigh(s))[-1:])
                                     for s in (shingled[i][1] for i in ids)])
            lightest = min(self.weigh(shingled[i][1]).sum() for i in ids)
            self.by_length[length] = (ids, BlockIndex(prints), lightest, [Counter(shingled[i][1].tolist()) for i in ids])

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weights of shingles; those of no item weigh one."""
        if not len(self.known):
            return np.ones(len(shingles))
        at = self._places(shingles)
        return np.where(self.known[at] == shingles, self.known_weights[at], 1.0)

    def similarity(self, window: Counter, item: Counter) -> float:
        """Weighted Jaccard similarity of two bags of shingles; what the item lacks weighs one."""
        weight = lambda bag: math.fsum((self.weights.get(s, 1.0) if s in item else 1.0) * n for s, n in bag.items())
        return weight(window & item) / weight(window | item)

    def search(self, text: str | None, least: float) -> list[tuple[int, float, int, int]]:
        """The items in a text: id, best similarity, and the window's first word and length."""
        words = hashed_words(text, self.words)
        if len(words) < SHINGLE_WORDS or not len(self.known):
            return []
        shingles = shingle_hashes(words)
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        hits = hits[self.known[self._places(shingles[hits])] == shingles[hits]]
        held = np.zeros(len(shingles) + 1)
        held[hits + 1] = self.weigh(shingles[hits])
        held = np.cumsum(held)
        longest = min(max(self.by_length) - SHINGLE_WORDS + 1, len(shingles))
        best: dict[int, tuple] = {}
        for begin in range(0, len(shingles), WINDOWS_AT_A_TIME):
            part = slice(begin, begin + WINDOWS_AT_A_TIME + longest)
            if held[part][-1] > held[begin]:
                self._search_part(shingles[part], held[begin:part.stop + 1], begin, least, best)
        return [(item, *where) for item, where in sorted(best.items())]

    def _search_part(self, shingles: np.ndarray, held: np.ndarray, begin: int, least: float, best: dict) -> None:
        """Add the items in the windows that start in the first ``WINDOWS_AT_A_TIME`` places to ``best``."""
        votes = None
        for length, (ids, index, lightest, bags) in self.by_length.items():
            span = length - SHINGLE_WORDS + 1
            if span > len(shingles):
                if begin:
                    continue
                span = len(shingles)  # the text is shorter than the item
            # What a window shares with an item weighs at least this share of the item.
            starts = np.flatnonzero((held[span:] - held[:-span])[:WINDOWS_AT_A_TIME] >= least * lightest - 1e-6)
            if not len(starts):
                continue
            if votes is None:
                votes = _running_votes(shingles, self.weigh(shingles))
            for window, item in zip(*index.within_radius(_fingerprints(votes[starts + span] - votes[starts]))):
                start = int(starts[window])
                alike = self.similarity(Counter(shingles[start:start + span].tolist()), bags[item])
                if alike >= least and alike > best.get(ids[item], (0.0,))[0]:
                    best[ids[item]] = (alike, begin + start, span + SHINGLE_WORDS - 1)


def with_shared_shingles(items: DataFrame) -> DataFrame:
    """``items`` with ``shared``: their shingles that other texts have as well, and how many texts do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for text in batch.column(0):
                found = np.unique(shingle_hashes(hashed_words(text.as_py(), hashes))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([text.as_py()] * len(found), pa.string()), pa.array(found)],
                                                 ["text", "shingle"])

    shingles = items.select("text").distinct().mapInArrow(run, "text string, shingle long")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = shingles.join(common, "shingle").groupBy("text").agg(F.collect_list(F.struct("shingle", "n")).alias("shared"))
    return items.join(shared, "text", "left").select("item_id", "text", "shared")


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of document and benchmark item where the item stands in the document.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns doc_id,
    item_id, similarity, first_word and n_words, one row per pair with its best
    window.  Case and signs do not count.  The result does not depend on how many passes
    the benchmark takes.  Items of fewer than five words and null
    texts match nothing.  Different texts under one id, or without an id, are items of
    their own; repeated rows are one.
    """
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES_PER_PASS + 1
    items = written(with_shared_shingles(items), "benchmark-items")
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    item_arrow_type = to_arrow_type(items.schema["item_id"].dataType)
    names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]

    def one_pass(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        shared = {s["shingle"] % (1 << 64): s["n"] for r in part for s in r["shared"] or ()}
        sent = docs.sparkSession.sparkContext.broadcast(([(r["item_id"], r["text"]) for r in part], shared))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, shared = sent.value
            item_ids = [item_id for item_id, _ in texts]
            index = ItemIndex([(place, text) for place, (_, text) in enumerate(texts)], shared)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                    ids, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_A_TIME).columns)
                    made = [(i, item_ids[item], *found) for i, text in zip(ids, texts) for item, *found in index.search(text, least)]
                    if made:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*made), (batch.schema[0].type, item_arrow_type, pa.float64(),
                                                                         pa.int64(), pa.int64()))], names)

        return docs.mapInArrow(run, f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long, n_words long")

    found = one_pass(0)
    for number in range(1, passes):
        found = found.unionByName(one_pass(number))
    return found


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents without an id stay."""
    return docs.join(find_items(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)

"""Near-duplicate documents by weighted shingles.

A document is a bag of five-word shingles, each weighted by its count and by how
rare its words are in the corpus.  Improved consistent weighted sampling draws hash
values from the bag so that two documents agree in each with a probability equal to
their weighted Jaccard similarity.  Documents that agree in a whole band of values
are candidates, and the exact similarity of their texts decides.

Equal texts are one candidate.  Every member of a group is first held against one of
its members, another one in each band, and the links that pass are joined into classes.
That settles groups of close copies without going through their pairs.  Where a group
still holds several classes, all its members from different classes are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.batches import BoundedCache, append_columns
from shelfspark.llm.components import component_roots
from shelfspark.llm.scratch import written
from shelfspark.llm.shingles import SHINGLE_WORDS, WORDS, hashed_words, shingle_hashes

BANDS, VALUES_PER_BAND = 12, 4
VALUES = BANDS * VALUES_PER_BAND
# Words in a smaller share of the documents all count as equally rare, so the table of
# commoner words has at most (distinct words of a mean document) / COMMON_SHARE entries.
COMMON_SHARE = 0.001
LEVELS = 256
# Candidates whose sampled values agree less are far below any similarity asked for:
# with 48 values the share has a standard error of 0.06 at a similarity of 0.8.
SAMPLING_MARGIN = 0.2
# Larger groups are dealt out in blocks of about so many members or bytes of text.
BLOCK_MEMBERS, BLOCK_BYTES = 256, 4 << 20
# Columns of the matrix that a block's texts are compared in at a time.
MATRIX_COLUMNS = 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """How many documents hold each word: its hash and the number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def batch_of_counts() -> pa.RecordBatch:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in counts), np.uint64, len(counts))
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "documents"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(set(WORDS((text.as_py() or "").lower())))
                if len(counts) > 500_000:
                    yield batch_of_counts()
                    counts.clear()
        if counts:
            yield batch_of_counts()

    return docs.select("text").mapInArrow(run, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))


def rarity_levels(docs: DataFrame) -> dict[int, int]:
    """Weights of the common words, from 1 to ``LEVELS`` - 1, by hash; all others have the highest."""
    total = docs.count()
    common = word_counts(docs).where(F.col("documents") >= max(1.0, COMMON_SHARE * total)).collect()
    # Half the decimal logarithm is enough to tell rare from common, and one changed word
    # then cannot outweigh the many that two copies share.
    rarity = lambda share: 1 - math.log10(share) / 2
    level = lambda n: round((LEVELS - 1) * min(1.0, rarity(n / total) / rarity(COMMON_SHARE)))
    return {r["word"] % (1 << 64): max(1, level(r["documents"])) for r in common}


class WeightedShingles:
    """Turns texts into weighted shingles and those into sampled hash values."""

    def __init__(self, levels: dict[int, int], seed: int = 11):
        def weighted_hash(word: str) -> int:
            value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
            return value & ~(LEVELS - 1) | levels.get(value, LEVELS - 1)  # the weight travels in the lowest byte

        self.words = BoundedCache(weighted_hash)
        random = np.random.default_rng(seed)
        self.factors = random.integers(1 << 62, 1 << 63, VALUES, np.uint64) | np.uint64(1)
        # Inverse distribution function of Gamma(2, 1), for turning 16 random bits into a draw.
        draws = np.linspace(0, 30, 1 << 20)
        table = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + draws) * np.exp(-draws), draws)
        self.gamma, self.log_gamma = table.astype(np.float32), np.log(table).astype(np.float32)

    def bag(self, text: str | None) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Distinct shingles, their weights, and a digest of the text's words."""
        words = hashed_words(text, self.words)
        levels = np.concatenate([[0], np.cumsum((words & np.uint64(LEVELS - 1)).astype(np.int64))])
        shingles = shingle_hashes(words)
        size = min(SHINGLE_WORDS, max(1, len(words)))
        distinct, first, counts = np.unique(shingles, return_index=True, return_counts=True)
        weights = (levels[size:] - levels[:-size])[first] * counts if len(words) else counts
        return distinct, weights, xxhash.xxh3_128_digest(words.tobytes())

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``VALUES`` hash values, each equal for two bags with the probability of their similarity."""
        least, chosen = np.full(VALUES, np.inf, np.float32), np.zeros(VALUES, np.uint64)
        logs = np.log(weights).astype(np.float32)
        columns = np.arange(VALUES)
        for at in range(0, len(shingles), 512):
            bits = shingles[at:at + 512, None] * self.factors
            bits ^= bits >> np.uint64(31)
            bits *= np.uint64(0xD6E8FEB86659FD93)
            rate = self.gamma[bits >> np.uint64(48)]
            shift = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
            step = np.floor(logs[at:at + 512, None] / rate + shift)
            race = self.log_gamma[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - rate * (step - shift + 1)
            first = race.argmin(axis=0)
            won = race[first, columns] < least
            least = np.where(won, race[first, columns], least)
            value = bits[first, columns] + step[first, columns].astype(np.int64).view(np.uint64)
            chosen = np.where(won, value, chosen)
        return chosen

    def similarity(self, one: tuple, other: tuple) -> float:
        """Weighted Jaccard similarity of two bags."""
        (a, a_weights, _), (b, b_weights, _) = one, other
        _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.minimum(a_weights[at], b_weights[bt]).sum()
        whole = a_weights.sum() + b_weights.sum() - shared
        return float(shared / whole) if whole else 1.0


def band_keys(drawn: np.ndarray) -> list[int]:
    """A key for each band and one for each two neighbouring bands together.

    The latter gather closer documents, so members of a large and loose group also
    meet one that is more like them.
    """
    bands = drawn.reshape(-1, VALUES_PER_BAND)
    joined = [band.tobytes() for band in bands] + [np.concatenate(two).tobytes() for two in zip(bands, np.roll(bands, -1, axis=0))]
    return [xxhash.xxh3_64_intdigest(data, i) - (1 << 63) for i, data in enumerate(joined)]


def similar_bags(bags: list[tuple], least: float) -> tuple[list[int], list[int]]:
    """Places of similar bags, as just the pairs that connect all that belong together."""
    shingles, weights = (np.concatenate([bag[i] for bag in bags]) for i in range(2))
    owner = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
    # A shingle has a column for each weight it occurs with, worth what that adds to the next
    # lower one.  A bag fills all up to its own weight, so products add up the smaller weights.
    order = np.lexsort((weights, shingles))
    shingles, weights, owner = shingles[order], weights[order], owner[order]
    new_shingle = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    new_column = new_shingle | np.concatenate([[True], weights[1:] != weights[:-1]])
    column = np.cumsum(new_column) - 1
    lowest = column[new_shingle][np.cumsum(new_shingle) - 1]
    worth = weights[new_column].astype(float)
    worth[1:] -= np.where(new_shingle[new_column][1:], 0, worth[:-1])
    filled = column - lowest + 1
    column = np.repeat(lowest - np.cumsum(filled) + filled, filled) + np.arange(filled.sum())
    owner = np.repeat(owner, filled)
    common = np.bincount(column) > 1
    kept = common[column]
    column, owner, worth = (np.cumsum(common) - 1)[column[kept]], owner[kept], worth[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]

    shared = np.zeros((len(bags), len(bags)))
    for at in range(0, len(worth), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, (at, at + MATRIX_COLUMNS)))
        held = np.zeros((len(bags), min(MATRIX_COLUMNS, len(worth) - at)))
        held[owner[part], column[part] - at] = 1
        shared += held * worth[at:at + MATRIX_COLUMNS] @ held.T
    total = np.array([bag[1].sum() for bag in bags], float)
    similar = shared / (total[:, None] + total - shared) >= least

    ones, others, unseen = [], [], np.ones(len(bags), bool)
    for start in range(len(bags)):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            one = reached.pop()
            found = np.flatnonzero(similar[one] & unseen).tolist()
            unseen[found] = False
            ones += [one] * len(found)
            others += found
            reached += found
    return ones, others


def meetings_of_members(members: DataFrame) -> DataFrame:
    """Rows (meeting, a) such that any two members of a band group with different classes share a meeting.

    ``members`` has band, a, class and size, the bytes of its text.  A large group is
    dealt out in blocks, and each two blocks have a meeting.  A class that fills a block
    has blocks to itself, which do not meet each other.
    """
    full = (F.col("n") >= BLOCK_MEMBERS) | (F.col("bytes") >= BLOCK_BYTES)
    sizes = (members.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
             .withColumn("crowd", F.when(full, F.col("class"))))
    several = sizes.groupBy("band").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first != last")
    n_blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_MEMBERS, F.sum("bytes") / BLOCK_BYTES)).cast("long")
    parts = sizes.join(several.select("band"), "band").groupBy("band", "crowd").agg(n_blocks.alias("n_blocks"))
    block = F.xxhash64("crowd", "number")
    blocks = (parts.select("band", "crowd", F.explode(F.expr("sequence(0L, n_blocks - 1)")).alias("number"))
              .select("band", "crowd", block.alias("block")))
    meetings = (blocks.join(blocks.select("band", F.col("crowd").alias("other_crowd"), F.col("block").alias("other")), "band")
                .where("block <= other AND (crowd IS NULL OR other_crowd IS NULL OR crowd != other_crowd)")
                .select("band", F.xxhash64("band", "block", "other").alias("meeting"),
                        F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    crowds = parts.where("crowd IS NOT NULL").select("band", F.col("crowd").alias("class"), F.col("n_blocks").alias("own_blocks"))
    mixed = parts.where("crowd IS NULL").select("band", F.col("n_blocks").alias("mixed_blocks"))
    return (members.join(several.select("band"), "band").join(crowds, ["band", "class"], "left").join(mixed, "band", "left")
            .withColumn("crowd", F.when(F.col("own_blocks").isNotNull(), F.col("class")))
            .withColumn("number", F.pmod(F.xxhash64("a"), F.coalesce("own_blocks", "mixed_blocks")))
            .select("band", "a", block.alias("block")).join(meetings, ["band", "block"]).select("meeting", "a"))


def links_in_meetings(met: DataFrame, start_bags: Callable[[], WeightedShingles], least: float) -> DataFrame:
    """Links (a, b) that connect all similar texts of each meeting; ``met`` has meeting, a and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = start_bags()

        def compared(rows: pa.Table) -> pa.RecordBatch:
            ids, texts = rows.column(1).combine_chunks(), rows.column(2).to_pylist()
            places = similar_bags([bags.bag(text) for text in texts], least)
            return pa.RecordBatch.from_arrays([ids.take(pa.array(p, pa.int64())) for p in places], ["a", "b"])

        # A meeting may go on in the next batch, so the last one of a batch waits for it.
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            meeting = rows.column(0).to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist()]
            for at, end in zip(starts, starts[1:]):
                yield compared(rows.slice(at, end - at))
            waiting = rows.slice(starts[-1])
        if waiting is not None and waiting.num_rows:
            yield compared(waiting)

    id_type = met.schema["a"].dataType.simpleString()
    return (met.select("meeting", "a", "text").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, f"a {id_type}, b {id_type}"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document with ``class_id``, the smallest id among its near duplicates.

    ``docs`` has doc_id and text.  Case and signs do not count.  Null and empty texts
    have no words and form one class.  Texts of fewer than five words are one shingle.
    Documents without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    levels = docs.sparkSession.sparkContext.broadcast(rarity_levels(docs))

    def start_sampling():
        bags = WeightedShingles(levels.value)

        def profile(texts):
            contents, values, keys = [], [], []
            for text in texts:
                shingles, weights, content = bags.bag(text)
                drawn = bags.sample(shingles, weights) if len(shingles) else np.zeros(0, np.uint64)
                contents.append(content)
                values.append((drawn & np.uint64(0x7FFF)).astype(np.int16))
                keys.append(band_keys(drawn))
            return [contents, values, keys]
        return profile

    profiles = written(append_columns(docs.withColumn("size", F.octet_length("text")), ["text"], "content binary, drawn array<short>, bands array<long>",
                                      start_sampling).drop("text"), "profiles")
    # Spark cuts each group of equal texts to one row before it shuffles.
    first = F.row_number().over(Window.partitionBy("content").orderBy("doc_id"))
    texts = written(profiles.withColumn("__row", first).where("__row = 1").drop("__row"), "distinct-texts")

    def start_verifying():
        bags = WeightedShingles(levels.value)
        known = BoundedCache(bags.bag, 64)
        return lambda ones, others: [[bags.similarity(known[x or ""], known[y or ""]) for x, y in zip(ones, others)]]

    members = texts.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    groups = written(
        members.groupBy("band").agg(F.min(F.struct(F.xxhash64("a", "band"), "a")).alias("picked"), F.count("*").alias("n"))
        .where("n > 1").select("band", F.col("picked.a").alias("b"), "n"), "groups")
    pairs = (members.join(groups.drop("n"), "band").where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    agreeing = F.size(F.filter(F.zip_with("drawn_a", "drawn_b", lambda x, y: x == y), lambda same: same))
    candidates = written(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("drawn").alias("drawn_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("drawn").alias("drawn_b")), "b")
        .where(agreeing >= (least - SAMPLING_MARGIN) * VALUES).select("a", "b"), "candidates")
    with_texts = (candidates.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
                  .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))
    links = (append_columns(with_texts, ["one", "other"], "similarity double", start_verifying)
             .where(F.col("similarity") >= least).select("a", "b"))
    roots = component_roots(links)

    # The picked members have met their whole group, and the joint keys of two bands add no pairs.
    rest = (texts.select(F.col("doc_id").alias("a"), "size", F.explode(F.slice("bands", 1, BANDS)).alias("band"))
            .join(groups.where("n > 2"), "band").where("a != b")
            .join(roots.withColumnRenamed("id", "a"), "a", "left")
            .select("band", "a", "size", F.coalesce("root", "a").alias("class")))
    met = meetings_of_members(written(rest, "members")).join(docs.withColumnRenamed("doc_id", "a"), "a")
    more = links_in_meetings(met, lambda: WeightedShingles(levels.value), least)
    roots = component_roots(more.unionByName(roots.select(F.col("root").alias("a"), F.col("id").alias("b"))))
    classes = (texts.select("content", F.col("doc_id").alias("id")).join(roots, "id", "left")
               .select("content", F.coalesce("root", "id").alias("class_id")))
    return profiles.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")


def one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate class; documents without an id stay."""
    others = near_duplicates(docs, least).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)

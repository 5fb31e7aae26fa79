"""Byte-level byte-pair encoding of texts, and its inverse.

A text is split by a pattern, and each match is encoded on its own.  The encoder
finds every vocabulary entry inside a match with one Aho-Corasick pass (bytes are
mapped to Latin-1 characters for it), takes the longest entry at each position and
steps back to a shorter one whenever two neighbours could not stand side by side in
a real merge result.  Whether two tokens may be neighbours is found once, by merging
their joined bytes, and remembered.  A position that turned out to be a dead end is
never tried again, so the work is linear in the length of the match.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.batches import BoundedCache, append_columns

# The split pattern of the vocabularies, with its most frequent alternative first.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
NO_RANK = 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class ByteBpe:
    """Encoder and decoder for one vocabulary, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.odd_space = re.compile(r"\s ").search
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.halves = BoundedCache(self._halves)
        self.shorter = BoundedCache(self._shorter)
        self.fits = BoundedCache(self._fits, 1_000_000)
        self.packed = BoundedCache(self._pack)
        self.packed_words = BoundedCache(lambda word: self._pack_matches(" " + word))

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Plain merging by rank, until ``down_to`` parts are left or nothing merges."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, NO_RANK), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; none for a single byte."""
        data = self.token_bytes[token]
        return tuple(self.ranks[p] for p in self.merge(data, 2)) if len(data) > 1 else None

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        Merges are undone from the last one back.  At each step the two tokens at
        the border must not form a token that would have been merged earlier than
        the step just undone.
        """
        left, right = pair
        ranks, token_bytes, halves = self.ranks, self.token_bytes, self.halves
        undone = NO_RANK
        while True:
            if ranks.get(token_bytes[left] + token_bytes[right], NO_RANK) < undone:
                return False
            # Of two equal merges the left one is made first, so the right one is undone first.
            of_left, of_right = halves[left], halves[right]
            if of_left and (not of_right or left > right):
                undone, left = left, of_left[1]
            elif of_right:
                undone, right = right + 1, of_right[0]
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest entry that is a proper prefix of this one."""
        data = self.token_bytes[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def encode_match(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        sizes, fits, shorter = self.sizes, self.fits, self.shorter
        size = len(data)
        longest = [0] * (size + 1)
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token  # ends only grow, so the longest stays
        dead = set()
        found: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + sizes[token]
                if end not in dead and (not found or fits[found[-1], token]):
                    found.append(token)
                    at, token = end, longest[end]
                    break
                token = shorter[token]
            else:
                dead.add(at)
                last = found.pop()
                at -= sizes[last]
                token = shorter[last]
        return found

    def _pack(self, match: str) -> bytes:
        ids = self.encode_match(match.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pack_matches(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.matches(text)))

    def forget_texts(self) -> None:
        """Give back the memory of all that was worked out for texts so far; the vocabulary stays.

        All caches go together: a few entries left between the others would keep the memory taken.
        """
        for cache in (self.halves, self.shorter, self.fits, self.packed, self.packed_words):
            cache.clear()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.odd_space(text):
            return self._pack_matches(text)
        # A space after a visible character always starts a match, so the text can be
        # cut there and whole words looked up.
        first, *words = text.split(" ")
        return self._pack_matches(first) + b"".join(map(self.packed_words.__getitem__, words))

    def decode(self, packed_ids: bytes) -> bytes:
        ids = struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(ranks: tuple[tuple[bytes, int], ...]) -> ByteBpe:
    """One coder per Python worker, so that the vocabulary is prepared only once."""
    return ByteBpe(dict(ranks))


def _shared_coder(spark: SparkSession, ranks_path: str | None):
    # The rank file is read once by the driver and sent along: a vocabulary is a few MB at most.
    ranks = spark.sparkContext.broadcast(tuple(read_ranks(ranks_path or default_ranks_path()).items()))
    return lambda: _coder(ranks.value)


def encode_texts(df: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``df`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens``.

    A null text counts as empty and gives empty ids.  Special-token strings are
    ordinary text.  Repeated rows are encoded alike; columns named as the added
    ones are replaced.
    """
    coder = _shared_coder(df.sparkSession, ranks_path)

    def start():
        encode = coder().encode
        return lambda texts: [[encode(t or "") for t in texts]]

    # Spark uses a Python worker again for other steps, which need the memory themselves.
    coded = append_columns(df, [text], "token_ids binary", start, lambda: coder().forget_texts())
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_tokens(df: DataFrame, token_ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """``df`` with ``decoded`` (binary): the exact bytes that the ids stand for; null ids give none."""
    coder = _shared_coder(df.sparkSession, ranks_path)

    def start():
        decode = coder().decode
        return lambda rows: [[decode(ids or b"") for ids in rows]]

    return append_columns(df, [token_ids], "decoded binary", start)


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document the token count and the SHA-256 of its ids and of its decoded bytes."""
    coded = decode_tokens(encode_texts(docs.select("doc_id", "text"), ranks_path=ranks_path).drop("text"),
                          ranks_path=ranks_path)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

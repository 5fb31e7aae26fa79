"""A finite-state pass over the UTF-8 bytes of many texts at once.

The transducer has two states, between words and inside a word.  One table gives each
byte's kind, and the kind alone fixes the state after it, so the whole pass runs as array
lookups instead of a loop over bytes.  Where the state changes, a word begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Kinds of bytes.  White space is U+0020 and U+0009 to U+000D.
SPACE, OTHER, CAPITAL, SYMBOL, CONTINUATION = range(5)


def kind_table(symbols: str) -> np.ndarray:
    """The kind of each of the 256 bytes; ``symbols`` are ASCII characters."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    kinds[ord("A"):ord("Z") + 1] = CAPITAL
    kinds[list(symbols.encode("ascii"))] = SYMBOL
    kinds[0x80:0xC0] = CONTINUATION
    return kinds


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column in one array, and where each text begins and ends."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The column in slices of about ``most_bytes``; a longer text is a slice of its own."""
    borders = text_bytes(column)[1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + most_bytes, "right")) - 1)
        yield column.slice(at, to - at)
        at = to


def count_between(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many set marks lie between each border and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), borders))


def word_spans(kinds: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last; no word crosses a border between texts."""
    inside = np.zeros(len(kinds) + 2, bool)
    inside[1:-1] = kinds != SPACE
    begins = inside[1:] & ~inside[:-1]
    ends = begins ^ (inside[1:] ^ inside[:-1])
    # A text that starts with a word starts one there, even if the text before it ended with a word.
    cut = borders[(borders > 0) & (borders < len(kinds))]
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = ends[cut] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


# Words of more bytes are hashed and compared one by one.
LONG_WORD = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """Word spans in a byte array that can be hashed and compared all at once, eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, ends - starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # Every run of eight bytes as one number, without copying.
        self._eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def _piece(self, words: np.ndarray, at: int) -> np.ndarray:
        return self._eights[self.starts[words] + at] & _MASKS[np.minimum(self.lengths[words] - at, 8)]

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.starts[word] + self.lengths[word]].tobytes()

    def hashes(self) -> np.ndarray:
        out = self.lengths.astype(np.uint64) * _MIX
        short = np.flatnonzero(self.lengths <= LONG_WORD)
        for at in range(0, LONG_WORD, 8):
            short = short[self.lengths[short] > at]
            if not len(short):
                break
            mixed = (out[short] ^ self._piece(short, at)) * _MIX
            out[short] = mixed ^ (mixed >> np.uint64(29))
        for word in np.flatnonzero(self.lengths > LONG_WORD):
            out[word] = xxhash.xxh3_64_intdigest(self.text(word))
        return out

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether each word of ``one`` has the same bytes as that of ``other``."""
        same = self.lengths[one] == self.lengths[other]
        open_ = np.flatnonzero(same & (self.lengths[one] <= LONG_WORD))
        for at in range(0, LONG_WORD, 8):
            open_ = open_[self.lengths[one[open_]] > at]
            if not len(open_):
                break
            alike = self._piece(one[open_], at) == self._piece(other[open_], at)
            same[open_[~alike]] = False
            open_ = open_[alike]
        for i in np.flatnonzero(same & (self.lengths[one] > LONG_WORD)):
            same[i] = self.text(one[i]) == self.text(other[i])
        return same


def first_in_text(words: Words, texts: np.ndarray) -> np.ndarray:
    """Whether a word is its text's only entry for its bytes in a hash table.

    Words go into one open table.  A slot's owner is compared byte by byte with every other
    word that lands there; different words move on to their next slot.
    """
    count = len(texts)
    owner_of = np.full(1 << max(4, int(2 * count).bit_length()), -1, np.int64)
    last = np.uint64(len(owner_of) - 1)
    hashes = (words.hashes() ^ (texts.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * _MIX
    slots, step = hashes >> np.uint64(20), (hashes << np.uint64(1)) | np.uint64(1)
    first = np.zeros(count, bool)
    waiting = np.arange(count)
    while len(waiting):
        at = (slots[waiting] & last).astype(np.int64)
        free = owner_of[at] < 0
        owner_of[at[free]] = waiting[free]
        owners = owner_of[at]
        first[waiting[owners == waiting]] = True
        placed = texts[owners] == texts[waiting]
        placed[placed] = words.equal(waiting[placed], owners[placed])
        waiting = waiting[~placed]
        slots[waiting] += step[waiting]
    return first

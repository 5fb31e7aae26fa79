"""Hashed word shingles of texts as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from shelfspark.llm.batches import BoundedCache

SHINGLE_WORDS = 5
WORDS = re.compile(r"\w+").findall
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes() -> BoundedCache:
    """A cache from word to 64-bit hash."""
    return BoundedCache(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")))


def hashed_words(text: str | None, cache: BoundedCache) -> np.ndarray:
    """Hashes of a text's words in order, without case and signs."""
    words = WORDS((text or "").lower())
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = words[:count].copy()
    for i in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + words[i:i + count]
    return (mixed ^ (mixed >> np.uint64(32))) * _STEP

"""Token counts of whole texts under a SentencePiece model, without building the token lists.

The model writes each space as a mark that only ever stands at the start of a
piece, so no piece reaches across the border before a space.  A text's count is
therefore the sum over its words, each taken with the space before it.  Two tiers
look the words up: a compact table of frequent words, sent to every executor, and a
cache in each Python worker that asks the library about all others.  Nothing is
shuffled.

The frequent words are the model's own word-like pieces: they are in its vocabulary
because they are frequent in text.  The table has at most one entry per piece.
"""

from __future__ import annotations

import os
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import BoundedCache, append_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def frequent_word_lengths(model: bytes) -> dict[str, int]:
    """Token count of each word that is a piece of the vocabulary."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (library.id_to_piece(i) for i in range(library.get_piece_size()))
    words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and len(p) > 1 and SPACE_MARK not in p[1:]]
    return {word: len(ids) for word, ids in zip(words, library.encode(words, num_threads=1))}


class TokenCounter:
    """Counts tokens as the library does, without begin and end tokens."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = lambda text: len(library.encode(text))
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        # Cutting before a space is exact only if no piece continues across one and texts are taken as they are.
        self.cuts = (not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
                     and library.encode("a  b ", out_type=str)[0].startswith(SPACE_MARK)
                     and "".join(library.encode("a  ½ﬁ ", out_type=str)) == "▁a▁▁½ﬁ▁")
        self.words = BoundedCache(self.whole, fixed=frequent)

    def count(self, text: str) -> int:
        words = text.split(" ")
        if not self.cuts or "" in words or SPACE_MARK in text or "\0" in text:
            return self.whole(text)
        return sum(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(model: bytes, frequent: tuple[tuple[str, int], ...]) -> TokenCounter:
    """One counter per Python worker, so that its cache outlives a task."""
    return TokenCounter(model, dict(frequent))


def count_tokens(df: DataFrame, text: str = "text", model_path: str | None = None) -> DataFrame:
    """``df`` with ``n_tokens`` (long) of each whole text.

    Null and empty texts have no tokens.  A column already named ``n_tokens`` is replaced.
    """
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()
    sent = df.sparkSession.sparkContext.broadcast((model, tuple(frequent_word_lengths(model).items())))

    def start():
        count = _counter(*sent.value).count
        return lambda texts: [[count(t) if t else 0 for t in texts]]

    return append_columns(df, [text], "n_tokens long", start)


def document_lengths(docs: DataFrame, limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens and whether they exceed ``limit``."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(sized, model_path=model_path)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))

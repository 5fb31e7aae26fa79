"""Tokenisers and classifiers against the libraries and held-out labels."""

import os
import struct

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from shelfspark.llm import byte_bpe, quality_classifier, token_counts, toxicity
from shelfspark.llm.batches import BoundedCache, append_columns

# Made up to reach odd borders of the split pattern and the vocabulary.
ODD_TEXTS = [None, "", " ", "a", "a  b ", "\n\n x", "it's   we'LL\t", "é́ß 1½Ⅷ", "### </s><unk>▁x ▁", "a" * 30_000,
             " " * 5_000, "ab" * 9_000, "x\x00y \x85 \x1c z", "日本語 текст 🙂🙂", "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_byte_pairs_equal_the_library_and_decode_exactly(odd_docs):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = row["text"] or ""
        ids = list(struct.unpack(f"<{row['n_tokens']}I", row["token_ids"]))
        assert ids == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_the_coder_gives_back_what_it_remembered_from_texts():
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    caches = [c for c in vars(coder).values() if isinstance(c, BoundedCache)]
    text = " ".join(f"unheard{i}of,word{i}" for i in range(50))
    ids = coder.encode(text)
    assert any(caches)
    coder.forget_texts()
    assert not any(caches) and coder.encode(text) == ids


def test_appended_columns_send_a_kept_text_once_and_end_each_task(spark):
    ended = spark.sparkContext.accumulator(0)
    docs = spark.range(6, numPartitions=3).selectExpr("id", "string(id) AS text", "id + 1 AS size")
    longer = append_columns(docs, ["text", "size"], "size long", lambda: lambda texts, sizes: [[int(t) + n for t, n in zip(texts, sizes)]],
                            lambda: ended.add(1))
    assert sorted(map(tuple, longer.collect())) == [(i, str(i), 2 * i + 1) for i in range(6)]
    assert ended.value == 3
    sent = longer._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 3


def test_border_check_equals_plain_merging():
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    tokens = sorted(coder.token_bytes)[::997]
    for left in tokens:
        for right in tokens:
            pair = coder.token_bytes[left], coder.token_bytes[right]
            assert coder.fits[left, right] == (coder.merge(pair[0] + pair[1]) == list(pair))


def test_token_counts_equal_the_library(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model_path())
    rows = token_counts.document_lengths(odd_docs).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["n_bytes"] for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in rows)


def area_under_curve(rows) -> float:
    ones, zeros = ([r["score"] for r in rows if r["label"] == y] for y in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)


@pytest.mark.parametrize("scorer, label, least", [(quality_classifier, "quality", 0.98), (toxicity, "toxic", 0.85)])
def test_held_out_accuracy(spark, scorer, label, least):
    # The smaller tables have a few dozen toxic texts, too few to learn from.
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = scorer.held_out_scores(docs, labels)
    assert scored.count() == docs.count()
    held_out = scored.where("held_out").join(labels, "doc_id").select("score", F.col(label).alias("label")).collect()
    assert area_under_curve(held_out) >= least


def test_misspelt_insults_score_high():
    # Insults, and the made-up misspelling below, only serve to test the filter.
    texts = [(f"you are such an idiot number {i}", 1) for i in range(60)] + [(f"this is a fine day number {i}", 0) for i in range(60)]
    model = toxicity.train(texts)
    assert model.word_score("idiiot") > model.word_score("window") + 1


@pytest.mark.parametrize("scorer, label, untrained", [(quality_classifier, "quality", 1), (toxicity, "toxic", 0)])
def test_scores_without_labels_and_for_odd_texts(spark, odd_docs, scorer, label, untrained):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = scorer.held_out_scores(odd_docs, none).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {r["predicted"] for r in rows} == {untrained}
    assert scorer.held_out_scores(odd_docs.limit(0), none).count() == 0

"""Chunked byte-pair encoding against another library's encoding of each whole text."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketshock.llm import bpe
from marketshock.llm.common import tokenizer_file

VOCABULARY = tokenizer_file(bpe.VOCABULARY)
ENCODING = bpe.load(VOCABULARY)
TOKENIZER = Tokenizer.from_buffer(tokenizer_file("byte_bpe_50k.json"))
# Made-up fragments that stress the split pattern and the added token.
FRAGMENTS = ["word", " ", "  ", "\n", "\n\n", "\t", " ", " ", "'s", "'ll ", "12", "é", "ñó ", "漢字", "🙂",
             "<|endoftext|>", "<|endof", "text|>", ".", "!! ", "\r\n", "a", "\x00", "ﬁ", "é"]


def whole(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=4),
       st.integers(1, 6))
def test_chunks_join_to_the_tokens_of_the_whole_text(texts, bits):
    encoder = bpe.ChunkEncoder(ENCODING, bits)
    for _ in range(2):  # the second time every chunk is remembered
        assert [ids.tolist() for ids in encoder.encode(texts)] == [whole(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=200), st.integers(1, 5))
def test_any_text(text, bits):
    assert b"".join(bpe.cut(text.encode(), bits)) == text.encode()
    assert bpe.ChunkEncoder(ENCODING, bits).encode([text])[0].tolist() == whole(text)


def test_shared_passages_are_encoded_once():
    rng = random.Random(3)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))
    encoder = bpe.ChunkEncoder(ENCODING)
    encoder.encode(["First one. " + passage])
    before = len(encoder.known)
    encoder.encode(["Some other beginning, " + passage])
    assert before > 10 and len(encoder.known) - before <= 3


def test_documents_with_odd_rows(spark):
    texts = [None, "", " ", "plain words", "long " * 30_000, "x" * 20_000, "plain words", "<|endoftext|> é"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: whole(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_digests_of_a_table(spark, scratch_dir):
    spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in bpe.token_digests(spark, scratch_dir).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1].ids_sha256 == sha(",".join(map(str, whole("Two words"))))
    assert (rows[1].n_tokens, rows[1].decoded_sha256) == (2, sha("Two words"))
    assert (rows[2].n_tokens, rows[2].ids_sha256, rows[2].decoded_sha256) == (0, sha(""), sha(""))


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_empty_table(spark, columns):
    assert bpe.encode_documents(spark.createDataFrame([], columns), VOCABULARY).collect() == []


@pytest.mark.parametrize("before,space,after", [
    ("", " " * 60_000, ""), ("word", " " * 60_000, "next"), ("word", "\n  " * 20_000, "next"), ("word", " " * 60_000, "<|endoftext|>"),
    ("a", "\t" * 60_000, " b"), ("1", " " * 59_999 + "\n", "2 " * 9)])
def test_long_white_space_is_merged_like_any_other(before, space, after):
    # 60,000 characters still fit the pattern's stack, so both ways can be compared.
    text = before + space + after
    assert bpe.ChunkEncoder(ENCODING).encode([text])[0].tolist() == whole(text)


def test_two_million_spaces():
    text = "start" + " " * 2_000_000 + "end"
    ids = bpe.ChunkEncoder(ENCODING).encode([text])[0]
    assert ENCODING.decode(ids.tolist()) == text

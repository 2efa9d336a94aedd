"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import unicodedata
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lookthrough.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from lookthrough.llm.queries import RANK_FILE, document_tokens
from lookthrough.sources.register import read_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns, documents

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@cache
def encoders(name: str = RANK_FILE) -> tuple[Tokenizer, tiktoken.Encoding]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer.from_rank_file(path), reference


def assert_same_ids(text: str, name: str = RANK_FILE) -> None:
    tokenizer, reference = encoders(name)
    assert np.frombuffer(
        tokenizer.encode(text), "<u4"
    ).tolist() == reference.encode_ordinary(text)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("ab' \n\t.-=0")
)
def test_arbitrary_text_matches_tiktoken(text):
    assert_same_ids(text)


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_inputs_match_tiktoken(name):
    rng = random.Random(1)
    for alphabet in ("ab", "etaoinshr", "-=_.*", "0123", "éßñ日本語", " \n"):
        for length in [*range(1, 140), 5_000]:
            assert_same_ids("".join(rng.choices(alphabet, k=length)), name)
            assert_same_ids(alphabet[0] * length, name)


def test_assigned_unicode_characters_match_tiktoken():
    characters = (
        c for c in map(chr, range(0x20000)) if unicodedata.category(c) not in "Cs Cn"
    )
    assert_same_ids("".join(f"a{c}'s  {c}\n\n{c}" for c in characters))


def test_full_cache_does_not_change_token_ids():
    tokenizer = Tokenizer([*SINGLE_BYTES, b"12"], memo_size=8)
    text = " ".join(map(str, range(200)))
    assert tokenizer.encode(text) == tokenizer.encode(text)
    assert len(tokenizer.encode(text)) == 4 * (len(text) - text.count("12"))


def test_rejects_invalid_bpe_vocabularies():
    with pytest.raises(ValueError, match="single bytes"):
        Tokenizer(SINGLE_BYTES[1:])
    with pytest.raises(ValueError, match="not a merge"):
        Tokenizer([*SINGLE_BYTES, b"abc"])


def test_edge_case_texts_round_trip(spark):
    tokenizer, reference = encoders()
    texts = [None, "", "<|endoftext|>", "a\x00b 🙂", "same", "same"]
    texts += ["xy" * 20_000, "a bc " * 200_000]
    encoded_df = encode_texts(
        add_conflicting_columns(documents(spark, texts)), tokenizer, verify=True
    )
    actual = collect_by_id(
        decode_tokens(encoded_df, tokenizer), "token_ids", "n_tokens", "decoded"
    )
    for text, (ids, count, decoded) in zip(texts, actual, strict=True):
        assert ids == reference.encode_ordinary(text or "") and count == len(ids)
        assert decoded == (text or "").encode()


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [104, 105], [104, None], [256], [-1], [0xC3]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_id(decode_tokens(df, Tokenizer(SINGLE_BYTES)), "decoded")
    assert decoded == [b"", b"", b"hi", None, None, None, b"\xc3"]


def test_verify_detects_lossy_split_pattern(spark):
    lossy_df = encode_texts(
        documents(spark, ["a b"]), Tokenizer(SINGLE_BYTES, r"\w+"), verify=True
    )
    with pytest.raises(Exception, match="does not survive"):
        lossy_df.collect()


def test_sample_corpus_digests_match_reference(spark, corpus_dir):
    texts = collect_by_id(read_table(spark, corpus_dir, "documents"), "text")
    expected_ids = [
        np.array(ids, "<u4") for ids in encoders()[1].encode_ordinary_batch(texts)
    ]
    actual = collect_by_id(
        document_tokens(spark, corpus_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == [
        (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(expected_ids, texts)
    ]

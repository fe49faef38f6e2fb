"""Tests that the SentencePiece model follows the BPE merge ranks exactly and that decoding is lossless."""

import hashlib
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from waybill.errors import ConfigError
from waybill.llm.bpe import BOUNDARY, UNKNOWN, BpeCodec, read_ranks, serialize_model
from waybill.llm.pre_tokens import SPLIT_PATTERN
from waybill.llm.queries import token_round_trip

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "it's  they'LL \n\n x ",
    f"{BOUNDARY}{UNKNOWN}▁<unk>",
    "aaaaaaa",
    "﻿12 345",
    " " * 999,
]
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(serialize_model(read_ranks()), SPLIT_PATTERN)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n's1ea")),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    codec, tiktoken_encoding, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_all_vocabulary_tokens_match_tiktoken(codec, tiktoken_encoding):
    texts = [token.decode(errors="ignore") for token in read_ranks()]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]


def test_whitespace_splitting_matches_tiktoken(codec, tiktoken_encoding):
    whitespace_chars = [
        character for character in map(chr, range(0x110000)) if character.isspace()
    ]
    texts = [
        "".join(parts)
        for space in whitespace_chars
        for parts in product(["", " ", space, "é", "a", "'s"], repeat=4)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]


def test_unicode_letter_and_digit_classes_match_tiktoken(codec, tiktoken_encoding):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "'s".join(characters[start : start + 1000])
        for start in range(0, len(characters), 999)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]


def test_custom_split_pattern_can_merge_across_spaces():
    line_codec = BpeCodec(serialize_model([*SINGLE_BYTES, b"a "]), r".+|\n")
    assert line_codec.encode(pa.array(["a b"])).to_pylist() == [[256, 98]]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    small_codec = BpeCodec(
        serialize_model([*SINGLE_BYTES, b"bc", b"ab", b"aa"]), r"\S+|\s"
    )
    assert small_codec.encode(pa.array(["abc", "aaa ab"])).to_pylist() == [
        [97, 256],
        [258, 97, 32, 257],
    ]


def test_edge_case_rows_round_trip_on_spark(spark, byte_pairs, tiktoken_encoding):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_STRINGS, *EDGE_CASE_STRINGS]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    encoded_df = docs.withColumn("ids", byte_pairs.encode("text"))
    rows = encoded_df.select("text", "ids", byte_pairs.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == tiktoken_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
    assert documents(spark, []).select(byte_pairs.round_trip("text")).collect() == []


def test_unknown_ids_decode_to_null(codec):
    ids = pa.array([None, [], [64], [64, None], [-1], [50256]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [None, b"", b"a", None, None, None]


@pytest.mark.parametrize("tokens", [SINGLE_BYTES[1:], [*SINGLE_BYTES, b"a"]])
def test_rejects_vocabulary_with_missing_bytes_or_duplicate_tokens(tokens):
    with pytest.raises(ConfigError):
        serialize_model(tokens)


def test_round_trip_job_hashes_every_document(spark, sample_dir, tiktoken_encoding):
    def build_expected_row(doc):
        ids = tiktoken_encoding.encode_ordinary(doc["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"] or "")
        )
        return doc["doc_id"], len(ids), *digests

    docs = read_rows(sample_dir, "documents")
    assert sorted(token_round_trip(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )

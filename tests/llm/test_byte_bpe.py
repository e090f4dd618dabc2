"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tallybook.llm.byte_bpe import DEFAULT_RANK_FILE, TOKENIZER_DIR_ENV_VAR, ByteBpe
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

# GPT-2's pre-tokenization regex.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def generate_edge_case_texts():
    rng = random.Random(4)
    parts = [
        *" \n \n\t\r\u00a0\u3000\x85\x1f'.é1😀漢",
        "the",
        "'s",
        "'LL",
        "<|endoftext|>",
        "  ",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]


def test_ids_offsets_and_round_trip(spark, codec, expected_ids):
    rows = with_edge_case_rows(generate_edge_case_texts())
    result = codec.decode(
        codec.encode(with_conflicting_columns(documents(spark, rows)), offsets=True)
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        text = row.text or ""
        assert row.ids == expected_ids(text) and row.n_tokens == len(row.ids)
        assert list(zip(row.starts, row.ends)) == codec.tokenizer.encode(text).offsets
        assert (row.decoded, row.decoded_text) == (text.encode(), text)


def test_packed_ids_across_slices_and_unicode_scripts(spark, codec, expected_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"{c}'s" for c in characters[start::40]) for start in range(40)
    ] + [generate_text(1, 3000) * 150] * 2
    result = codec.encode(
        documents(spark, enumerate(texts)).coalesce(2), packed=True, decoded=True
    ).collect()
    assert all(
        row.ids == struct.pack(f"<{row.n_tokens}I", *expected_ids(row.text))
        for row in result
    )
    assert all(row.decoded == row.text.encode() for row in result)


def test_decodes_truncated_characters_and_unknown_ids(spark, codec, expected_ids):
    truncated_ids = expected_ids("a😀")[:-1]
    df = spark.createDataFrame(
        [(truncated_ids,), ([64, 99_999, None, -1],), (None,)], "ids array<int>"
    )
    result = codec.decode(df).collect()
    assert [row.decoded_text for row in result] == [
        "a\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
    ]
    assert result[0].decoded == "a😀".encode()[:-1]


def test_replaces_invalid_utf8_bytes(spark, codec):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert codec.decode(codec.encode(invalid_df, packed=True)).select(
        "decoded_text"
    ).first() == ("a\ufffdb",)


def test_empty_input(spark, codec):
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []

"""Test that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import hashlib
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import bpe, inputs, queries

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return inputs.multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], inputs.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def generate_stress_texts():
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!aAéß9٣日🙂",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x30000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    unicode_sample = "".join(f"a{char}1{char} {char}" for char in assigned_chars[::7])
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_sample,
        "a" * 20_000,
        " " * 5_000 + "x",
        generate_text(200_000, 1),
        "same",
        "same",
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    texts = generate_stress_texts()
    encoded_df = bpe.encode(create_documents_df(spark, texts), tokenizer).selectExpr(
        "doc_id", "ids", "ids AS again"
    )
    rows = bpe.decode(encoded_df, tokenizer, "again").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.ids, row.bytes, row.text) == (
            expected_ids(text),
            text.encode(),
            text,
        )


def test_offsets_match_tokenizer_on_full_text(spark, tokenizer):
    texts = [text for text in generate_stress_texts()[:300] if text]
    for row in bpe.encode(create_documents_df(spark, texts), tokenizer).collect():
        assert (
            list(zip(row.starts, row.ends))
            == tokenizer.encode(texts[row.doc_id]).offsets
        )


@pytest.mark.parametrize("remembered", [0, 500, 10**6])
def test_chunk_cache_size_does_not_affect_token_ids(
    tokenizer, expected_ids, monkeypatch, remembered
):
    monkeypatch.setattr(bpe, "_REMEMBERED_TOKENS", remembered)
    encoder = bpe._Encoder(tokenizer)
    for text in [generate_text(80, seed % 5) for seed in range(10)] + [""]:
        assert encoder(pa.array([text]))[0].to_pylist() == [expected_ids(text)]


def test_decode_preserves_partial_character_bytes_and_skips_invalid_ids(
    spark, tokenizer, expected_ids
):
    ids = expected_ids("a𓀀")
    rows = [(0, ids[:-1]), (1, None), (2, [ids[0], None, -5, 10**6])]
    encoded_df = spark.createDataFrame(rows, "n int, ids array<int>")
    truncated_row, null_row, invalid_row = sorted(
        bpe.decode(encoded_df, tokenizer).collect()
    )
    assert (
        "a𓀀".encode().startswith(truncated_row.bytes)
        and len(truncated_row.bytes) > 1
        and truncated_row.text == "a\ufffd"
    )
    assert (null_row.text, invalid_row.text) == ("", "a")


def test_preserves_other_columns_and_handles_empty_input(
    spark, tokenizer, expected_ids
):
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, [(None, "hello")])),
        tokenizer,
    )
    assert collect_rows(encoded_df, "doc_id", "ids", "score") == [
        (None, expected_ids("hello"), "own score")
    ]
    assert collect_rows(bpe.decode(encoded_df, tokenizer), "text", "bytes") == [
        ("hello", b"hello")
    ]
    assert bpe.decode(
        bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_query_hashes_all_sample_documents_without_shuffle(
    spark, data_root, expected_ids
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    result_df = queries.token_round_trip(spark, f"{data_root}/sf0.01")
    sample_rows = read_sample_rows(data_root, "documents", "doc_id", "text")
    encoded_rows = [(doc_id, expected_ids(text), text) for doc_id, text in sample_rows]
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        [
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
            for doc_id, ids, text in encoded_rows
        ],
    )

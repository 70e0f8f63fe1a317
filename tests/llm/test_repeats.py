"""Tests for repeated-passage removal against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm import queries, suffixes
from tillhouse.llm.repeats import remove_repeats


def reference_remove_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[i : i + window])
        for _, text in texts
        for i in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_repeats_match_reference(spark, rows, window, **options):
    result = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)), window, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in result
    ]
    assert_same_rows(actual, list(reference_remove_repeats(rows, window)))


def reference_remove_passages(rows, num_words):
    def iter_windows(text):
        matches = list(re.finditer(rb"\S+", text))
        tokens = [match[0] for match in matches]
        for i in range(len(matches) - num_words + 1):
            yield hash(tuple(tokens[i : i + num_words])), matches[i].start(), matches[
                i + num_words - 1
            ].end()

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(key for _, text in texts for key, _, _ in iter_windows(text))
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for key, start, end in iter_windows(text):
            if counts[key] > 1:
                repeat_mask[start:end] = b"x" * (end - start)
        yield doc_id, [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_passages_match_reference(spark, rows, num_words, **options):
    result = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)),
        passage_words=num_words,
        **options,
    ).collect()
    actual = [(row.doc_id, [tuple(span) for span in row.passages]) for row in result]
    assert_same_rows(actual, list(reference_remove_passages(rows, num_words)))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"abcdefghi"]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_radix_sort_returns_repeated_windows_in_order(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    repeat_offsets, group_starts = suffixes.group_equal_prefixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    counts = Counter(data[i : i + depth] for i in starts)
    assert [data[i : i + depth] for i in repeat_offsets] == sorted(
        prefix for prefix in counts.elements() if counts[prefix] > 1
    )
    assert [data[i : i + depth] for i in repeat_offsets[group_starts]] == sorted(
        prefix for prefix in counts if counts[prefix] > 1
    )


def test_repeats_match_reference_on_edge_cases_at_full_window_size(strained):
    shared_text = generate_text(300, 1)
    long_text = generate_text(40_000, 2)
    window_text = "".join(random.Random(3).choices("abcdefgh", k=400))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"1{window_text}2"),
        (21, f"3{window_text}4"),
        (22, f"5{window_text[:0:-1]}6"),
        (23, f"7{window_text[:0:-1]}8"),
        (24, shared_text[:200]),
        (25, shared_text[200:420]),
        (
            26,
            f"{generate_text(90, 4)} {shared_text} {generate_text(9, 5)} {shared_text}",
        ),
        (27, "a" * 400),
        (28, "b" * 401),
        (29, "é🙂" * 30_000),
        (30, long_text + long_text[100_000:100_500]),
        (31, "é" + window_text.upper()),
        (32, "©" + window_text.upper()),
        *[(33, generate_text(100, 6))] * 2,
        (33, generate_text(100, 7)),
        (None, generate_text(100, 8)),
        (None, generate_text(100, 9) + shared_text),
    ]
    assert_repeats_match_reference(strained, rows, 400)


@pytest.mark.parametrize("window", [1, 9, 16])
def test_repeats_match_reference_on_repetitive_random_texts(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    assert_repeats_match_reference(spark, list(enumerate([*texts, "c"])), window)


def test_frequent_passage_is_bucketed_over_multiple_levels(strained):
    passage = generate_text(20, 1)
    texts = [
        f"{generate_text(12, seed)}{passage[seed % 30 :]}{generate_text(12, seed + 0.5)}"
        for seed in range(10, 310)
    ]
    assert_repeats_match_reference(
        strained, list(enumerate(texts)), 40, bucket_windows=16
    )


def test_repeat_over_fifty_short_words_is_reported_but_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit}",
        generate_text(200, 1),
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes"
    )
    assert_same_rows(
        result_df,
        [
            (0, 0, len(over_limit)),
            (1, 0, len(over_limit)),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
        ],
    )


def test_passages_match_reference_on_edge_cases(strained):
    shared_text = generate_text(51, 1)
    long_text = generate_text(40_000, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, shared_text),
        (21, " é\n" + shared_text.replace(" ", "\t\r\n ") + "\x0b"),
        (22, shared_text.replace(" ", "\u00a0", 1) + " more"),
        (23, " ".join(shared_text.split()[:25])),
        (24, " ".join(shared_text.split()[25:])),
        (25, f"{shared_text}s"),
        (26, "a " * 51),
        (27, "b " * 52),
        (28, long_text + long_text[100_000:100_500]),
        *[(29, generate_text(100, 3))] * 2,
        (29, generate_text(100, 4)),
        (None, f"{generate_text(100, 5)} {shared_text}"),
    ]
    assert_passages_match_reference(strained, rows, 51)


def test_rejects_passage_length_of_one_word(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeats(create_documents_df(spark, []), passage_words=1)


@pytest.mark.parametrize("words", [2, 9])
def test_passages_match_reference_on_bucket_overflow(spark, words):
    rng = random.Random(words)
    texts = [
        " ".join(rng.choices(["a", "b" * 30], k=rng.randint(0, 24))) for _ in range(60)
    ]
    assert_passages_match_reference(
        spark, list(enumerate([*texts, "c"])), words, window=1000, bucket_windows=2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_empty_input_returns_no_passages(spark):
    assert remove_repeats(create_documents_df(spark, []), passage_words=51).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_root):
    rows = read_sample_rows(data_root, "documents", "doc_id", "text")
    passage_bytes = [
        sum(end - start for start, end in spans)
        for _, spans in reference_remove_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, size, spans, kept_bytes), n_passage_bytes in zip(
            reference_remove_repeats(rows, 400), passage_bytes, strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, f"{data_root}/sf0.01"), expected)

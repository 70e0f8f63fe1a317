"""Tests for SimHash near-deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, reference_connected_components, collect_rows
from tillhouse.llm import golay, queries, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def reference_fingerprint_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )


def reference_components(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    group_by_fingerprint = {
        value: group
        for group in reference_fingerprint_groups(fingerprints.values(), 2)
        for value in group
    }
    min_doc_ids = {}
    for doc_id, value in sorted(fingerprints.items()):
        min_doc_ids.setdefault(group_by_fingerprint.get(value, value), doc_id)
    return [
        (doc_id, value, min_doc_ids[group_by_fingerprint.get(value, value)])
        for doc_id, value in fingerprints.items()
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(value, num_bits, rng):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def test_words_within_two_bits_share_a_codeword_index():
    words = np.arange(2048) | 0b1011_0010_0111 << 11
    indices, index_counts = golay.nearby_indices(words)
    assert np.bincount(index_counts).tolist() == [0, 277, 0, 0, 0, 0, 1771]
    for mask in golay.flip_masks(23, 2):
        # Unused slots in each row are padded with the row's first index.
        flipped_indices, _ = golay.nearby_indices(words ^ mask)
        assert (
            (indices[:, :, None] == flipped_indices[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_hamming_distance_share_a_bucket_key(distance):
    rng = random.Random(distance)
    originals = [to_signed_int64(rng.getrandbits(64)) for _ in range(1500)]
    variants = [
        flip_random_bits(value, max(distance - i % 2, 0), rng)
        for i, value in enumerate(originals)
    ]
    keys = defaultdict(set)
    for batch in simhash._keys(
        [pa.record_batch({"fingerprint": originals + variants})], distance
    ):
        for key, value in zip(*batch.to_pydict().values()):
            keys[value].add(key)
    assert all(
        keys[original] & keys[variant] for original, variant in zip(originals, variants)
    )
    assert not any(
        keys[original] & keys[unrelated]
        for original, unrelated in zip(originals, originals[1:])
    )


@pytest.mark.parametrize(
    "distance, paired_bucket_size", [(2, 16), (2, 1), (3, 2), (1, 1)]
)
def test_similarity_edges_form_same_components_as_reference(
    strained, distance, paired_bucket_size
):
    rng = random.Random(7)
    fingerprints = []
    for size, radius in [(150, 2), (60, 4), (5, 3), (3, 2), (1, 0)]:
        center = rng.getrandbits(64)
        fingerprints += [
            flip_random_bits(center, rng.randint(0, radius), rng) for _ in range(size)
        ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance, rng))
    fingerprints_df = strained.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges_df = simhash.find_similarity_edges(
        fingerprints_df, distance, paired_bucket_size
    )
    assert reference_connected_components(
        collect_rows(edges_df)
    ) == reference_fingerprint_groups(fingerprints, distance)


def test_groups_match_reference_on_edge_cases_and_many_near_duplicates(strained):
    words = generate_text(600, 1).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 600, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo ",
        "É b c",
        "é b c",
        generate_text(60_000, 2),
        *near_duplicates,
        *["same text"] * 50,
    ]
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(strained, texts))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(actual, reference_components(list(enumerate(texts))))
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(50, seed) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    assert_same_rows(
        simhash.drop_near_duplicates(create_documents_df(spark, rows)),
        [(5, first), (5, second), (None, third)],
    )


def test_query_matches_reference_on_sample_data(spark, data_root):
    expected = reference_components(
        read_sample_rows(data_root, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicates(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )

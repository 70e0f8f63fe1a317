"""SimHash near-duplicate detection, using Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments, with one blocking key layout for every way the differing bits
can be distributed across them. In a layout, a segment with no bit errors contributes all its bits, and one with
errors contributes the indices of nearby codewords. This gives no false negatives, and at Hamming distance 2 keys
have at least 45 bits, versus 21 for one exact segment. Unrelated fingerprints rarely collide, even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from tillhouse.llm import golay
from tillhouse.llm.batches import make_arrow_udf, concat_ranges
from tillhouse.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    select_documents,
    text_or_empty,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, materialize_for_join, repartition_by_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_PAIRWISE_BUCKET_SIZE = 16

_SEED = 42
# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SLICE_BYTES = 4 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms one shingle; null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_arrow_udf(fingerprint_batch, "bigint", _SLICE_BYTES)(
        coalesce(text.cast("binary"), lit(b""))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each document.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest ID (nulls last). That document is marked ``kept``, as are any exact
    duplicates of its row. Texts with no words are grouped like any other. Empty input returns no rows, and other
    columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            *doc_key_columns(),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_similarity_edges(fingerprints.select("fingerprint"), max_distance)
    )
    with_root = lookup_join(
        fingerprints, components.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    rank = struct(isnull("doc_id").alias("no_id"), *DOC_KEY).alias("rank")
    ranked = materialize(
        with_root.select(
            *fingerprints.columns, coalesce("root", "fingerprint").alias("root"), rank
        )
    )
    with_min_rank = lookup_join(
        ranked, ranked.groupBy("root").agg(F.min("rank").alias("best")), ["root"]
    )
    return with_min_rank.selectExpr(
        *fingerprints.columns, "best.doc_id AS component_id", "rank = best AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged."""
    return select_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter("kept"),
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return enough edges between ``fingerprint`` values within ``max_distance`` bits to connect every such pair.

    Fingerprints are deduplicated and bucketed by blocking key. Buckets of at most ``max_pairwise_size`` are
    self-joined and verified. Members of larger buckets are connected through their Hamming midpoints instead,
    which is also exact and scales linearly with the number of members.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "the distance must be from 0 to 4 bits; beyond that, keys are too short to be selective"
        )
    distinct = repartition_by_key(
        fingerprints.select("fingerprint").distinct(), "fingerprint"
    )
    keyed = distinct.mapInArrow(
        lambda batches: _keys(batches, max_distance), "key bigint, fingerprint bigint"
    )
    shared_keys = materialize_for_join(
        keyed.groupBy("key").agg(count("*").alias("size")).filter("size > 1")
    )
    candidates = materialize(lookup_join(keyed, shared_keys, ["key"]))

    is_small_bucket = col("size") <= max_pairwise_size
    small_buckets = candidates.filter(is_small_bucket).select("key", "fingerprint")
    pairs = (
        small_buckets.join(small_buckets.toDF("key", "other"), "key")
        .filter("fingerprint < other")
        .drop("key")
    )
    midpoint_edges = _find_midpoint_edges(
        candidates.filter(~is_small_bucket).select("fingerprint").distinct(),
        max_distance,
    )
    return pairs.unionByName(midpoint_edges).filter(
        expr("bit_count(fingerprint ^ other)") <= max_distance
    )


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """For each midpoint, link the fingerprints within ``ceil(max_distance / 2)`` bits to the one nearest to it.

    Any two fingerprints within ``max_distance`` share a midpoint whose nearest fingerprint is close to both.
    The number of fingerprints per midpoint is bounded by the number of masks: 65 at distance 2.
    """
    masks = np.array(golay.flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    exploded = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    neighbors = sort_array(collect_list(struct(bit_count("mask"), "fingerprint")))[
        "fingerprint"
    ]
    groups = (
        exploded.groupBy(expr("fingerprint ^ mask"))
        .agg(neighbors.alias("around"))
        .filter("size(around) > 1")
    )
    return groups.selectExpr(
        "around[0] AS fingerprint", "explode(slice(around, 2, size(around))) AS other"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    error_distributions = product(range(max_distance + 1), repeat=len(_SEGMENTS))
    layouts = [errors for errors in error_distributions if sum(errors) == max_distance]
    for batch in batches:
        for layout_id, layout in enumerate(layouts):
            hashes = batch["fingerprint"].to_numpy()
            keys = np.full(len(hashes), layout_id)
            for (offset, width), errors in zip(_SEGMENTS, layout):
                subkeys, counts, bits = _segment_keys(
                    (hashes >> offset) & ((1 << width) - 1), width, errors
                )
                rows = np.repeat(np.arange(len(hashes)), counts)
                keys = (keys[rows] << bits) | subkeys[
                    rows, concat_ranges(np.zeros_like(hashes), counts)
                ]
                hashes = hashes[rows]
            yield pa.record_batch({"key": keys, "fingerprint": hashes})


def _segment_keys(
    segments: np.ndarray, width: int, errors: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-segment subkeys, valid subkey counts and the bit width. Segments within ``errors`` bits share a subkey."""
    ones = np.ones(len(segments), np.int64)
    if errors == 0:
        return segments[:, None], ones, width
    if errors > 2:
        return np.zeros_like(segments)[:, None], ones, 0
    indices, counts = golay.nearby_indices(segments)
    if errors == 1:
        # Segments one bit apart have opposite parity, so only the odd-parity one needs to probe nearby codewords.
        counts = np.where(np.bitwise_count(segments) % 2, counts, ones)
    return indices, counts, golay.INDEX_BITS

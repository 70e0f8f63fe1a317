"""Benchmark decontamination: find documents that contain a benchmark item within an edit distance threshold.

Items are indexed in blocks of bounded size, and each block is sent to the tasks that scan the corpus, so no
document text is shuffled. Items of similar length form a size class. Every window of that length is embedded
with the class's CGK walks, unless it shares too few n-grams with the block to possibly match. A window that
shares a hash key with an item is then verified against the full item by exact edit distance.

Walks diverge over long sequences, so a long item is indexed as several segments. If the full item matches, at
least one segment matches within the same edit ratio, and that segment triggers verification of the full item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.llm import cgk
from tillhouse.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    iter_slices,
)
from tillhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    doc_key_columns,
    text_or_empty,
    join_findings,
    exclude_documents,
)
from tillhouse.session import materialize

# Token ID for out-of-vocabulary words. IDs for the block's vocabulary start after it.
_FOREIGN = cgk.END + 1
_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_PIECE_WORDS = 80
# Segment lengths within a size class differ by less than this factor.
_CLASS_RATIO = 1.2
_RECALL_TRIALS = 512
_GRAM_MIX = np.uint32(0x9E3779B1)
_SLICE_BYTES = 4 << 20
# Maximum cells in a matrix with one row per window. Limits how many windows are processed at once.
_MATRIX_CELLS = 1 << 20


class SearchConfig(NamedTuple):
    """Match threshold and tuning parameters for the contamination search.

    Attributes:
        edit_share: Fraction of an item's words that may be inserted, deleted or substituted. Must be below 0.5.
        recall: Target recall. Walks are added until it is reached on synthetic copies with the maximum allowed
            edits. Recall is higher for copies with fewer edits, and exact copies are always found.
        key_coordinates: Higher values make keys more selective, for very large benchmarks, but need more walks.
        block_bytes: Approximate size of the item text indexed at once. Each block costs one corpus scan.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    key_coordinates: int = 3
    block_bytes: int = 8 << 20
    seed: int = 0

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts * self.edit_share).round(6).astype(int)


class _TokenizedTexts(NamedTuple):
    """A flat array of token IDs for several texts, with the offset of each text."""

    symbols: np.ndarray
    offsets: np.ndarray

    def stretch(self, text: int, start: int = 0, end: float = math.inf) -> np.ndarray:
        """Return the tokens between two positions of the flat array, clipped to the given text."""
        return self.symbols[
            max(start, self.offsets[text]) : min(end, self.offsets[text + 1])
        ]

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return ``length`` tokens from each start, padding positions outside its text with ``cgk.END``."""
        positions = starts[:, None] + np.arange(length)
        in_bounds = (positions >= self.offsets[text_indices, None]) & (
            positions < self.offsets[text_indices + 1, None]
        )
        return np.where(
            in_bounds, self.symbols.take(positions, mode="clip"), np.uint32(cgk.END)
        )


class _SizeClass(NamedTuple):
    # Per segment: its source item, its tokens and its maximum edit distance.
    items: np.ndarray
    patterns: np.ndarray
    allowed_edits: np.ndarray
    window: int
    # A match shares at least ``fewest_grams`` n-grams of ``gram`` words with its segment.
    gram: int
    fewest_grams: int
    # Per walk: the segments' keys in ascending order, and the row of ``patterns`` for each key.
    tables: list[tuple[cgk.Walk, np.ndarray, np.ndarray]]


class _BenchmarkIndex(NamedTuple):
    item_ids: pa.Array
    item_words: _TokenizedTexts
    allowed_edits: np.ndarray
    vocabulary: pa.Array
    classes: list[_SizeClass]
    # Hashes of the items' n-grams, keyed by n.
    grams: dict[int, np.ndarray]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and ``edits`` for each benchmark item found in a document.

    ``benchmark`` must have ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so case,
    whitespace and punctuation are ignored; each Chinese or Japanese character is one word. Matches never span
    documents. Documents and items whose text is null or has no words never match. Duplicate documents produce
    duplicate rows, while items are deduplicated. IDs may be null, and other columns are ignored.
    """
    if not (0 <= config.edit_share < 0.5 and 0 < config.recall < 1):
        raise ValueError(
            "the edit share must be below one half, and the recall between 0 and 1"
        )
    text = make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select(col("item_id").cast("long"), text).distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // config.block_bytes + 1

    def scan_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _build_index(block_items.toArrow().sort_by("text"), config)
        schema = f"{DOC_KEY_DDL}, item_id bigint, edits int"
        return materialize(
            docs.select(*doc_key_columns(), text).mapInArrow(
                partial(_scan_for_leaks, index=index), schema
            )
        )

    return reduce(DataFrame.unionByName, map(scan_block, range(num_blocks)))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and their ``fewest_edits``."""
    aggregations = sort_array(collect_set("item_id")).alias("item_ids"), F.min(
        "edits"
    ).alias("fewest_edits")
    leaks = find_leaks(docs, benchmark, config).groupBy(*DOC_KEY).agg(*aggregations)
    return join_findings(docs.select("doc_id", "text"), leaks, "left").selectExpr(
        "doc_id",
        "fewest_edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _build_index(items: pa.Table, config: SearchConfig) -> _BenchmarkIndex:
    words, offsets = _split_words(items["text"].combine_chunks())
    vocabulary = words.unique()
    tokens = _encode_words(words, vocabulary)
    lengths = np.diff(offsets)

    counts = -(-lengths // _PIECE_WORDS)
    item_idx = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[item_idx]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[item_idx]
        // counts[item_idx]
    )
    segments = _TokenizedTexts(tokens, np.append(starts, len(tokens)))

    class_ids = (np.log(np.diff(segments.offsets)) / math.log(_CLASS_RATIO)).astype(int)
    class_members = (
        np.flatnonzero(class_ids == class_id) for class_id in np.unique(class_ids)
    )
    rng = np.random.default_rng(config.seed)
    classes = [
        _build_size_class(segments, members, item_idx[members], config, rng)
        for members in class_members
    ]
    ngrams = {
        n: np.unique(_hash_ngrams(tokens, n))
        for n in {size_class.gram for size_class in classes}
    }
    item_ids = items["item_id"].combine_chunks()
    return _BenchmarkIndex(
        item_ids,
        _TokenizedTexts(tokens, offsets),
        config.allowed_edits(lengths),
        vocabulary,
        classes,
        ngrams,
    )


def _build_size_class(
    segments: _TokenizedTexts,
    members: np.ndarray,
    items: np.ndarray,
    config: SearchConfig,
    rng: np.random.Generator,
) -> _SizeClass:
    lengths = np.diff(segments.offsets)[members]
    max_edits = config.allowed_edits(lengths)
    patterns = segments.windows(members, segments.offsets[members], lengths.max())
    window = int(lengths.min())

    trial_rows = rng.integers(len(items), size=_RECALL_TRIALS)
    perturbed = np.array(
        [
            _apply_random_edits(patterns[row, : lengths[row]], max_edits[row], rng)[
                :window
            ]
            for row in trial_rows
        ]
    )
    tables = []
    for walk in cgk.sample_walks_for_recall(
        patterns[trial_rows, :window],
        perturbed,
        config.recall,
        config.key_coordinates,
        rng,
    ):
        keys = cgk.keys(patterns[:, :window], walk).ravel()
        order = np.argsort(keys)
        tables.append((walk, keys[order], (order % len(items)).astype(np.int32)))

    # A single edit changes at most n of the n-grams.
    min_shared_ngrams = {
        n: int((lengths - n + 1 - n * max_edits).min()) for n in (1, 2, 3)
    }
    n = max(n for n, count in min_shared_ngrams.items() if count > 0)
    return _SizeClass(
        items, patterns, max_edits, window, n, min_shared_ngrams[n], tables
    )


def _apply_random_edits(
    tokens: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random deletions, substitutions and insertions, padded with out-of-vocabulary tokens."""
    perturbed = tokens.tolist()
    positions = sorted(rng.permutation(len(perturbed))[:edits], reverse=True)
    for pos, edit_type in zip(positions, rng.integers(3, size=edits)):
        perturbed[pos : pos + 1] = [_FOREIGN, perturbed[pos]][:edit_type]
    return np.array(perturbed + [_FOREIGN] * edits, np.uint32)


def _scan_for_leaks(
    batches: Iterator[pa.RecordBatch], index: _BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    filters = {n: _HashFilter(hashes) for n, hashes in index.grams.items()}
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            words, offsets = _split_words(docs["text"])
            doc_tokens = _TokenizedTexts(
                _encode_words(words, index.vocabulary), offsets
            )
            hits = {
                n: hash_filter.find(_hash_ngrams(doc_tokens.symbols, n))
                for n, hash_filter in filters.items()
            }
            matches = [
                table
                for size_class in index.classes
                for table in _find_matches(
                    doc_tokens, hits[size_class.gram], size_class
                )
            ]
            if matches:
                doc_idx, item_idx, edits = _compute_item_distances(
                    pa.concat_tables(matches), doc_tokens, index
                )
                leaks = (
                    docs.select(DOC_KEY)
                    .take(doc_idx)
                    .append_column("item_id", index.item_ids.take(item_idx))
                )
                yield leaks.append_column("edits", pa.array(edits)).filter(
                    edits <= index.allowed_edits[item_idx]
                )


def _compute_item_distances(
    matches: pa.Table, doc_tokens: _TokenizedTexts, index: _BenchmarkIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, item index and full-item edit distance for each pair with a matching segment."""
    summary = matches.group_by(["doc", "item"], use_threads=False)
    summary = summary.aggregate([("edits", "min"), ("start", "min"), ("start", "max")])
    columns = "doc", "item", "edits_min", "start_min", "start_max"
    doc_idx, item_idx, edits, min_starts, max_starts = (
        summary[name].to_numpy().copy() for name in columns
    )
    for i in np.flatnonzero(np.diff(index.item_words.offsets)[item_idx] > _PIECE_WORDS):
        pattern = index.item_words.stretch(item_idx[i])
        context = doc_tokens.stretch(
            doc_idx[i],
            min_starts[i] - 2 * len(pattern),
            max_starts[i] + 2 * len(pattern),
        )
        edits[i] = cgk.long_substring_distance(pattern, context)
    return doc_idx, item_idx, edits


def _find_matches(
    doc_tokens: _TokenizedTexts, ngram_positions: np.ndarray, size_class: _SizeClass
) -> Iterator[pa.Table]:
    """Yield ``doc``, ``start``, ``item`` and ``edits`` of verified segments, given where the block's n-grams occur."""
    max_edits = int(size_class.allowed_edits.max())
    max_length = size_class.patterns.shape[1]
    width = max_length + 3 * max_edits
    for starts in _iter_chunks(
        _find_dense_starts(
            ngram_positions, size_class.fewest_grams, max_length + max_edits
        ),
        width,
    ):
        window_docs = find_segment_indices(doc_tokens.offsets, starts)
        candidates = _generate_candidates(
            doc_tokens.windows(window_docs, starts, size_class.window), size_class
        )
        for pairs in chain.from_iterable(
            _iter_chunks(batch, width) for batch in candidates
        ):
            doc_idx = window_docs[pairs[:, 0]]
            start = starts[pairs[:, 0]]
            segment_idx = pairs[:, 1]
            edits = cgk.substring_distances(
                size_class.patterns[segment_idx],
                doc_tokens.windows(doc_idx, start - max_edits, width),
            )
            scored_pairs = pa.table(
                {
                    "doc": doc_idx,
                    "start": start,
                    "item": size_class.items[segment_idx],
                    "edits": edits,
                }
            )
            yield scored_pairs.filter(edits <= size_class.allowed_edits[segment_idx])


def _find_dense_starts(
    marks: np.ndarray, min_count: int, window_size: int
) -> np.ndarray:
    """Return the start of every window that contains at least ``min_count`` of the ascending positions ``marks``."""
    last_hits = marks[min_count - 1 :]
    max_starts = marks[: len(last_hits)]
    min_starts = (
        np.maximum(last_hits - window_size, np.concatenate([[-1], max_starts])[:-1]) + 1
    )
    return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))


def _generate_candidates(
    windows: np.ndarray, size_class: _SizeClass, window_offset: int = 0
) -> Iterator[np.ndarray]:
    """Yield (window, segment) index pairs that share a key, recursively halving batches with too many pairs."""
    num_segments = len(size_class.patterns)
    pairs = np.zeros(0, np.int64)
    for walk, segment_keys, segment_idx in size_class.tables:
        keys = cgk.keys(windows, walk).ravel()
        left = np.searchsorted(segment_keys, keys)
        hits = np.flatnonzero(segment_keys.take(left, mode="clip") == keys)
        counts = np.searchsorted(segment_keys, keys[hits], side="right") - left[hits]
        if len(pairs) + counts.sum() > _MATRIX_CELLS and (mid := len(windows) // 2):
            yield from _generate_candidates(windows[:mid], size_class, window_offset)
            yield from _generate_candidates(
                windows[mid:], size_class, window_offset + mid
            )
            return
        window_idx = np.repeat(window_offset + hits % len(windows), counts)
        pairs = np.sort(
            np.append(
                pairs,
                window_idx * num_segments
                + segment_idx[concat_ranges(left[hits], counts)],
            )
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    yield np.column_stack(np.divmod(pairs, num_segments))


def _iter_chunks(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    chunk_size = _MATRIX_CELLS // width + 1
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


class _HashFilter:
    """Approximate membership filter for 32-bit hashes, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray):
        bits = min(len(hashes).bit_length() + 8, 26)
        self._shift = 32 - bits
        self._table = np.zeros(1 << bits, bool)
        self._table[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._table[hashes >> self._shift])


def _hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(tokens) - n + 1, 0), np.uint32)
    for offset in range(n):
        hashes = (hashes + tokens[offset : offset + len(hashes)]) * _GRAM_MIX
    return hashes


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of words with the offset of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]",
        r" \1 ",
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(normalized, "", " "))
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + _FOREIGN + 1
    ).astype(np.uint32)

"""Exact substring deduplication, using a suffix sort whose depth is limited to the minimum match length.

The sort is an MSD radix sort. Its first digit is the window's anchor (minimizer hash), which serves as the
partition key. Consecutive windows that share an anchor form a run and are shuffled as one substring. Runs whose
anchor occurs only once are pruned before their text is shuffled. The rest are sorted by content within each
task, so hashes are used only for partitioning and collisions cannot cause false matches.

Skewed anchors, such as those from boilerplate in a third of the corpus, are salted across several sort groups.
Each group emits its duplicates and passes one copy of each distinct window to the next level, where longer
n-grams partition them more finely. Eventually the n-gram spans the window, leaving only equal windows to merge.

Window size is measured in bytes or words. Both use the same sort, and spans are always reported in bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm import suffixes
from tillhouse.llm.batches import (
    binary_array,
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
)
from tillhouse.llm.units import ByteUnits, Unit, WordUnits
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, shuffle_partitions, materialize_for_join

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_WINDOWS = 1024

# Target text size per sort group. Sorting uses about 60 times this much memory.
_SORT_BYTES = 1 << 20
_SLICE_BYTES = 4 << 20
_FEWEST_PART_RUNS = 8

_SPAN_DDL = f"{DOC_KEY_DDL}, start bigint, length bigint"
_RUN_DDL = f"{_SPAN_DDL}, anchor bigint, recurs boolean"
_SPANS_DDL = "array<struct<start: bigint, end: bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, merged ``removed`` spans and ``kept`` bytes.

    A UTF-8 byte is removed if it is part of a substring of ``window`` bytes that also occurs at another position,
    in the same document or any other. All occurrences are removed, including the first, and duplicate rows count
    as occurrences. ``kept`` is binary because a span may end mid-character. Null text is treated as empty, and texts
    shorter than the window are unchanged. IDs may be null, empty input returns no rows, and other columns are ignored.

    A passage of many short words may be smaller than the byte window. Setting ``passage_words`` adds a ``passages``
    column with the merged spans of duplicate sequences of that many words, ignoring differences in the ASCII
    whitespace between them. These spans are informational and do not affect ``removed`` or ``kept``.

    ``bucket_windows`` times the window size is the byte budget per anchor in a sort group. It does not affect results.
    """
    span_dfs = {"removed": find_repeated_spans(docs, window, bucket_windows)}
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_DDL}, kept binary"
    if passage_words is not None:
        span_dfs["passages"] = find_repeated_spans(
            docs, passage_words, bucket_windows, WordUnits
        )
        schema += f", passages {_SPANS_DDL}"
    span = struct("start", "length")
    spans = union_all(
        [df.select(*DOC_KEY, span.alias(name)) for name, df in span_dfs.items()],
        allow_missing=True,
    )
    spans = materialize_for_join(
        spans.groupBy(*DOC_KEY).agg(
            *(sort_array(collect_set(name)).alias(name) for name in span_dfs)
        )
    )
    docs_with_spans = join_findings(docs.select("doc_id", "text"), spans, "left")
    texts = docs_with_spans.select(
        doc_key_columns()[0], text_or_empty().cast("binary").alias("text"), *span_dfs
    )
    return texts.mapInArrow(_remove_spans, schema)


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    unit: Unit = ByteUnits,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``length`` for spans covering exactly the duplicated text.

    Spans may overlap. Each duplicate is at least ``window`` units long; ``unit`` is ``ByteUnits`` or ``WordUnits``.
    """
    if window < unit.SHORTEST_WINDOW or bucket_windows < 2:
        raise ValueError(
            "a window has at least one byte or two words, and a bucket at least two windows"
        )
    texts = docs.select(
        *doc_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    runs = materialize(
        texts.mapInArrow(partial(_find_runs, window=window, unit=unit), _RUN_DDL)
    )
    spans = runs.drop("anchor", "recurs").limit(0)
    for level in count():
        shared_anchors = materialize(
            _find_shared_anchors(runs, bucket_windows * window)
        )
        total_bytes = shared_anchors.agg(F.sum("bytes")).first()[0]
        if not total_bytes:
            return spans
        candidates = lookup_join(runs, shared_anchors.drop("bytes"), ["anchor"]).drop(
            "recurs"
        )
        candidates = _with_text(candidates, docs) if level == 0 else candidates
        groups = _dealt(candidates, total_bytes).groupBy("task", "sort")
        result = materialize(
            groups.applyInArrow(
                _make_run_sorter(window, unit, level), f"{_RUN_DDL}, text binary"
            )
        )
        spans = spans.unionByName(result.filter("anchor IS NULL").select(spans.columns))
        runs = result.filter("anchor IS NOT NULL")


def _find_shared_anchors(runs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return anchors that may have duplicate windows, with their total ``bytes`` and salt bucket count (``parts``)."""
    is_shared = (F.count("*") > 1) | bool_or("recurs")
    # Cap the bucket count: one window of long words can overflow a bucket, but runs must share buckets to converge.
    num_salts = ceil(
        least(F.sum("length") / bucket_bytes, F.count("*") / _FEWEST_PART_RUNS)
    ).alias("parts")
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("length").alias("bytes"), num_salts, is_shared.alias("is_shared")
    )
    return anchor_stats.filter("is_shared").drop("is_shared")


def _with_text(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each run's substring as ``text``. Runs are grouped before the join so each document is sent only once."""
    runs_by_doc = runs.groupBy(*DOC_KEY).agg(
        collect_set(struct(*runs.drop(*DOC_KEY).columns)).alias("runs")
    )
    docs_with_runs = join_findings(docs.select("doc_id", "text"), runs_by_doc, "inner")
    texts = docs_with_runs.select(
        *doc_key_columns(), "runs", col("text").cast("binary")
    )
    enriched = transform(
        "runs",
        lambda run: run.withField(
            "text", substring("text", run.start + 1, run["length"])
        ),
    )
    return texts.select(*DOC_KEY, inline(enriched))


def _dealt(runs: DataFrame, total_bytes: int) -> DataFrame:
    """Hash salted anchors into ``sort`` groups and repartition so each ``task`` gets the same number of groups."""
    num_partitions = shuffle_partitions(runs.sparkSession)
    num_groups = num_partitions * math.ceil(total_bytes / _SORT_BYTES / num_partitions)
    salt = pmod(xxhash64(*DOC_KEY, "start", spark_partition_id()), "parts")
    salted = runs.withColumn("sort", pmod(xxhash64("anchor", salt), lit(num_groups)))
    return salted.withColumn(
        "task", expr(f"int(sort % {num_partitions})")
    ).repartitionById(num_partitions, "task")


def _anchors_for_level(window: int, level: int) -> suffixes.Anchors:
    """Build a level's anchors. N-grams start at a quarter of the window, and the gap shrinks eightfold per level."""
    return suffixes.Anchors(window, window - 3 * window // 4 // 8**level, seed=level)


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, unit: Unit
) -> Iterator[pa.RecordBatch]:
    anchors = _anchors_for_level(window, level=0)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            units = unit(docs["text"])
            runs = anchors.runs(
                units.hashes,
                units.offsets,
                suffixes.windows_within(units.offsets, window),
            )
            doc_idx = find_segment_indices(units.offsets, runs.starts)
            starts, lengths = units.in_bytes(runs.starts, runs.lengths)
            columns = {name: docs[name].take(doc_idx) for name in DOC_KEY} | {
                "start": starts - units.byte_offsets[doc_idx]
            }
            yield pa.record_batch(
                columns
                | {"length": lengths, "anchor": runs.anchors, "recurs": runs.recurs}
            )


def _make_run_sorter(window: int, unit: Unit, level: int):
    return lambda runs: _sort_runs(runs, window, unit, level)


def _sort_runs(runs: pa.Table, window: int, unit: Unit, level: int) -> pa.Table:
    """Return duplicate spans (null ``anchor``) and runs to process at the next level (non-null ``anchor``)."""
    runs = runs.sort_by("anchor")
    # Identical runs are duplicates in full, so only one representative needs to be sorted.
    text_codes = runs["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_codes, return_index=True, return_counts=True
    )
    full_spans = runs.select([*DOC_KEY, "start", "length"]).filter(
        counts[text_codes] > 1
    )
    runs = runs.take(first_indices)

    units = unit(runs["text"].combine_chunks())
    offsets = units.offsets
    window_mask = suffixes.windows_within(offsets, window)
    buckets = np.repeat(runs["anchor"].to_numpy(), np.diff(offsets) - window + 1)
    duplicates, is_group_start = suffixes.group_equal_prefixes(
        units.codes, np.flatnonzero(window_mask), buckets, window
    )

    def build_span_columns(starts: np.ndarray, lengths: np.ndarray) -> dict:
        run_idx = find_segment_indices(offsets, starts)
        starts, lengths = units.in_bytes(starts, lengths)
        columns = {
            "start": runs["start"].to_numpy()[run_idx]
            + starts
            - units.byte_offsets[run_idx],
            "length": lengths,
        }
        return {name: runs[name].take(run_idx) for name in DOC_KEY} | columns

    is_duplicate = np.zeros_like(window_mask)
    is_duplicate[duplicates] = True
    partial_spans = pa.table(
        build_span_columns(*suffixes.covered_spans(is_duplicate, offsets, window))
    )

    is_unresolved = window_mask & np.repeat(
        runs["parts"].to_numpy() > 1, np.diff(offsets)
    )
    is_unresolved[duplicates[~is_group_start]] = False
    next_runs = _anchors_for_level(window, level + 1).runs(
        units.hashes, offsets, is_unresolved
    )
    starts, lengths = units.in_bytes(next_runs.starts, next_runs.lengths)
    text = binary_array(
        units.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    next_run_columns = build_span_columns(next_runs.starts, next_runs.lengths)
    next_run_columns |= {
        "anchor": next_runs.anchors,
        "recurs": next_runs.recurs,
        "text": text,
    }
    return pa.concat_tables(
        [pa.table(next_run_columns), full_spans, partial_spans],
        promote_options="default",
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            texts = docs["text"].to_pylist()
            removed = [
                _merge_spans(spans or []) for spans in docs["removed"].to_pylist()
            ]
            columns = {
                "doc_id": docs["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, _SPANS_TYPE),
                "kept": pa.array(
                    map(_bytes_outside_spans, texts, removed), pa.binary()
                ),
            }
            if "passages" in docs.schema.names:
                passages = [
                    _merge_spans(spans or []) for spans in docs["passages"].to_pylist()
                ]
                columns["passages"] = pa.array(passages, _SPANS_TYPE)
            yield pa.record_batch(columns)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into ``(start, end)`` intervals. The input must be sorted by start."""
    merged = []
    for span in spans:
        start = span["start"]
        end = span["start"] + span["length"]
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

"""Duplicate window detection in byte arrays: minimizers (anchors) for bucketing, and a radix sort for exact matching.

A window is a fixed-length prefix of a suffix. Sets of windows are stored as boolean masks over start positions.
Wider integers, such as word codes, can be used instead of bytes. Positions and lengths then count those elements.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_DIGIT_BYTES = 8
# Number of windows per block when computing anchors. Bounds both memory use and run length.
_BLOCK_WINDOWS = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run can contain the same window twice only if ``recurs`` is set."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


class Anchors:
    """Computes each window's anchor (minimizer): the minimum hash of its substrings of ``ngram_size`` bytes.

    Equal windows always share an anchor, and adjacent windows usually do. Shorter n-grams produce longer runs.
    """

    def __init__(self, window: int, ngram_size: int, seed: int):
        self._window, self._gram = window, ngram_size
        base = int(np.random.default_rng(seed).integers(1 << 61)) * 8 + 5
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_BLOCK_WINDOWS + window, factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        self._inverse_powers *= np.uint64(base)

    def runs(
        self, data: np.ndarray, offsets: np.ndarray, window_mask: np.ndarray
    ) -> Runs:
        """Group the windows in ``window_mask`` into runs, without crossing the text boundaries in ``offsets``."""
        continues = _continuation_mask(window_mask, offsets)
        results = [
            Runs(
                *(np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.int64, bool))
            )
        ]
        for start in range(0, len(data) - self._window + 1, _BLOCK_WINDOWS):
            block = data[start : start + _BLOCK_WINDOWS + self._window - 1]
            mask = window_mask[start : start + len(block) - self._window + 1]
            if mask.any():
                results.append(
                    self._block_runs(
                        block, mask, continues[start + 1 : start + len(mask)], start
                    )
                )
        return Runs(*map(np.concatenate, zip(*results)))

    def _block_runs(
        self, block: np.ndarray, mask: np.ndarray, continues: np.ndarray, offset: int
    ) -> Runs:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverse_powers[: len(hashes)]
        anchors = _sliding_minimum(hashes, self._window - self._gram + 1)

        same_run = continues & (anchors[:-1] == anchors[1:])
        starts = np.flatnonzero(mask & ~np.append(False, same_run))
        last_indices = np.flatnonzero(mask & ~np.append(same_run, False))
        # If the anchor is unchanged after the minimum n-gram leaves the window, the run contains that n-gram twice.
        recurrences = np.flatnonzero(
            same_run & (hashes[: len(same_run)] == anchors[:-1])
        )
        recurs = np.searchsorted(recurrences, last_indices) > np.searchsorted(
            recurrences, starts
        )
        return Runs(
            starts + offset,
            last_indices - starts + self._window,
            anchors[starts].view(np.int64),
            recurs,
        )


def windows_within(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the windows that fit entirely within one of the texts delimited by ``offsets``."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - window + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )


def covered_spans(
    window_mask: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive windows within each text into spans, and return their starts and lengths in bytes."""
    continues = _continuation_mask(window_mask, offsets)
    starts = np.flatnonzero(window_mask & ~continues[:-1])
    last_indices = np.flatnonzero(window_mask & ~continues[1:])
    return starts, last_indices - starts + window


def group_equal_prefixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes in each bucket by their first ``depth`` bytes using an MSD radix sort.

    Suffixes in the same bucket must be contiguous. Each pass reads one eight-byte digit, sorts the groups in
    which it varies, and drops singleton groups. Returns the start positions of the remaining suffixes in sorted
    order, and a mask marking the first of each group. These are exactly the duplicate windows.
    """
    step = _DIGIT_BYTES // data.itemsize
    padded = np.append(data, np.zeros(step, data.dtype))
    all_digits = np.ndarray(len(data), ">u8", padded, strides=(data.itemsize,)).astype(
        np.uint64
    )
    starts, is_group_start = (
        starts.copy(),
        np.append(True, buckets[1:] != buckets[:-1])[: len(starts)],
    )
    for offset in range(0, depth, step):
        digits = all_digits[offset:][starts] >> np.uint64(
            8 * data.itemsize * max(offset + step - depth, 0)
        )
        bounds = np.flatnonzero(np.append(is_group_start, True))
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        needs_sort = np.zeros(len(bounds) - 1, bool)
        needs_sort[np.searchsorted(bounds, mismatches, side="right") - 1] = True

        sizes = np.diff(bounds)
        indices = np.flatnonzero(np.repeat(needs_sort, sizes))
        order = indices[
            np.lexsort(
                (digits[indices], np.repeat(bounds[:-1][needs_sort], sizes[needs_sort]))
            )
        ]
        starts[indices], digits[indices] = starts[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]

        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[has_match]
        is_group_start = is_group_start[has_match]
    return starts, is_group_start


def _continuation_mask(window_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the window starts that immediately follow another window start in the same text."""
    continues = np.append(False, window_mask) & np.append(window_mask, False)
    continues[offsets] = False
    return continues


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

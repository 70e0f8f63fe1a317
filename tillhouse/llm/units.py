"""Tokenization of texts into the units used to measure passage length: bytes or words.

Both classes flatten the units of all their texts into one sequence, with ``offsets`` marking the text boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import binary_array, flatten_bytes, lengths_to_offsets


class ByteUnits:
    """Byte-level units. Each byte's value serves as both its code and its hash."""

    SHORTEST_WINDOW = 1

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)
        self.byte_offsets, self.codes, self.hashes = self.offsets, self.data, self.data

    def in_bytes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, lengths


class WordUnits:
    """Word-level units, split on ASCII whitespace.

    ``codes`` identify words uniquely, but only within this batch of texts. ``hashes`` are consistent across tasks.
    """

    # Adjacent windows must overlap so that the whitespace between words is covered.
    SHORTEST_WINDOW = 2

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        same_word = np.append(False, in_word) & np.append(in_word, False)
        same_word[self.byte_offsets] = False
        self._starts = np.flatnonzero(in_word & ~same_word[:-1])
        self._ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self.byte_offsets)

        words = binary_array(
            self.data[in_word], lengths_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        self.codes = words.indices.to_numpy()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def in_bytes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte offsets and lengths in ``data``, including the whitespace between words."""
        return (
            self._starts[starts],
            self._ends[starts + lengths - 1] - self._starts[starts],
        )


Unit = type[ByteUnits] | type[WordUnits]

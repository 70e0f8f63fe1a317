"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 23-bit codewords, each with a 12-bit index.

Every word decodes to the unique codeword within Hamming distance 3. Decoding a word and its 23 neighbors
gives one index, or six if the word lies on the boundary of its codeword's Hamming sphere. Two words within
Hamming distance 2 share a neighbor, and therefore an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_MAX_INDICES = 6


def flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all ``num_bits``-bit masks with at most ``max_flips`` bits set, in order of increasing Hamming weight."""
    return [
        sum(1 << bit for bit in set_bits)
        for count in range(max_flips + 1)
        for set_bits in combinations(range(num_bits), count)
    ]


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's padded row of nearby codeword indices (its own first) and the number of valid entries."""
    syndromes = _syndromes(words)
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[syndromes], _INDEX_COUNTS[
        syndromes
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = np.where(
            words & (1 << (shift + _CHECK_BITS)),
            words ^ (_GENERATOR_POLYNOMIAL << shift),
            words,
        )
    return words


def _corrections_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """Return, per syndrome, the XOR masks from a word's index bits to each nearby codeword's, and their count."""
    errors = np.array(flip_masks(WORD_BITS, 3))
    flips = np.array(flip_masks(WORD_BITS, 1))
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    corrections = (
        flips ^ error_by_syndrome[_syndromes(error_by_syndrome[:, None] ^ flips)]
    ) >> _CHECK_BITS
    distinct = [list(dict.fromkeys(row)) for row in corrections.tolist()]
    padded = [row + [0] * (_MAX_INDICES - len(row)) for row in distinct]
    return np.array(padded, np.int16), np.array([len(row) for row in distinct], np.int8)


_CORRECTIONS, _INDEX_COUNTS = _corrections_by_syndrome()

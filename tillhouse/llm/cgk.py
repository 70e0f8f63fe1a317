"""Edit-distance similarity search over passages, using the CGK embedding and locality-sensitive hashing (LSH).

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, then advances or stays based on a random bit derived from the step and the symbol. The walks over
two sequences resynchronize after an edit, so a small edit distance gives a small Hamming distance. A few sampled
coordinates of the embedding then form an LSH key, as in EmbedJoin (Zhang and Zhang, 2017).

Sequences are the rows of a matrix of unsigned 32-bit symbols, padded with ``END``.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

END = 0

_KEYS_PER_WALK = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Walk(NamedTuple):
    """The random parameters of one CGK embedding and its LSH keys."""

    multipliers: (
        np.ndarray
    )  # one per step; the walk advances if the top bit of multiplier * symbol is set
    coordinates: np.ndarray  # the step indices sampled by each key


def random_walk(
    length: int, coordinates_per_key: int, rng: np.random.Generator
) -> Walk:
    """Sample a walk for sequences of ``length`` symbols, with two steps per symbol (the expected number needed)."""
    num_steps = 2 * length
    coordinates = [
        rng.permutation(num_steps)[:coordinates_per_key] for _ in range(_KEYS_PER_WALK)
    ]
    return Walk(
        rng.integers(1 << 32, size=num_steps, dtype=np.uint32), np.array(coordinates)
    )


def embed(sequences: np.ndarray, walk: Walk) -> np.ndarray:
    """Return the CGK embeddings, indexed by step and sequence. The walk never advances past ``END``."""
    num_sequences, length = sequences.shape
    symbols = np.pad(sequences, ((0, 0), (0, 1)), constant_values=END).ravel()
    positions = np.arange(num_sequences) * (length + 1)
    embeddings = np.empty((len(walk.multipliers), num_sequences), np.uint32)
    for step, multiplier in enumerate(walk.multipliers):
        embeddings[step] = symbols[positions]
        positions += (embeddings[step] * multiplier) >> 31
    return embeddings


def keys(sequences: np.ndarray, walk: Walk) -> np.ndarray:
    """Hash the sampled coordinates into LSH keys, indexed by key and sequence."""
    embeddings = embed(sequences, walk)
    hashes = (
        np.arange(1, len(walk.coordinates) + 1, dtype=np.uint64)[:, None]
        * _HASH_MULTIPLIER
    )
    for steps in walk.coordinates.T:
        hashes = (hashes + embeddings[steps]) * _HASH_MULTIPLIER
    return hashes


def sample_walks_for_recall(
    originals: np.ndarray,
    edited: np.ndarray,
    recall: float,
    coordinates_per_key: int,
    rng: np.random.Generator,
) -> list[Walk]:
    """Sample walks until a fraction ``recall`` of the ``edited`` sequences share an LSH key with their originals."""
    walks, unmatched = [], np.arange(len(originals))
    while len(unmatched) > (1 - recall) * len(originals):
        walks.append(walk := random_walk(originals.shape[1], coordinates_per_key, rng))
        unmatched = unmatched[
            (keys(originals[unmatched], walk) != keys(edited[unmatched], walk)).all(
                axis=0
            )
        ]
    return walks


def substring_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return the exact minimum edit distance between each row's pattern and any substring of its text."""
    lengths = np.count_nonzero(patterns, axis=1)
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int32)
    for prefix_length, symbols in enumerate(patterns.T, start=1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (texts != symbols[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = prefix_length
        # An insertion costs one more than the cell to its left.
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_length] = costs[lengths == prefix_length].min(
            axis=1
        )
    return distances


def long_substring_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the substring edit distance for one pattern of any length.

    Uses Myers's bit-vector algorithm (1999) on Python's arbitrary-precision integers.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern.tolist()):
        symbol_masks[symbol] |= 1 << pos
    last_row = len(pattern) - 1
    row_mask = (1 << len(pattern)) - 1
    # Each cost column is stored as bit vectors of its positive and negative vertical deltas (vp, vn).
    # Likewise, hp and hn hold the horizontal deltas, and d0 marks the zero diagonal deltas.
    vp, vn = row_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text.tolist():
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = (vn | ~(d0 | vp)) & row_mask, d0 & vp
        distance += (hp >> last_row) - (hn >> last_row)
        min_distance = min(min_distance, distance)
        vp = ((hn << 1) | ~(d0 | (hp << 1))) & row_mask
        vn = d0 & (hp << 1) & row_mask
    return min_distance

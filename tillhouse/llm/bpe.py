"""Byte-level BPE: encode Arrow batches with the tokenizers library, and decode with the inverse byte mapping."""

from __future__ import annotations

import base64
import math
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    binary_array,
    flatten_bytes,
    map_column,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.documents import text_or_empty

# Byte-to-Unicode mapping: visible Latin-1 bytes map to themselves, and the rest to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_CHARACTER_OF = {byte: byte for byte in _VISIBLE_BYTES} | {
    byte: 256 + n for n, byte in enumerate(_OTHER_BYTES)
}
_BYTE_OF = {character: byte for byte, character in _CHARACTER_OF.items()}

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))

_TOKENS_DDL = "ids array<int>, starts array<int>, ends array<int>"
_SLICE_BYTES = 1 << 20
_SLICE_TOKENS = 1 << 18
_CHUNKS_PER_CALL = 512
_REMEMBERED_TOKENS = 1 << 21


def load_tokenizer(rank_file: str) -> Tokenizer:
    """Load a tokenizer from a tiktoken rank file, which has a base64 token and its rank on each line.

    The tokenizer uses the standard split pattern (contractions, letters, numbers, other symbols, whitespace),
    produces the same ids as tiktoken, and has no special tokens.
    """
    lines = map(bytes.split, Path(rank_file).read_bytes().strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merge_candidates = (
        _find_final_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        (_bytes_to_token_string(parts[0]), _bytes_to_token_string(parts[1]))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    vocabulary = {_bytes_to_token_string(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their ``starts`` and ``ends`` offsets, in code points.

    A token that contains part of a character spans the whole character. Null or empty text yields no tokens,
    and long text is not truncated. Rows are encoded independently, with no shuffle or deduplication. Other
    columns pass through unless named like an output column. ``tokenizer`` must come from ``load_tokenizer``.
    """
    return map_column(
        _with_valid_text(docs), "text", _Encoder(tokenizer), _TOKENS_DDL, _SLICE_BYTES
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """Replace a column of token ids with the decoded ``bytes`` and ``text``.

    A row's bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids start or end mid-character, ``text`` contains U+FFFD while ``bytes`` stays exact.
    A null list is treated as empty, and null or unknown ids decode to no bytes. Other columns pass through
    unless named like an output column.
    """
    token_bytes = _build_token_bytes(tokenizer)
    filled = encoded.withColumn(ids, coalesce(col(ids), array()))
    decoded = map_column(
        filled,
        ids,
        lambda id_lists: [_decode_token_ids(id_lists, token_bytes)],
        "bytes binary",
        _SLICE_TOKENS,
    )
    return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the output of ``encode`` plus the ``bytes`` that ``decode`` would produce from the ids.

    This uses one Python worker per task, whereas chaining the two functions would use two.
    """
    encoder = _Encoder(tokenizer)
    token_bytes = _build_token_bytes(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, starts, ends = encoder(texts)
        return [ids, starts, ends, _decode_token_ids(ids, token_bytes)]

    return map_column(
        _with_valid_text(docs),
        "text",
        encode_and_decode,
        f"{_TOKENS_DDL}, bytes binary",
        _SLICE_BYTES,
    )


def _with_valid_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", make_valid_utf8(text_or_empty()))


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes lookup table using the inverse byte mapping, with an empty last entry for unknown ids."""
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token_string, token_id in vocabulary.items():
        token_bytes[token_id] = token_string.translate(_BYTE_OF).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def _bytes_to_token_string(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER_OF)


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain. BPE always forms the token from this pair."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, math.inf), pos)
            for pos, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class _Encoder:
    """Splits texts into roughly word-sized chunks and caches the tokens of each distinct chunk.

    A chunk is tokenized once per task, and again only if the cache has filled up and been cleared.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.string())
        chunk_indices = chunks.indices.to_numpy()
        cache_indices = self._entries(distinct_chunks)[chunk_indices]

        token_counts = self._counts[cache_indices]
        ids, starts, ends = self._tokens[
            concat_ranges(lengths_to_offsets(self._counts)[cache_indices], token_counts)
        ].T
        char_offsets = lengths_to_offsets(
            pc.utf8_length(distinct_chunks).to_numpy()[chunk_indices]
        )
        chunk_starts = char_offsets[:-1] - np.repeat(
            char_offsets[first_chunks[:-1]], np.diff(first_chunks)
        )
        shift = np.repeat(chunk_starts.astype(np.int32), token_counts)
        list_offsets = lengths_to_offsets(token_counts)[first_chunks].astype(np.int32)
        return [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (ids, starts + shift, ends + shift)
        ]

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, tokenizing and caching any misses."""
        if len(self._tokens) > _REMEMBERED_TOKENS:
            self._forget()
        positions = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        batches = (
            misses[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self._tokens, self._counts = map(
            np.concatenate, zip((self._tokens, self._counts), *map(self._ask, batches))
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return cache_indices

    def _ask(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize chunks. Return each token's id and chunk-relative start and end, and each chunk's token count."""
        encoding = self._tokenizer.encode(chunks.to_pylist(), is_pretokenized=True)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int32).reshape(
            -1, 2
        )
        return np.column_stack([np.array(encoding.ids, np.int32), spans]), np.bincount(
            encoding.word_ids
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._tokens, self._counts = np.zeros((0, 3), np.int32), np.zeros(0, np.int64)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the split pattern always ends a match and splitting affects no other match."""
    is_letter = _IS_ASCII_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(
            np.where((ids < 0) | (ids >= len(token_bytes)), len(token_bytes) - 1, ids)
        )
    )
    return binary_array(
        data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
    )

"""Language identification: a GRU predicts language probabilities per byte, which are averaged per document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm import gru
from tillhouse.llm.batches import make_arrow_udf, flatten_bytes, concat_ranges
from tillhouse.llm.documents import text_or_empty

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 512
_TRAINING_LANES, _TRAINING_BYTES = 64, 48
# Inference batch size and length of the sequences a text is split into. This batch size keeps a step in CPU cache.
_LANES, _LANE_BYTES = 384, 128
_SLICE_BYTES = 4 << 20
# Lowercase A-Z, because the training sample has too little uppercase text to learn from.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: gru.Network


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8192,
    hidden_size: int = 16,
    steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on the ``text`` and ``lang`` of a sample of at most ``sample_size`` documents.

    The sample is stratified equally by language, and each distinct text contributes 512 characters from an
    offset derived from its hash, so the model is independent of row order and partitioning. Rows with a null
    ``lang`` or no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_training_data(docs, sample_size, seed).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), hidden_size, rng)
    if len(languages) > 1:
        batches = _training_batches(sample["excerpt"].combine_chunks(), labels, rng)
        gru.train(network, batches, np.linspace(0.04, 0.002, steps).tolist())
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``: the language with the highest mean probability over all of ``text``.

    The prediction is 'und' with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, with no shuffle or
    deduplication. Other columns pass through, except that existing ``lang_pred`` and ``score`` are overwritten.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        predict_udf = make_arrow_udf(
            lambda texts: _predict(texts, model),
            "lang_pred string, score double",
            _SLICE_BYTES,
        )
        text = text_or_empty()
        prediction = when(
            text.rlike(_LETTER), predict_udf(text.cast("binary"))
        ).otherwise(prediction)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``, preserving all columns.

    The default threshold accepts text split evenly between two languages. If the model has no languages,
    nothing can be scored, so only documents with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    scored_df = identify_language(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _sample_training_data(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    labeled_df = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    lang_counts = (
        labeled_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(sample_size + 1)
    )
    if len(lang_counts) > sample_size:
        raise ValueError(f"a sample of {sample_size} rows cannot hold every language")
    fractions = create_map(
        *(
            lit(x)
            for lang, count in lang_counts
            for x in (lang, sample_size / len(lang_counts) / count)
        )
    )

    uniform_hash = pmod(xxhash64("text", lit(seed)), lit(1 << 52)) / (1 << 52)
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1)))
        + 1
    )
    sampled_df = labeled_df.filter(
        uniform_hash < fractions.cast("map<string, double>")[col("lang")]
    )
    excerpts = sampled_df.select(
        "lang", substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt")
    )
    valid_excerpts = excerpts.filter(col("excerpt").rlike(_LETTER)).distinct()
    return valid_excerpts.orderBy(xxhash64("excerpt", "lang")).limit(sample_size)


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random excerpt slices indefinitely, sampling all languages with equal probability."""
    data, offsets = flatten_bytes(excerpts)
    weights = 1 / np.bincount(labels)[labels]
    weights /= weights.sum()
    while True:
        indices = rng.choice(len(labels), _TRAINING_LANES, p=weights)
        min_starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(
            min_starts, np.maximum(ends - _TRAINING_BYTES, min_starts), endpoint=True
        )
        yield _build_padded_batch(data, starts, ends, _TRAINING_BYTES), labels[indices]


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    sequence_counts = -(-lengths // _LANE_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), sequence_counts)
    starts = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(sequence_counts), sequence_counts) * _LANE_BYTES
    )

    prob_sums = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(starts), _LANES):
        batch = slice(batch_start, batch_start + _LANES)
        tokens = _build_padded_batch(
            data, starts[batch], offsets[text_idx[batch] + 1], _LANE_BYTES
        )
        np.add.at(
            prob_sums,
            text_idx[batch],
            gru.predict_probabilities(model.network, tokens).sum(axis=1).T,
        )

    scores = (prob_sums.max(axis=1) / np.maximum(lengths, 1)).round(5).clip(0, 1)
    predicted_langs = pa.array(model.languages).take(prob_sums.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
    )


def _build_padded_batch(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seq_len: int
) -> np.ndarray:
    positions = starts + np.arange(seq_len)[:, None]
    return np.where(
        positions < ends,
        _BYTE_TO_SYMBOL[data.take(positions, mode="clip")],
        np.int16(gru.PADDING),
    )

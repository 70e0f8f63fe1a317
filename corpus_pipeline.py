"""Corpus pipeline: language filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last return a subset of the rows of ``docs`` and preserve every column, regardless of its name. Any column
may contain nulls, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, xxhash64

from tillhouse.llm import bpe, decontamination, exact_dedup, inputs, language, simhash
from tillhouse.llm.documents import text_or_empty
from tillhouse.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or is not in one of the corpus languages."""
    return language.filter_by_language_score(docs, inputs.fit_on_training_split(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with at most 20% of its words edited."""
    return decontamination.drop_contaminated(
        docs, inputs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    texts_df = docs.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("text_hash")
    )
    encoded_df = bpe.round_trip(texts_df, inputs.multilingual_tokenizer())
    is_lossless = xxhash64("bytes") == col("text_hash")
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet in shared scratch space for the next to read."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

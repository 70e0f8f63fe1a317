"""Read corpus tables from ``<data_dir>/<name>.parquet`` and load or train their associated models."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from tillhouse.llm.bpe import load_tokenizer
from tillhouse.llm.language import LanguageModel, train_language_model

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@cache
def multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return load_tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Documents with a null ID are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def fit_on_training_split(docs: DataFrame) -> LanguageModel:
    """Train a language identification model, excluding the holdout split."""
    return train_language_model(docs.filter(~is_held_out()))

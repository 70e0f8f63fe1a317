"""Labels, hold-out splits and feature vectors shared by the models."""

from __future__ import annotations

import logging

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import assign_sequential_ids

# Every n-th labelled row is held out for testing.
_TEST_EVERY = 5

# Training normally stops at its convergence tolerance. This cap only stops fits that fail to converge.
MAX_ITERATIONS = 1000

_log = logging.getLogger(__name__)


def get_unanimous_labels(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return a ``label`` per ``key``: its distinct non-null value if there is exactly one, otherwise null."""
    values = df.select(key, value.alias("value")).distinct()
    return values.groupBy(key).agg(
        when(F.count("value") == 1, F.min("value")).alias("label")
    )


def with_train_test_split(df: DataFrame, key: str) -> DataFrame:
    """Add ``split`` to rows of ``key`` and ``label``: 'train', 'test', or 'unlabelled' for a null label.

    Labelled rows are numbered in key order, so the split does not depend on a seed or on partitioning.
    """
    numbered = assign_sequential_ids(df, "_number", [isnull("label"), key])
    is_test = col("_number") % _TEST_EVERY == 0
    split = when(isnull("label"), "unlabelled").when(is_test, "test").otherwise("train")
    return numbered.select(*df.columns, split.alias("split"))


def build_share_vectors(counts: DataFrame, key: str, smoothing: float = 0) -> DataFrame:
    """Turn a ``count`` per ``key`` and ``token`` into each key's ``total`` and a ``features`` vector of token shares.

    Each share is count / (total + ``smoothing``). Every token gets its own dimension, in sorted token order,
    and the aggregation collects one entry per distinct token of a key.
    """
    vocabulary = assign_sequential_ids(
        counts.select("token").distinct(), "dimension", ["token"], start=0
    )
    entries = sort_array(collect_list(struct("dimension", "count"))).alias("entries")
    aggregated = (
        lookup_join(counts, vocabulary, ["token"])
        .groupBy(key)
        .agg(entries, F.sum("count").alias("total"))
    )
    shares = transform(
        "entries.count", lambda count: count / (col("total") + smoothing)
    )
    features = _sparse_vector(vocabulary.count(), col("entries.dimension"), shares)
    return aggregated.select(key, "total", features.alias("features"))


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Log a warning if training reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        _log.warning("the %s did not converge in %d iterations", model_name, iterations)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in function for it, and this avoids a Python UDF."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(to_json(array(struct(*fields))), ArrayType(VectorUDT()))[0]

"""Deduplication and surrogate key generation, the equivalents of SQL ON CONFLICT clauses and sequences."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.session import fits_broadcast, materialize, materialize_for_join


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], mostly_repeats: bool = False
) -> DataFrame:
    """Keep one row per key: the first when sorted by the non-key columns, left to right, with nulls last.

    The result is independent of input order. Using an aggregation instead of a window means each task
    shuffles only one row per key. Each task still has to sort its input, so set ``mostly_repeats`` when
    most rows are exact duplicates to remove them with a hash aggregation first.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    sort_key = struct(
        [
            field
            for name in value_columns
            for field in (isnull(name).alias(f"_no_{name}"), name)
        ]
    )
    # Use min_by after distinct: with a plain min, the optimizer would remove the distinct as redundant.
    df, min_row = (
        (df.distinct(), min_by(sort_key, sort_key))
        if mostly_repeats
        else (df, F.min(sort_key))
    )
    deduplicated = df.groupBy(*key_columns).agg(min_row.alias("_winner"))
    return deduplicated.select(
        [name if name in key_columns else f"_winner.{name}" for name in df.columns]
    )


def drop_exact_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows, but keep all rows with a null in ``key_columns``.

    If the duplicate keys are small enough to broadcast, only rows with those keys are shuffled.
    """
    non_null = df.filter(all_not_null(*key_columns))
    dup_keys = materialize_for_join(
        non_null.groupBy(*key_columns).count().filter(col("count") > 1).drop("count")
    )
    if not fits_broadcast(dup_keys):
        return _distinct(non_null).unionByName(df.filter(~all_not_null(*key_columns)))
    return lookup_join(df, dup_keys, key_columns, "left_anti").unionByName(
        _distinct(lookup_join(df, dup_keys, key_columns, "left_semi"))
    )


def _distinct(df: DataFrame) -> DataFrame:
    """Return distinct rows with their values preserved. Spark's ``distinct`` normalizes -0.0 to 0.0."""
    float_aliases = {
        name: f"_own_{name}"
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    groups = df.groupBy(df.columns).agg(
        count("*"), *(F.min(name).alias(alias) for name, alias in float_aliases.items())
    )
    return groups.select(
        [col(float_aliases.get(name, name)).alias(name) for name in df.columns]
    )


def anti_join_by_key(
    incoming: DataFrame, existing: DataFrame, key_columns: Sequence[str | Column]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, using null-safe equality.

    ``incoming`` should have few rows per key; ``existing`` may have any number.
    """
    key_struct = struct(*key_columns).alias("_key")
    existing_keys = existing.select(key_struct).distinct()
    return (
        incoming.select("*", key_struct)
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )


def except_distinct(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    Implements SQL EXCEPT as one aggregation. Spark plans it as a join, which sends all duplicates of a row to one task.
    """
    combined = existing.withColumn("_is_new", lit(False)).unionByName(
        incoming.withColumn("_is_new", lit(True))
    )
    flagged = combined.groupBy(incoming.columns).agg(
        bool_and("_is_new").alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def assign_increasing_ids(df: DataFrame, id_column: str, start: int = 1) -> DataFrame:
    """Add unique ids from ``start`` upward without a shuffle or a second pass. The ids may have gaps.

    Ids increase in row order. They are not stable until written, so materialize the result before using them.
    """
    return df.select((monotonically_increasing_id() + start).alias(id_column), "*")


def assign_sequential_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str | Column], start: int = 1
) -> DataFrame:
    """Add consecutive ids without moving all rows to one partition. Rows must be unique on ``order_by``.

    Rows are range-partitioned, sorted and materialized, which fixes the sampled range bounds. Each partition's ids
    are then offset by the row count of the preceding partitions. This collects one row per partition to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        assign_increasing_ids(partitioned, id_column).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min(id_column), count("*")).collect()
    )

    offsets, next_id = {}, start
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_id - min_id
        next_id += row_count
    columns = {
        "_range": pa.array(offsets.keys(), pa.int32()),
        "_shift": pa.array(offsets.values(), pa.int64()),
    }
    with_offsets = with_ids.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(columns))), "_range"
    )
    return with_offsets.select(
        (col(id_column) + col("_shift")).alias(id_column), *df.columns
    )

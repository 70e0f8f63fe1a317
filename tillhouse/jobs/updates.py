"""Helpers for incremental table updates: partition-level rewrites and duplicate batch detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import anti_join_by_key
from tillhouse.sources.warehouse import Load, period_number
from tillhouse.tables import LINE_COLUMNS, Table

PROCESSED_BATCHES = Table("offered_batches", "purpose string, digest string")


def get_partitions(table: Table, df: DataFrame) -> set[int] | None:
    """Return the month or day partitions that ``df`` covers, or None (the whole table) if it is unpartitioned."""
    if table.period_column is None:
        return None
    return {
        partition
        for (partition,) in df.select(period_number(table)).distinct().collect()
    }


def get_affected_partitions(load: Load, table: Table, df: DataFrame) -> set[int] | None:
    """Return the partitions affected by ``df``, or None without scanning it if the table was never written."""
    return get_partitions(table, df) if load.was_written(table) else None


def rebalance_by_period(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows by period to avoid writing one small file per task and period. Large periods are split."""
    return (
        df.withColumn("_period", period_number(table))
        .hint("rebalance", "_period")
        .drop("_period")
    )


def upsert(load: Load, table: Table, updates: DataFrame) -> None:
    """Insert rows, replacing existing rows with the same key. The key must include the period column."""
    partitions = get_affected_partitions(load, table, updates)
    unchanged = anti_join_by_key(load.read(table, partitions), updates, table.key)
    load.replace(table, unchanged.unionByName(updates), partitions)


def delete_and_insert(
    load: Load, table: Table, deletes: DataFrame, df: DataFrame
) -> None:
    """Delete the rows of a large table whose keys appear in ``deletes``, and insert ``df``.

    Only partitions with deletes are rewritten. The rewrite needs no shuffle if the keys can be broadcast.
    """
    partitions = get_affected_partitions(load, table, deletes)
    df = rebalance_by_period(table, df.select(table.columns))
    if partitions:
        df = lookup_join(
            load.read(table, partitions),
            deletes.select(*table.key),
            table.key,
            "left_anti",
        ).unionByName(df)
    load.replace(table, df, partitions)


def register_batch_if_new(load: Load, purpose: str, lines: DataFrame) -> bool:
    """Return whether this exact batch is new for ``purpose``, and mark it as processed within the same load.

    Rows without a key cannot be deduplicated against stored data, so a batch is identified by an
    order-independent fingerprint: its row count and the sum of its row hashes.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in LINE_COLUMNS)
    count, hash_sum = lines.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS decimal(38, 0)))"
    ).first()
    batch = load.spark.range(1).select(
        lit(purpose).alias("purpose"), lit(f"{count}:{hash_sum}").alias("digest")
    )
    is_new = not anti_join_by_key(
        batch, load.read(PROCESSED_BATCHES), batch.columns
    ).isEmpty()
    if is_new:
        load.replace(
            PROCESSED_BATCHES,
            load.read(PROCESSED_BATCHES).unionByName(batch).coalesce(1),
        )
    return is_new

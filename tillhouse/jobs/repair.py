"""Repair unique and foreign key violations in a stored snowflake schema without losing any sale items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tillhouse.errors import ConstraintViolation
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, join_parents
from tillhouse.plans import audits
from tillhouse.session import run_concurrently, materialize_for_join
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.tables import (
    FOREIGN_KEYS,
    SALE_ITEMS,
    SNOWFLAKE_SCHEMA_TABLES,
    UNIQUE_KEY_TABLES,
    Table,
    TableReader,
)


def repair_warehouse(read: TableReader, target: Warehouse) -> DataFrame:
    """Write the eight tables to another warehouse, deduplicating rows and repairing foreign keys.

    Among rows that share a key with no nulls, the one with the lowest id is kept intact. Foreign keys to a removed
    duplicate are remapped to the surviving row, and dangling ones are set to null. Nothing else changes, so the
    repair is idempotent. Returns each input row's ``row_id``, the ``kept_id`` of its surviving row, and that row's
    foreign keys as ``first_ref`` and ``second_ref``.

    Raises:
        ConstraintViolation: if the written tables fail validation, in which case they are not published.
    """
    id_mappings = dict(
        zip(
            SNOWFLAKE_SCHEMA_TABLES,
            run_concurrently(
                target.spark,
                *(
                    partial(_map_surviving_ids, read, t)
                    for t in SNOWFLAKE_SCHEMA_TABLES
                ),
            ),
        )
    )

    def write_repaired_table(load: Load, table: Table) -> None:
        duplicate_ids = id_mappings[table].filter(
            col("kept_id") != col(table.id_column)
        )
        df = lookup_join(
            read(table),
            materialize_for_join(duplicate_ids.select(table.id_column)),
            [table.id_column],
            "left_anti",
        )
        fk_mappings = {
            parent.id_column: id_mappings[parent]
            for parent in _get_parent_tables(table)
        }
        df = join_parents(
            df,
            *(
                mapping.toDF(name, f"kept_{name}")
                for name, mapping in fk_mappings.items()
            ),
            how="left",
        )
        load.replace(
            table, df.withColumns({name: col(f"kept_{name}") for name in fk_mappings})
        )

    with target.load() as load:
        run_concurrently(
            load.spark,
            *(
                partial(write_repaired_table, load, table)
                for table in SNOWFLAKE_SCHEMA_TABLES
            ),
        )
        _validate_repair(read, load)
    return union_all(
        _build_repair_report(table, id_mappings[table], load.read(table))
        for table in SNOWFLAKE_SCHEMA_TABLES
    )


def _get_parent_tables(table: Table) -> list[Table]:
    return [parent for child, parent in FOREIGN_KEYS if child == table]


def _map_surviving_ids(read: TableReader, table: Table) -> DataFrame:
    """Map each id in the table to the ``kept_id`` that survives deduplication."""
    ids = read(table).select(table.id_column)
    if table not in UNIQUE_KEY_TABLES:
        return ids.withColumn("kept_id", col(table.id_column))
    duplicates = find_duplicate_keys(
        read(table).select(table.id_column, *table.key), table.key, table.id_column
    )
    with_first_id = lookup_join(
        ids,
        materialize_for_join(duplicates.select(table.id_column, "first_id")),
        ids.columns,
        "left",
    )
    return with_first_id.select(
        table.id_column, coalesce("first_id", table.id_column).alias("kept_id")
    )


def _validate_repair(read: TableReader, repair_load: Load) -> None:
    def compute_sale_item_stats(read_table: TableReader) -> Row:
        row_hash = xxhash64(
            struct("sale_item_id", "amount", "line_net_total", "line_net").cast(
                "string"
            )
        )
        return (
            read_table(SALE_ITEMS)
            .agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
            .first()
        )

    duplicate_count, orphan_count, stats_before, stats_after = run_concurrently(
        repair_load.spark,
        lambda: audits.duplicate_keys(repair_load.read).count(),
        lambda: audits.orphan_rows(repair_load.read).count(),
        partial(compute_sale_item_stats, read),
        partial(compute_sale_item_stats, repair_load.read),
    )
    if duplicate_count or orphan_count:
        raise ConstraintViolation(
            f"the repair left {duplicate_count} duplicate keys and {orphan_count} dangling references"
        )
    if stats_before != stats_after:
        raise ConstraintViolation(
            "the repair would change the sale items; their ids or their parents' are not unique"
        )


def _build_repair_report(
    table: Table, id_mapping: DataFrame, repaired_rows: DataFrame
) -> DataFrame:
    fk_columns = [
        *(col(parent.id_column) for parent in _get_parent_tables(table)),
        *[lit(None).cast("bigint")] * 2,
    ][:2]
    surviving_rows = repaired_rows.select(table.id_column, *fk_columns).toDF(
        "kept_id", "first_ref", "second_ref"
    )
    duplicate_ids = id_mapping.toDF("row_id", "kept_id").filter("row_id <> kept_id")
    report = surviving_rows.withColumn("row_id", col("kept_id")).unionByName(
        lookup_join(duplicate_ids, surviving_rows, ["kept_id"])
    )
    return report.select(
        lit(table.name).alias("table_name"), "row_id", *surviving_rows.columns
    )

"""Jobs that load a single normalized table against the parent tables already in the warehouse.

The ``merge_`` jobs return the full table with ``stored_id``: the id of a pre-existing row, or null for a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.jobs.snowflake import OVERLONG_GENDER_LINES, SnowflakeLoader
from tillhouse.jobs.updates import register_batch_if_new
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import snowflake
from tillhouse.plans.audits import count_branch_mismatches
from tillhouse.session import materialize, materialize_for_join
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORIES,
    CLIENTS,
    ITEMS,
    SALES,
    SALESMEN,
    Table,
)


def load_branches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Publish branches unless a store number has conflicting attributes. Return all variants with ``conflict``."""
    variants = materialize(snowflake.store_variants(lines))
    with warehouse.load() as load:
        SnowflakeLoader(load, lines).insert_if_absent(
            BRANCHES, snowflake.extract_branch_attributes(variants).distinct()
        )
        return _audit_keys(
            load, BRANCHES, snowflake.find_conflicting_branches(variants), "conflict"
        )


def load_clients(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Publish clients unless any has a line with an overlong gender. Return all clients with ``overlong``."""
    variants = materialize(snowflake.client_variants(lines))
    with warehouse.load() as load:
        SnowflakeLoader(load, lines).insert_if_absent(
            CLIENTS, snowflake.build_clients(variants)
        )
        return _audit_keys(
            load,
            CLIENTS,
            snowflake.find_clients_with_overlong_gender(variants),
            "overlong",
        )


def merge_branches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new branches. ``differing_lines`` counts the lines that conflict with each row."""
    candidates = snowflake.build_branches(
        materialize_for_join(snowflake.store_variants(lines))
    )
    with warehouse.load() as load:
        return count_branch_mismatches(_merge(load, lines, BRANCHES, candidates), lines)


def merge_clients(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Insert new clients with values from their earliest delivery. Quarantine lines with an overlong gender."""
    overlong_lines = deliveries.filter(snowflake.has_overlong_gender())
    variants = snowflake.client_variants(
        deliveries.filter(~snowflake.has_overlong_gender()), keep=["delivered_at"]
    )
    with warehouse.load() as load:
        if register_batch_if_new(load, "quarantine", overlong_lines):
            load.append(OVERLONG_GENDER_LINES, overlong_lines)
        return _merge(
            load,
            deliveries,
            CLIENTS,
            snowflake.build_clients(
                materialize_for_join(variants), first_by=["delivered_at"]
            ),
        )


def merge_brands(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new brands by code. Brands without a code are matched by name, so reruns do not duplicate them."""
    with warehouse.load() as load:
        return _merge(load, lines, BRANDS, snowflake.build_brands(lines))


def merge_categories(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new category paths, comparing levels with null-safe equality."""
    with warehouse.load() as load:
        return _merge(load, lines, CATEGORIES, snowflake.build_categories(lines))


def merge_items(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new items whose brand and category exist. Existing prices are never updated."""
    with warehouse.load() as load:
        variants = snowflake.product_variants(lines)
        candidates = snowflake.build_items(
            variants, _get_stored_ids(load, BRANDS), _get_stored_ids(load, CATEGORIES)
        )
        return _merge(load, lines, ITEMS, candidates)


def merge_sales(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new receipts whose client and salesman exist. Existing receipts are never updated."""
    with warehouse.load() as load:
        parents = _get_stored_ids(load, CLIENTS), load.read(SALESMEN)
        return _merge(
            load,
            lines,
            SALES,
            snowflake.build_sales(lines, *parents, snowflake.find_hot_keys(lines)),
        )


def _get_stored_ids(load: Load, table: Table) -> DataFrame:
    return snowflake.build_id_lookup(load.read(table), table.key)


def _merge(
    load: Load, lines: DataFrame, table: Table, candidates: DataFrame
) -> DataFrame:
    loader = SnowflakeLoader(load, lines)
    loader.insert_if_absent(table, candidates)
    id_column, *other_columns = table.columns
    stored_id = when(col(id_column) < loader.first_new_ids[id_column], col(id_column))
    return load.read(table).select(
        id_column, stored_id.alias("stored_id"), *other_columns
    )


def _audit_keys(
    load: Load, table: Table, invalid_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the table's rows that have an invalid key, and abort the load if there are any."""
    if invalid_keys.isEmpty():
        return load.read(table).withColumn(flag_column, lit(False))
    load.abandon()
    flagged = lookup_join(
        load.read(table),
        invalid_keys.withColumn(flag_column, lit(True)),
        invalid_keys.columns,
        "left",
    )
    return flagged.fillna({flag_column: False})

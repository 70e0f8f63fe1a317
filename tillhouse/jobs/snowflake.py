"""Jobs that load the snowflake schema.

Every load is an insert-if-absent: existing rows keep their ids and values, and an initial load is simply
the case where every row is new. Child tables are built from their parents as written to storage, so foreign
keys stay valid even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from tillhouse.errors import ConstraintViolation
from tillhouse.jobs.updates import register_batch_if_new, get_partitions
from tillhouse.operators.frames import row_counts, union_all
from tillhouse.operators.keys import anti_join_by_key, assign_increasing_ids
from tillhouse.plans import snowflake
from tillhouse.session import run_concurrently, materialize, temporary_copy
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORIES,
    CLIENTS,
    ITEMS,
    LINE_DDL,
    SALE_ITEMS,
    SALES,
    SALESMEN,
    SNOWFLAKE_SCHEMA_TABLES,
    STAGING,
    Table,
)

OVERLONG_GENDER_LINES = Table("overlong_gender_lines", LINE_DDL)

# Sale items have no natural key, so each records whether its line is in staging. Only those can be reprocessed.
TRACED_SALE_ITEMS = SALE_ITEMS.widened("is_staged boolean")

SNOWFLAKE_WATERMARK = "snowflake holds staging up to version"
_MAX_IDS_WATERMARK = "ids seen up to version"


class SnowflakeLoader:
    """Inserts rows derived from the input lines into the normalized tables of a load.

    Each method named after a table loads its parents first, concurrently where independent, and then the table
    itself. It returns a key-to-id lookup of existing and new rows for child tables to join against.

    Args:
        is_staged: whether the lines are in staging, as opposed to a batch that bypasses it.
        guard_stores: whether a conflict with an existing store's attributes also counts as a violation.

    Attributes:
        first_new_ids: for each id column, an inclusive lower bound for new ids that exceeds every existing id.
        violations: the number of keys that violate a constraint, set for branches and clients once loaded.
    """

    def __init__(
        self,
        load: Load,
        lines: DataFrame,
        is_staged: bool = True,
        guard_stores: bool = False,
    ):
        self._load = load
        self._lines = lines
        self._spark = load.spark
        self._is_staged = is_staged
        self._guard_stores = guard_stores
        self._hot = snowflake.find_hot_keys(lines)
        self.first_new_ids = _get_next_ids(load)
        self.violations: dict[Table, int] = {}

    def salesmen(self) -> DataFrame:
        with temporary_copy(
            snowflake.store_variants(self._lines), self._spark
        ) as variants:

            def insert_branches_and_salesmen() -> DataFrame:
                branch_ids = self.insert_if_absent(
                    BRANCHES, snowflake.build_branches(variants)
                )
                return self.insert_if_absent(
                    SALESMEN, snowflake.build_salesmen(variants, branch_ids)
                )

            if self._guard_stores and self._load.was_written(BRANCHES):
                conflicts = snowflake.find_branch_merge_conflicts(
                    variants, self._load.read(BRANCHES)
                )
            else:
                conflicts = snowflake.find_conflicting_branches(variants)
            ids, self.violations[BRANCHES] = run_concurrently(
                self._spark, insert_branches_and_salesmen, conflicts.count
            )
        return ids

    def clients(self) -> DataFrame:
        with temporary_copy(
            snowflake.client_variants(self._lines), self._spark
        ) as variants:
            ids, self.violations[CLIENTS] = run_concurrently(
                self._spark,
                lambda: self.insert_if_absent(
                    CLIENTS, snowflake.build_clients(variants)
                ),
                snowflake.find_clients_with_overlong_gender(variants).count,
            )
        return ids

    def items(self) -> DataFrame:
        with temporary_copy(
            snowflake.product_variants(self._lines), self._spark
        ) as variants:
            brand_ids, category_ids = run_concurrently(
                self._spark,
                lambda: self.insert_if_absent(BRANDS, snowflake.build_brands(variants)),
                lambda: self.insert_if_absent(
                    CATEGORIES, snowflake.build_categories(variants)
                ),
            )
            # Empty or placeholder values must not match a parent row, even one imported without cleaning.
            valid_variants = variants.filter(
                (col("brandcode") != "") & snowflake.has_clean_category()
            )
            return self.insert_if_absent(
                ITEMS, snowflake.build_items(valid_variants, brand_ids, category_ids)
            )

    def sales(self) -> DataFrame:
        client_ids, salesmen = run_concurrently(
            self._spark, self.clients, self.salesmen
        )
        return self.insert_if_absent(
            SALES, snowflake.build_sales(self._lines, client_ids, salesmen, self._hot)
        )

    def all_tables(self) -> None:
        """Load all eight tables. Sale items have no natural key, so one is inserted for every valid line."""
        self._load.create(*SNOWFLAKE_SCHEMA_TABLES)
        sale_ids, item_ids = run_concurrently(self._spark, self.sales, self.items)
        self._insert_sale_items(
            snowflake.build_sale_items(self._lines, sale_ids, item_ids, self._hot)
        )

    def insert_if_absent(self, table: Table, candidates: DataFrame) -> DataFrame:
        """Assign ids to candidate rows with new keys and append them. Return the key-to-id lookup."""
        existing_ids = []
        if self._load.was_written(table):
            # A receipt's timestamp is part of its key, so only sales in the same month partitions can match.
            existing_rows = self._load.read(
                table, self._sale_months if table == SALES else None
            )
            existing_ids.append(snowflake.build_id_lookup(existing_rows, table.key))
            candidates = anti_join_by_key(
                candidates, existing_rows, snowflake.natural_key(table)
            )
        sort_columns = [
            asc_nulls_last(name)
            for name in (table.month_of, *candidates.columns)
            if name
        ]
        # Dimension ids are assigned in key order, so choosing the variant with the lowest ids does not depend on
        # input partitioning. Sale ids are never used as tiebreakers, so the largest table skips the shuffle.
        sorted_rows = (
            candidates.sortWithinPartitions(sort_columns)
            if table == SALES
            else candidates.orderBy(sort_columns)
        )
        inserted_rows = self._append_numbered(table, sorted_rows)
        return union_all(
            [inserted_rows.select(table.id_column, *table.key), *existing_ids]
        )

    def _insert_sale_items(self, sale_items: DataFrame) -> None:
        # Sort within partitions so that a rerun assigns the same ids to the same rows.
        sorted_rows = sale_items.sortWithinPartitions(sale_items.columns)
        self._append_numbered(
            TRACED_SALE_ITEMS, sorted_rows.withColumn("is_staged", lit(self._is_staged))
        )

    def _append_numbered(self, table: Table, df: DataFrame) -> DataFrame:
        return self._load.append(
            table,
            assign_increasing_ids(
                df, table.id_column, self.first_new_ids[table.id_column]
            ),
        )

    @cached_property
    def _sale_months(self) -> set[int]:
        return get_partitions(
            SALES, self._lines.withColumnRenamed("date_", SALES.month_of)
        )


class _FullStagingLoader(SnowflakeLoader):
    """Loads all of staging, which earlier loads may have partly processed. Insert-only, like the base class.

    Attributes:
        described: for each previously populated table, all rows derived from the lines, whether existing or new.
    """

    def __init__(self, load: Load, lines: DataFrame):
        super().__init__(load, lines)
        self.described: dict[Table, DataFrame] = {}

    def insert_if_absent(self, table: Table, candidates: DataFrame) -> DataFrame:
        if self._load.was_written(table):
            candidates = self.described[table] = materialize(candidates)
        return super().insert_if_absent(table, candidates)

    def _insert_sale_items(self, sale_items: DataFrame) -> None:
        if self._load.was_written(SALE_ITEMS):
            self.described[SALE_ITEMS] = materialize(sale_items)
            already_loaded = (
                self._load.read(TRACED_SALE_ITEMS)
                .filter("is_staged")
                .select(sale_items.columns)
            )
            sale_items = self.described[SALE_ITEMS].exceptAll(already_loaded)
        super()._insert_sale_items(sale_items)


def _get_next_ids(load: Load) -> dict[str, int]:
    """Return the next id per id column, above all stored ids and foreign keys, so no orphan matches a new row.

    Each load records the maximum values it found, so the next load scans only the rows written since.
    """
    id_columns = [table.id_column for table in SNOWFLAKE_SCHEMA_TABLES]
    max_ids = {name: load.marks.get(f"highest {name}", 0) for name in id_columns}
    unscanned_dfs = [
        load.read_since(table, load.marks.get(_MAX_IDS_WATERMARK, 0))
        for table in SNOWFLAKE_SCHEMA_TABLES
        if load.was_written(table)
    ]
    if unscanned_dfs:
        new_rows = union_all(unscanned_dfs, allow_missing=True)
        new_max_ids = new_rows.selectExpr(
            [
                f"max({name}) AS {name}"
                for name in id_columns
                if name in new_rows.columns
            ]
        ).first()
        for name, value in new_max_ids.asDict().items():
            max_ids[name] = load.marks[f"highest {name}"] = max(
                max_ids[name], value or 0
            )
        load.marks[_MAX_IDS_WATERMARK] = load.version
    return {name: value + 1 for name, value in max_ids.items()}


def normalize(
    load: Load, lines: DataFrame, also_count: Sequence[Table] = ()
) -> DataFrame:
    """Populate the eight tables from all staged lines, and abort the load if they violate a constraint.

    Returns ``row_count`` and ``violations`` per ``table_name``, even if aborted. The counts cover the rows
    derived from the lines. Only missing rows are inserted, so history that is no longer in staging is preserved,
    and a rerun leaves rows and ids unchanged.
    """
    loader = _FullStagingLoader(load, lines)
    loader.all_tables()
    mark_staging_normalized(load)
    if any(loader.violations.values()):
        load.abandon()
    violations = lit(0).cast("bigint")
    for table, count in loader.violations.items():
        violations = when(col("table_name") == table.name, count).otherwise(violations)
    tables_to_count = {
        table.name: loader.described.get(table, load.read(table))
        for table in (*also_count, *SNOWFLAKE_SCHEMA_TABLES)
    }
    return row_counts(tables_to_count).withColumn("violations", violations)


def normalize_staging(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Publish the snowflake schema built from the staged lines unless they violate a constraint. See ``normalize``."""
    with warehouse.load() as load:
        return normalize(load, lines)


def extend_snowflake(load: Load, strict: bool = False) -> None:
    """Incrementally load the lines staged since the snowflake watermark. Cost scales with the new lines.

    A ``strict`` load fails if a store's attributes conflict between lines or with the stored row, or if a line has
    an overlong gender. Otherwise one variant per store is kept, and lines with an overlong gender are quarantined.
    """
    lines = load.read_since(STAGING, load.marks.get(SNOWFLAKE_WATERMARK, 0))
    if strict:
        _merge_lines_or_fail(load, lines)
    else:
        _merge_lines(load, lines)
    mark_staging_normalized(load)


def mark_staging_normalized(load: Load) -> None:
    """Advance the snowflake watermark to cover all of staging, so ``extend_snowflake`` never loads a line twice."""
    load.marks[SNOWFLAKE_WATERMARK] = load.next_version


def _merge_lines_or_fail(load: Load, lines: DataFrame) -> None:
    loader = SnowflakeLoader(load, lines, guard_stores=True)
    loader.all_tables()
    if any(loader.violations.values()):
        raise ConstraintViolation(
            f"{loader.violations[BRANCHES]} store numbers have several descriptions and "
            f"{loader.violations[CLIENTS]} clients have an overlong gender"
        )


def _merge_lines(load: Load, lines: DataFrame, is_staged: bool = True) -> None:
    is_overlong = snowflake.has_overlong_gender()
    run_concurrently(
        load.spark,
        lambda: SnowflakeLoader(
            load, lines.filter(~is_overlong), is_staged
        ).all_tables(),
        lambda: load.append(OVERLONG_GENDER_LINES, lines.filter(is_overlong)),
    )


def incremental_load(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge a batch of unstaged lines into a populated schema. Reloading the same batch is a no-op.

    Lines with an overlong gender are quarantined. Returns each table's row counts: before, added and after.
    """
    with warehouse.load() as load:
        counts_before = row_counts(
            {table.name: load.read(table) for table in SNOWFLAKE_SCHEMA_TABLES},
            "rows_before",
        )
        if register_batch_if_new(load, "snowflake", lines):
            _merge_lines(load, lines, is_staged=False)
    counts_added = row_counts(
        {
            table.name: load.read_since(table, load.version)
            for table in SNOWFLAKE_SCHEMA_TABLES
        },
        "rows_added",
    )
    return counts_before.join(counts_added, "table_name").withColumn(
        "rows_after", col("rows_before") + col("rows_added")
    )

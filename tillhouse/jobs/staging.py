"""Ingestion jobs: worksheet staging, a conditional initial load, and table imports from other systems."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans import sheets
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SHEET_ROWS, STAGING, Table

# Lines staged from worksheets record their source file and row, and the number of cells that failed to parse.
SHEET_STAGING = STAGING.widened("file_name string, row_nr bigint, bad_cells int")
REJECTED_SHEET_ROWS = Table(
    "rejected_sheet_rows", f"{SHEET_ROWS.ddl}, bad_column string, bad_value string"
)


def stage_sheet_rows(warehouse: Warehouse, sheet_rows: DataFrame) -> DataFrame:
    """Convert worksheet rows to typed lines and append all of them to staging. Return the appended rows."""
    with warehouse.load() as load:
        return load.append(SHEET_STAGING, sheets.stage_lines(sheet_rows))


def quarantine_sheet_rows(warehouse: Warehouse, sheet_rows: DataFrame) -> DataFrame:
    """Quarantine and return the worksheet rows that fail validation, preserving all their cells for repair."""
    with warehouse.load() as load:
        return load.append(REJECTED_SHEET_ROWS, sheets.rejected_sheet_rows(sheet_rows))


def load_if_empty(warehouse: Warehouse, lines: DataFrame) -> bool:
    """Stage the lines only if the staging table is empty. Return whether they were staged."""
    with warehouse.load() as load:
        load.create(STAGING)
        is_empty = load.is_empty(STAGING)
        if is_empty:
            load.append(STAGING, lines)
    return is_empty


def import_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite tables with existing data, preserving its ids, for example when migrating from another system."""
    with warehouse.load() as load:
        run_concurrently(
            warehouse.spark,
            *(partial(load.replace, table, df) for table, df in tables.items()),
        )

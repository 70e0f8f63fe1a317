"""End-to-end jobs that ingest a folder of workbooks: the one-time initial load and the daily load."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, sha2

from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.jobs.marts import rebuild_marts, staged_lines
from tillhouse.jobs.snowflake import extend_snowflake, normalize
from tillhouse.jobs.staging import REJECTED_SHEET_ROWS
from tillhouse.operators.frames import require_rows, row_counts
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import sheets
from tillhouse.session import run_concurrently, materialize, materialize_for_join
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Load, Snapshot, Warehouse
from tillhouse.sources.workbooks import read_files, unpack_workbooks
from tillhouse.tables import MART_TABLES, SNOWFLAKE_SCHEMA_TABLES, STAGING, Table

WORKBOOK_CHECKS = Table(
    "workbook_checks",
    "file_name string, status string, missing_columns string, data_rows bigint, valid_rows bigint",
)
SKIPPED_WORKBOOKS = Table("skipped_workbooks", "file_name string, reason string")
MALFORMED_CELLS = Table(
    "malformed_cells",
    "file_name string, row_nr bigint, column_name string, cell_text string",
)
DAILY_RUN_COUNTS = Table(
    "daily_run_counts", "load_time timestamp_ntz, table_name string, row_count bigint"
)

# Tracks the files that daily runs have checked or staged. Each step is committed in the same load as its output.
WORKBOOK_STEPS = Table(
    "workbook_steps", "folder string, file_name string, digest string, step string"
)
CHECKED, STAGED = "checked", "staged"

_FILE_KEY = ["file_name", "digest"]


def read_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read a folder's workbooks as typed lines with file name and row number. Log skipped files to a table."""
    unpacked = _unpack_folder(warehouse, folder)
    with warehouse.load() as load:
        load.append(SKIPPED_WORKBOOKS, sheets.find_skipped_workbooks(unpacked))
    return sheets.stage_lines(sheets.extract_sheet_rows(unpacked)).drop("bad_cells")


def run_initial_load(warehouse: Warehouse, folder: str) -> DataFrame:
    """Stage all rows of a folder's workbooks without validation, and populate the eight normalized tables.

    Returns ``row_count`` and ``violations`` for the nine tables. Any violation leaves all of them empty. If
    staging is not empty, the load is skipped and the row counts of the existing tables are returned instead.
    """
    tables = (STAGING, *SNOWFLAKE_SCHEMA_TABLES)
    snapshot = warehouse.snapshot()
    if not snapshot.is_empty(STAGING):
        counts = row_counts({table.name: snapshot.read(table) for table in tables})
        return counts.withColumn("violations", lit(0).cast("bigint"))

    unpacked = _unpack_folder(warehouse, folder)
    sheet_rows = sheets.extract_sheet_rows(unpacked)
    # Commit the reports separately, since they matter most when the main load is rejected.
    with warehouse.load() as load:
        load.create(*tables)
        run_concurrently(
            load.spark,
            lambda: load.append(
                SKIPPED_WORKBOOKS, sheets.find_skipped_workbooks(unpacked)
            ),
            lambda: load.append(
                MALFORMED_CELLS, sheets.find_malformed_cells(sheet_rows)
            ),
        )
    with warehouse.load() as load:
        return normalize(
            load,
            load.append(STAGING, sheets.stage_lines(sheet_rows)),
            also_count=[STAGING],
        )


def run_daily_load(warehouse: Warehouse, folder: str, load_time: datetime) -> DataFrame:
    """Validate and stage a folder of new workbooks, add them to the snowflake schema and rebuild the marts.

    Returns the ``row_count`` of the twelve tables and appends it to ``daily_run_counts``. Rejected files and
    rows are reported in ``workbook_checks`` and ``rejected_sheet_rows``, even if the run later fails.

    Each file in a folder is reported and staged only once, so retries are safe even after more files have
    landed. Files are identified by name and content hash: a renamed copy or a modified file counts as new.

    Raises:
        NoValidRows: if no rows in the new files pass validation.
        ConstraintViolation: if store attributes in the new lines conflict with each other or with the stored
            ones, or if a gender value exceeds the maximum length.
    """
    tables = (STAGING, *SNOWFLAKE_SCHEMA_TABLES, *MART_TABLES)
    snapshot = warehouse.snapshot()
    progress = _FolderProgress(Folder(warehouse.spark, folder).uri)
    is_retry = not progress.files(snapshot, STAGED).isEmpty()
    files = read_files(warehouse.spark, folder)
    unpacked = materialize(
        unpack_workbooks(
            progress.pending(snapshot, files, STAGED) if is_retry else files
        )
    )
    if is_retry and unpacked.isEmpty():
        return row_counts({table.name: snapshot.read(table) for table in tables})

    with warehouse.load() as load:
        load.create(*tables)
        unchecked = progress.pending(load, unpacked, CHECKED)
        record_progress = partial(progress.record, load, unchecked, CHECKED)
        run_concurrently(
            load.spark, partial(report_checks, load, unchecked), record_progress
        )
    with warehouse.load() as load:
        # Check again inside the load, in case a concurrent run has staged the same files.
        unstaged = progress.pending(load, unpacked, STAGED)
        record_progress = partial(progress.record, load, unstaged, STAGED)
        new_lines, _ = run_concurrently(
            load.spark, partial(stage_valid_rows, load, unstaged), record_progress
        )
        require_rows(new_lines)
        refresh_marts = partial(rebuild_marts, load, staged_lines(load), load_time)
        run_concurrently(
            load.spark, partial(extend_snowflake, load, strict=True), refresh_marts
        )
        counts = row_counts({table.name: load.read(table) for table in tables})
        return load.append(
            DAILY_RUN_COUNTS,
            counts.withColumn("load_time", timestamp_ntz_lit(load_time)),
        ).drop("load_time")


class _FolderProgress:
    """Tracks the completed steps for one folder's files in ``workbook_steps``."""

    def __init__(self, folder: str):
        self._folder = folder

    def files(self, snapshot: Snapshot, step: str) -> DataFrame:
        steps = snapshot.read(WORKBOOK_STEPS)
        return steps.filter(
            (col("folder") == self._folder) & (col("step") == step)
        ).select(_FILE_KEY)

    def pending(self, snapshot: Snapshot, df: DataFrame, step: str) -> DataFrame:
        """Filter raw or unpacked files to those that have not completed ``step``."""
        if not snapshot.was_written(WORKBOOK_STEPS):
            return df
        if "digest" not in df.columns:
            df = df.withColumn("digest", sha2("file_bytes", 256))
        return lookup_join(
            df, materialize_for_join(self.files(snapshot, step)), _FILE_KEY, "left_anti"
        )

    def record(self, load: Load, unpacked: DataFrame, step: str) -> None:
        files = unpacked.filter(isnull("row_nr"))
        load.append(
            WORKBOOK_STEPS,
            files.withColumns({"folder": lit(self._folder), "step": lit(step)}),
        )


def report_checks(load: Load, unpacked: DataFrame) -> None:
    """Record each file's validation result and all rejected rows."""
    sheet_rows = sheets.extract_sheet_rows(unpacked, check_names=True)
    run_concurrently(
        load.spark,
        lambda: load.append(WORKBOOK_CHECKS, sheets.check_workbooks(unpacked)),
        lambda: load.append(
            REJECTED_SHEET_ROWS, sheets.rejected_sheet_rows(sheet_rows)
        ),
    )


def stage_valid_rows(load: Load, unpacked: DataFrame) -> DataFrame:
    """Append the valid rows of accepted files to staging, and return them."""
    sheet_rows = sheets.extract_sheet_rows(unpacked, check_names=True)
    return load.append(STAGING, sheets.stage_lines(sheets.validate_lines(sheet_rows)))


def _unpack_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Unpack a folder's workbooks. Unpacking is expensive, so materialize it once for the reports and the load."""
    return materialize(unpack_workbooks(read_files(warehouse.spark, folder)))

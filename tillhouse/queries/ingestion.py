"""Ingestion of workbooks and raw worksheet text into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.jobs import staging, workbooks
from tillhouse.operators.frames import require_rows, union_all
from tillhouse.plans import sheets
from tillhouse.queries import inputs
from tillhouse.queries.shared_sql import try_cast_sql, null_if_missing_sql
from tillhouse.session import create_scratch_folder
from tillhouse.sources.workbooks import (
    export_uploads,
    unpack_workbooks,
    decode_upload_name,
)
from tillhouse.tables import DATE_PURCHASES_BY_GENDER, STAGING


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the uploaded workbooks to the marts, and return the gender rollup it wrote."""
    warehouse = inputs.create_empty_warehouse(spark)
    workbooks.run_daily_load(
        warehouse, _prepare_upload_folder(spark, data_dir), inputs.LOAD_TIME
    )
    rollup = warehouse.read(DATE_PURCHASES_BY_GENDER)
    return rollup.select("day", "gender", "date_amount", "date_price", "average_price")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded workbooks into an empty warehouse without validation, and count rows and violations."""
    return workbooks.run_initial_load(
        inputs.create_empty_warehouse(spark), _prepare_upload_folder(spark, data_dir)
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the uploaded workbooks to a folder and read them into typed receipt lines."""
    lines = workbooks.read_workbooks(
        inputs.create_empty_warehouse(spark), _prepare_upload_folder(spark, data_dir)
    )
    return lines.withColumn("file_name", decode_upload_name(col("file_name")))


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded workbook for the daily load."""
    return sheets.check_workbooks(
        unpack_workbooks(inputs.read_uploads(spark, data_dir))
    )


def _prepare_upload_folder(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "uploads")
    export_uploads(inputs.read_uploads(spark, data_dir), folder)
    return folder


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert worksheet text to the 26 typed columns and append it to staging."""
    staged = staging.stage_sheet_rows(
        inputs.create_empty_warehouse(spark), inputs.read_sheet_cells(spark, data_dir)
    )
    return staged.select("file_name", "row_nr", *STAGING.columns, "bad_cells")


_SQL_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}
_PARSED = {
    name: try_cast_sql(f"s.{name}", _SQL_TYPES[dtype])
    for name, dtype in STAGING.types.items()
    if dtype != "string"
}
_MALFORMED = {
    name: f"({null_if_missing_sql(f's.{name}')} IS NOT NULL AND {expr} IS NULL)"
    for name, expr in _PARSED.items()
}

STAGE_LINES_SQL = f"""
SELECT file_name, row_nr, {", ".join(f"{_PARSED.get(name) or null_if_missing_sql(name)} AS {name}" for name in STAGING.columns)},
       {" + ".join(f"{predicate}::INT" for predicate in _MALFORMED.values())} AS bad_cells
FROM sheet_rows s
"""


def malformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed worksheet cells that staging would convert to null."""
    return sheets.find_malformed_cells(inputs.read_sheet_cells(spark, data_dir))


MALFORMED_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, row_nr, '{name}' AS column_name, {name} AS cell_text FROM sheet_rows s WHERE {predicate}"
    for name, predicate in _MALFORMED.items()
)


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the worksheet rows whose client code, price and amount can be coerced. Fail if there are none."""
    valid_rows = require_rows(
        sheets.validate_lines(inputs.read_sheet_cells(spark, data_dir))
    )
    return sheets.select_validated_values(valid_rows)


VALIDATE_LINES_SQL = f"""
SELECT file_name, row_nr, ({try_cast_sql("s.clientcode", "BIGINT")})::VARCHAR AS clientcode,
       {null_if_missing_sql("gender")} AS gender, {_PARSED["price"]} AS price, {_PARSED["amount"]} AS amount,
       {null_if_missing_sql("date_")} AS date_
FROM sheet_rows s
WHERE ({null_if_missing_sql("s.clientcode")} IS NULL OR {try_cast_sql("s.clientcode", "BIGINT")} IS NOT NULL)
  AND NOT {_MALFORMED["price"]} AND NOT {_MALFORMED["amount"]}
"""


def rejected_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each worksheet row that fails validation, and return its first error."""
    rejected = staging.quarantine_sheet_rows(
        inputs.create_empty_warehouse(spark), inputs.read_sheet_cells(spark, data_dir)
    )
    return rejected.select("file_name", "row_nr", "bad_column", "bad_value")


REJECTED_SHEET_ROWS_SQL = f"""
SELECT file_name, row_nr, bad_column,
       CASE bad_column WHEN 'clientcode' THEN clientcode WHEN 'price' THEN price ELSE amount END AS bad_value
FROM (
    SELECT *, CASE
        WHEN {null_if_missing_sql("clientcode")} IS NOT NULL AND {try_cast_sql("clientcode", "BIGINT")} IS NULL THEN 'clientcode'
        WHEN {_MALFORMED["price"]} THEN 'price'
        WHEN {_MALFORMED["amount"]} THEN 'amount' END AS bad_column
    FROM sheet_rows s)
WHERE bad_column IS NOT NULL
"""


def load_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged and then the delivered lines, each only if staging is empty, and report both attempts."""
    warehouse = inputs.create_empty_warehouse(spark)
    results = []
    batches = inputs.staged_lines(spark, data_dir), inputs.read_delivered_lines(
        spark, data_dir
    )
    for attempt, batch in enumerate(batches, start=1):
        loaded = staging.load_if_empty(warehouse, batch)
        staging_counts = warehouse.read(STAGING).agg(
            count("*").alias("staged_rows"), count_distinct("id").alias("staged_ids")
        )
        input_count = batch.agg(count("*")).scalar().alias("offered_rows")
        results.append(
            staging_counts.select(
                lit(attempt).alias("attempt"),
                input_count,
                lit(not loaded).alias("skipped"),
                "*",
            )
        )
    return union_all(results)


LOAD_IF_EMPTY_SQL = """
SELECT 1 AS attempt, count(*) AS offered_rows, false AS skipped, count(*) AS staged_rows,
       count(DISTINCT id) AS staged_ids
FROM temp_data
UNION ALL
SELECT 2, (SELECT count(*) FROM daily_lines), EXISTS (FROM temp_data), count(*), count(DISTINCT id)
FROM (SELECT id FROM temp_data UNION ALL SELECT id FROM daily_lines WHERE NOT EXISTS (FROM temp_data))
"""

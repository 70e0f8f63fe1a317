"""Parse worksheet text into typed receipt lines: file validation, row validation and type conversion."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from tillhouse.functions.parsing import CONVERTERS, missing_to_null, to_double, to_long
from tillhouse.operators.frames import require_columns
from tillhouse.tables import LINE_COLUMNS, REQUIRED_HEADERS, SHEET_ROWS, STAGING

_REQUIRED_COLUMNS = [name.lower() for name in REQUIRED_HEADERS]

# Columns to validate, in the order their errors are reported.
_VALIDATION_CONVERTERS = {
    "clientcode": to_long,
    "price": to_double,
    "amount": to_double,
}
_STAGING_CONVERTERS = {
    name: CONVERTERS[dtype]
    for name, dtype in STAGING.types.items()
    if dtype in CONVERTERS
}


def check_workbooks(unpacked: DataFrame) -> DataFrame:
    """Return the validation status of each file from ``sources.workbooks.unpack_workbooks``.

    ``status`` is the first match among 'unreadable', 'missing_columns', 'wrong_width', 'no_valid_rows'
    and 'accepted'. Row counts are null for files that cannot be mapped to the schema.
    """
    is_valid = isnotnull("row_nr") & _first_error().isNull()
    rows = unpacked.withColumns(
        {"fault": _header_error(check_names=True), "is_valid": is_valid}
    )
    file_stats = rows.groupBy("file_name", "fault", "missing_columns").agg(
        count("row_nr").alias("data_rows"), count_if("is_valid").alias("valid_rows")
    )
    status = coalesce(
        "fault", when(col("valid_rows") == 0, "no_valid_rows").otherwise("accepted")
    )
    count_cols = [
        when(isnull("fault"), col(name)).alias(name)
        for name in ("data_rows", "valid_rows")
    ]
    return file_stats.select(
        "file_name", status.alias("status"), "missing_columns", *count_cols
    )


def find_skipped_workbooks(unpacked: DataFrame) -> DataFrame:
    """Return files that cannot be mapped to the schema by position, ignoring header names, with a ``reason``."""
    files = unpacked.filter(isnull("row_nr"))
    return files.select(
        "file_name", _header_error(check_names=False).alias("reason")
    ).filter(isnotnull("reason"))


def extract_sheet_rows(unpacked: DataFrame, check_names: bool = False) -> DataFrame:
    """Return data rows from readable files with 26 headers. ``check_names`` also enforces the required headers."""
    is_usable = isnotnull("row_nr") & _header_error(check_names).isNull()
    return unpacked.filter(is_usable).selectExpr(SHEET_ROWS.columns)


def validate_lines(raw_rows: DataFrame) -> DataFrame:
    """Keep the rows whose client code, price and amount are each missing or well formed.

    Values remain strings. The client code is normalized to a plain integer, so '007' and '+7' become '7'.
    """
    valid_rows = require_columns(raw_rows, _REQUIRED_COLUMNS).filter(
        _first_error().isNull()
    )
    return valid_rows.withColumn(
        "clientcode", to_long(col("clientcode")).cast("string")
    )


def select_validated_values(valid_rows: DataFrame) -> DataFrame:
    """Select the five required columns, with price and amount as doubles and the rest as nullable strings."""
    numeric_cols = {name: to_double(col(name)) for name in ("price", "amount")}
    parsed = valid_rows.withColumns(numeric_cols | missing_to_null("gender", "date_"))
    return parsed.select("file_name", "row_nr", *_REQUIRED_COLUMNS)


def rejected_sheet_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the rows ``validate_lines`` drops, unchanged, with their first ``bad_column`` and ``bad_value``."""
    rejected = raw_rows.withColumn("_error", _first_error()).filter(isnotnull("_error"))
    return rejected.select("*", "_error.*").drop("_error")


def stage_lines(raw_rows: DataFrame) -> DataFrame:
    """Convert the 26 line columns to their staging types, preserving all rows and any other columns.

    Missing-value markers and malformed cells become null; ``bad_cells`` counts the latter.
    """
    non_null_count = _count_non_null(_STAGING_CONVERTERS)
    cleaned = raw_rows.withColumns(missing_to_null(*LINE_COLUMNS)).withColumn(
        "_offered", non_null_count
    )
    typed = cleaned.withColumns(
        {name: convert(col(name)) for name, convert in _STAGING_CONVERTERS.items()}
    )
    return typed.withColumn("bad_cells", col("_offered") - non_null_count).drop(
        "_offered"
    )


def find_malformed_cells(raw_rows: DataFrame) -> DataFrame:
    """Return the file, row, ``column_name`` and ``cell_text`` of each cell ``stage_lines`` cannot parse."""
    checks = raw_rows.select(
        "file_name",
        "row_nr",
        explode(array(*_conversion_errors(_STAGING_CONVERTERS))).alias("fault"),
    )
    errors = checks.filter(isnotnull("fault")).select("file_name", "row_nr", "fault.*")
    return errors.toDF("file_name", "row_nr", "column_name", "cell_text")


def _count_non_null(column_names: Iterable[str]) -> Column:
    """Count the non-null values in each row across the given columns."""
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in column_names))


def _conversion_errors(
    converters: Mapping[str, Callable[[Column], Column]],
) -> list[Column]:
    """Build a (name, raw text) error struct per column, null unless a non-missing value fails to convert."""
    return [
        when(
            converters[name](col(name)).isNull() & text.isNotNull(),
            expr(f"struct('{name}' AS bad_column, {name} AS bad_value)"),
        )
        for name, text in missing_to_null(*converters).items()
    ]


def _first_error() -> Column:
    return coalesce(*_conversion_errors(_VALIDATION_CONVERTERS))


def _header_error(check_names: bool) -> Column:
    error = when(isnull("header_cells"), "unreadable")
    if check_names:
        error = error.when(isnotnull("missing_columns"), "missing_columns")
    return error.when(col("header_cells") != len(LINE_COLUMNS), "wrong_width")

"""Helpers for building small test inputs and comparing results. All names and receipts are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from tillhouse.tables import DELIVERIES, STAGING, Table

LOAD_TIME = datetime(2030, 1, 1)

BASE_LINE = {
    "id": 1,
    "itemcode": "I1",
    "itemname": "Milk",
    "ficheno": "F1",
    "date_": datetime(2017, 1, 2, 10),
    "amount": 2.0,
    "price": 3.0,
    "linenettotal": 6.0,
    "linenet": 5.0,
    "branchnr": 1,
    "branch": "North",
    "salesman": "Sam",
    "city": "Riverton",
    "region": "Central",
    "latitude": 40.0,
    "longitude": 30.0,
    "clientcode": "100",
    "clientname": "Alpha",
    "brandcode": "B1",
    "brand": "Acme",
    "category_name1": "Food",
    "category_name2": "Dairy",
    "category_name3": "Fresh",
    "startdate": datetime(2017, 1, 2, 9, 58),
    "enddate": datetime(2017, 1, 2, 10),
    "gender": "F",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_line(**overrides):
    """Return a valid default receipt line with the given column overrides applied."""
    return BASE_LINE | overrides


def create_arrow_table(table, rows):
    """Build an Arrow table from dicts or tuples using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def create_df_from_ddl(spark, ddl, rows):
    return create_df(spark, Table("rows", ddl), rows)


def create_lines_df(spark, rows):
    return create_df(spark, STAGING, rows)


def create_deliveries_df(spark, rows):
    return create_df(spark, DELIVERIES, rows)


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet extract in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def reference_connected_components(edges):
    """Return the connected components, computed by merging node sets one edge at a time."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, tolerating floating-point error from summation order."""
    actual = collect_rows(actual) if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(mine, theirs):
    if isinstance(mine, float) and isinstance(theirs, int | float):
        return (
            math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(mine)
            and math.isnan(theirs)
        )
    return mine == theirs


def _sort_key(row):
    def value_sort_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, round(value, 6))
        return 2, value

    return [value_sort_key(value) for value in row]

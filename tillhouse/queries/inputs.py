"""Readers for the extracts at ``<data_dir>/<name>.parquet``, and scratch warehouses for running jobs."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.errors import TillhouseError
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.jobs.staging import import_tables
from tillhouse.plans.marts import to_purchases
from tillhouse.session import is_local_mode, create_scratch_folder
from tillhouse.sources.deliveries import stream_deliveries
from tillhouse.sources.jdbc import Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DELIVERIES,
    SHEET_ROWS,
    STAGING,
    UPLOADS,
    Table,
    TableReader,
)

# Default timestamp for lines with no date. Fixed so that results are reproducible.
LOAD_TIME = datetime(2030, 1, 1)

# File name prefix for extracts of the normalized tables.
STORED_PREFIX = "stored_"


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, STAGING)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_purchases(staged_lines(spark, data_dir), LOAD_TIME)


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, DELIVERIES)


def read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered lines as a stream. The braces make the path a glob, which can also match a single file."""
    return stream_deliveries(spark, extract_path(data_dir, "{" + DELIVERIES.name + "}"))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, UPLOADS)


def read_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet cells using the file's own schema, so that validation can detect missing columns."""
    return spark.read.parquet(extract_path(data_dir, SHEET_ROWS.name))


def get_stored_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    return lambda table: _read(spark, data_dir, table, STORED_PREFIX)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def get_scratch_database(spark: SparkSession, role: str) -> Database:
    """Return the database at the JDBC URL configured in ``spark.tillhouse.transfer.<role>Url``.

    If the URL is unset, local mode falls back to an embedded Derby database, which opens no port and is
    not accessible to other processes.
    """
    config_key = f"spark.tillhouse.transfer.{role}Url"
    if url := spark.conf.get(config_key, None):
        return Database(url)
    if not is_local_mode(spark):
        raise TillhouseError(
            f"Set {config_key} to the JDBC address of a database that every executor can reach."
        )
    return Database(
        f"jdbc:derby:{urlsplit(create_scratch_folder(spark, 'database')).path}/derby;create=true"
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with writable copies of the given stored tables."""
    warehouse = create_empty_warehouse(spark)
    read_table = get_stored_table_reader(spark, data_dir)
    import_tables(warehouse, {table: read_table(table) for table in tables})
    return warehouse


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in a new warehouse and read it back."""
    warehouse = create_empty_warehouse(df.sparkSession)
    import_tables(warehouse, {table: df})
    return warehouse.read(table)


def split_by_arrival_time(
    df: DataFrame, arrival_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into two batches at the midpoint of their arrival time range, for replay in order."""
    min_arrival = F.min(arrival_col)
    max_arrival = F.max(arrival_col)
    (midpoint,) = df.agg(min_arrival + (max_arrival - min_arrival) / 2).first()
    is_early = col(arrival_col) <= timestamp_ntz_lit(midpoint or LOAD_TIME)
    return df.filter(is_early), df.filter(~is_early)


def _read(
    spark: SparkSession, data_dir: str, table: Table, prefix: str = ""
) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(
        extract_path(data_dir, prefix + table.name)
    )

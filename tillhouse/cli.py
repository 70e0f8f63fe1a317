"""Run the warehouse jobs from a shell or a scheduler. A job that rejects its input exits with status 1."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConstraintViolation, WarehouseNotFoundError, TillhouseError
from tillhouse.jobs import (
    deliveries,
    maintenance,
    marts,
    repair,
    snowflake,
    stores,
    transfer,
    workbooks,
)
from tillhouse.plans.marts import monthly_purchases, revenue_for_gender, total_revenue
from tillhouse.queries.catalog import named_queries
from tillhouse.reports import REPORTS
from tillhouse.session import get_session
from tillhouse.sources.deliveries import read_deliveries, stream_deliveries
from tillhouse.sources.jdbc import DEFAULT_BATCH_SIZE, DEFAULT_CONNECTIONS, Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import lines, receipts, rollups
from tillhouse.streaming.workbooks import ingest_workbooks
from tillhouse.tables import CATEGORIES, CLIENTS, ITEMS, PURCHASES, STAGING

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Job factories by stream name. Each takes the deliveries stream, a table reader and the CLI options.
_STREAMS = {
    "purchases": lambda df, read_table, options: lines.purchases(df, options.load_time),
    "distinct-lines": lambda df, read_table, options: lines.distinct_lines(df),
    "new-clients": lambda df, read_table, options: lines.new_clients(
        df, read_table(CLIENTS)
    ),
    "gender-rollup": lambda df, read_table, options: rollups.date_purchases_by_gender(
        df, _get_load_time(options)
    ),
    "weekly-revenue": lambda df, read_table, options: rollups.branch_weekly_revenue(df),
    "category-revenue": lambda df, read_table, options: rollups.category_revenue(
        df, read_table(ITEMS), read_table(CATEGORIES)
    ),
    "receipt-totals": lambda df, read_table, options: receipts.receipt_totals(df),
    "client-visits": lambda df, read_table, options: receipts.client_visits(df),
}

# ``add_argument`` kwargs for every CLI argument, shared across subcommands.
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--input": {"required": True, "help": "the folder to read"},
    "--into": {"required": True, "help": "the folder of the warehouse to write"},
    "--staging": {
        "help": "Parquet lines to use in place of the warehouse's own staging table"
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the time given to undated lines (default: now)",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--source": {"required": True, "help": "JDBC address of the database to read"},
    "--target": {
        "required": True,
        "help": "JDBC address of the database whose marts are replaced",
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "connections per database table",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per insert",
    },
    "--table-options": {
        "default": "",
        "help": "text that ends each CREATE TABLE, such as an engine clause",
    },
    "--gender": {"help": "count only this gender"},
    "--data": {"required": True, "help": "the folder of Parquet extracts"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "stream": {"choices": _STREAMS},
    "statement": {"help": "a Spark SQL query"},
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "query": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as the subcommand of the same name, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_register_command("--input", "--warehouse", "--output")
def initial_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Populate an empty warehouse from a folder of workbooks."""
    return _fail_on_violations(
        workbooks.run_initial_load(Warehouse(spark, options.warehouse), options.input)
    )


@_register_command("--input", "--warehouse", "--load-time", "--output")
def daily_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate, stage and normalize a folder of new workbooks, and rebuild the marts."""
    return workbooks.run_daily_load(
        Warehouse(spark, options.warehouse), options.input, _get_load_time(options)
    )


@_register_command("--input", "--warehouse", "--load-time", "--output")
def nightly_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage new deliveries from a folder and load them into the marts and the snowflake schema."""
    warehouse = Warehouse(spark, options.warehouse)
    version_before = warehouse.snapshot().version
    deliveries.run_nightly_load(
        warehouse, read_deliveries(spark, options.input), _get_load_time(options)
    )
    deliveries.catch_up_snowflake(warehouse)
    return deliveries.compute_delivery_totals(
        warehouse.snapshot(), since_version=version_before
    )


@_register_command("--input", "--warehouse", "--output")
def enforce_stores(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage new deliveries from a folder, rejecting those that conflict with known store attributes."""
    return stores.enforce_store_consistency(
        Warehouse(spark, options.warehouse), read_deliveries(spark, options.input)
    )


@_register_command("--warehouse", "--into", "--output")
def repair_keys(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the snowflake schema to another warehouse, merging duplicates and repairing foreign keys."""
    return repair.repair_warehouse(
        _open_existing_warehouse(spark, options).snapshot().read,
        Warehouse(spark, options.into),
    )


@_register_command("--warehouse", "--staging", "--output")
def normalize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Populate the snowflake schema from all staged lines."""
    warehouse = Warehouse(spark, options.warehouse)
    return _fail_on_violations(
        snowflake.normalize_staging(warehouse, _read_staged_lines(warehouse, options))
    )


@_register_command("--input", "--warehouse", "--output")
def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load a batch of Parquet lines into a populated snowflake schema."""
    return snowflake.incremental_load(
        Warehouse(spark, options.warehouse), _lines(spark, options.input)
    )


@_register_command("--warehouse", "--staging", "--load-time", "--output")
def refresh_marts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the three marts from all staged lines."""
    warehouse = Warehouse(spark, options.warehouse)
    return marts.refresh_marts(
        warehouse, _read_staged_lines(warehouse, options), _get_load_time(options)
    )


@_register_command("--warehouse", "--output")
def sort_purchases(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite the purchases fact table sorted by timestamp, so time-range queries can skip files."""
    return monthly_purchases(
        marts.store_purchases_by_time(_open_existing_warehouse(spark, options))
    )


@_register_command("--source", "--warehouse", "--load-time", "--connections")
def import_database(spark: SparkSession, options: Namespace) -> None:
    """Import staging and the snowflake schema from a relational database, and build the marts."""
    source = Database(options.source, connections=options.connections)
    transfer.import_database(
        Warehouse(spark, options.warehouse), source, _get_load_time(options)
    )


@_register_command(
    "--source",
    "--target",
    "--warehouse",
    "--load-time",
    "--connections",
    "--batch-size",
    "--table-options",
)
def transfer_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the three marts in the target database from the lines staged in the source database."""
    warehouse = Warehouse(spark, options.warehouse)
    source = Database(options.source, connections=options.connections)
    target = _get_target_database(options)
    transfer.transfer_purchases(
        warehouse,
        source,
        target,
        _get_load_time(options),
        options.batch_size,
        with_rollups=True,
    )


@_register_command(
    "--warehouse",
    "--target",
    "--connections",
    "--batch-size",
    "--table-options",
    "--output",
)
def publish_rollups(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the two daily rollups in the target database from the warehouse's purchases."""
    return transfer.publish_rollups(
        _open_existing_warehouse(spark, options).read(PURCHASES),
        _get_target_database(options),
        options.batch_size,
    )


@_register_command(
    "--input", "--warehouse", "--load-time", "--every", "--files-per-batch"
)
def watch_workbooks(spark: SparkSession, options: Namespace) -> None:
    """Ingest new workbooks from a folder into all tables, processing each file once."""
    job = ingest_workbooks(
        spark, options.input, options.load_time, options.files_per_batch
    )
    job.catch_up(Warehouse(spark, options.warehouse), options.every)


@_register_command(
    "stream", "--input", "--warehouse", "--load-time", "--every", "--files-per-batch"
)
def watch_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the new delivery files in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    stream_df = stream_deliveries(spark, options.input, options.files_per_batch)
    job = _STREAMS[options.stream](stream_df, warehouse.read, options)
    job.catch_up(warehouse, options.every)


@_register_command("--warehouse", "--gender", "--output")
def revenue(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute total revenue from the purchases fact table."""
    purchases_df = _open_existing_warehouse(spark, options).read(PURCHASES)
    return (
        total_revenue(purchases_df)
        if options.gender is None
        else revenue_for_gender(purchases_df, options.gender)
    )


@_register_command("report", "--warehouse", "--output")
def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run an audit, report or model on the warehouse's tables."""
    return REPORTS[options.report](
        _open_existing_warehouse(spark, options).snapshot().read
    )


@_register_command("statement", "--warehouse", "--output")
def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the warehouse's tables by name."""
    _open_existing_warehouse(spark, options).snapshot().create_views()
    return spark.sql(options.statement)


@_register_command("--warehouse")
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small data folders created by frequent loads."""
    maintenance.compact(_open_existing_warehouse(spark, options))


@_register_command("--warehouse")
def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the folders no longer referenced by any table, for a retention job to remove."""
    for folder in _open_existing_warehouse(spark, options).snapshot().unused_folders():
        print(folder)


@_register_command("query", "--data", "--output")
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a job or report on a folder of extracts, without modifying any warehouse."""
    return named_queries()[options.query](spark, options.data)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = options.run(get_session(), options)
    except TillhouseError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(50, truncate=40)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _open_existing_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the warehouse or raise if it does not exist, so a mistyped path is not treated as an empty warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.snapshot().version:
        raise WarehouseNotFoundError(f"there is no warehouse in {warehouse.folder.uri}")
    return warehouse


def _get_target_database(options: Namespace) -> Database:
    return Database(
        options.target,
        {"createTableOptions": options.table_options},
        options.connections,
    )


def _get_load_time(options: Namespace) -> datetime:
    return options.load_time or datetime.now()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(STAGING.columns)


def _read_staged_lines(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return (
        _lines(warehouse.spark, options.staging)
        if options.staging
        else marts.staged_lines(warehouse.snapshot())
    )


def _fail_on_violations(counts_df: DataFrame) -> DataFrame:
    violations = [
        f"{row.violations} in {row.table_name}"
        for row in counts_df.filter("violations > 0").collect()
    ]
    if violations:
        raise ConstraintViolation(
            f"nothing was published; violations: {', '.join(violations)}"
        )
    return counts_df

"""Streaming ingestion of workbooks from an upload directory into the warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.marts import extend_marts
from tillhouse.jobs.snowflake import extend_snowflake
from tillhouse.jobs.workbooks import WORKBOOK_CHECKS, report_checks, stage_valid_rows
from tillhouse.operators.keys import anti_join_by_key
from tillhouse.session import run_concurrently, temporary_copy
from tillhouse.sources.warehouse import Load
from tillhouse.sources.workbooks import empty_files, stream_files, unpack_workbooks
from tillhouse.streaming.sink import StreamJob

# The file source emits no rows for empty files, so they need a separate listing. They hold no data, so a delay is fine.
_EMPTY_FILE_INTERVAL = timedelta(hours=6)


def ingest_workbooks(
    spark: SparkSession,
    folder: str,
    load_time: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a job that validates, stages and normalizes the workbooks in ``folder`` and updates the marts.

    Each file name is processed once, and each batch is committed to all twelve tables atomically.
    Invalid input never stops the stream: rejected files, dropped rows and over-length gender values
    go to their report tables, and an existing branch keeps its stored attributes.
    Lines without a date use ``load_time``, which defaults to the batch's processing time.
    Empty files are reported with the first batch of a run, and then every six hours.
    """
    next_listing_time = datetime.min

    def ingest(load: Load, unpacked_df: DataFrame) -> None:
        stage_valid_rows(load, unpacked_df)
        refresh_marts = partial(extend_marts, load, load_time or datetime.now())
        run_concurrently(spark, partial(extend_snowflake, load), refresh_marts)

    def process_batch(load: Load, files: DataFrame) -> None:
        nonlocal next_listing_time
        is_listing_due = datetime.now() >= next_listing_time
        if is_listing_due:
            new_empty_files = anti_join_by_key(
                empty_files(spark, folder), load.read(WORKBOOK_CHECKS), ["file_name"]
            )
            files = new_empty_files.unionByName(files)
        with temporary_copy(unpack_workbooks(files), spark) as unpacked_df:
            run_concurrently(
                spark,
                partial(report_checks, load, unpacked_df),
                partial(ingest, load, unpacked_df),
            )
        if is_listing_due:
            next_listing_time = datetime.now() + _EMPTY_FILE_INTERVAL

    return StreamJob(
        "workbooks", stream_files(spark, folder, files_per_batch), process_batch
    )

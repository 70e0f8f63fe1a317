"""Readers for nightly deliveries of receipt lines, stored as Parquet files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import read_file_stream
from tillhouse.tables import DELIVERIES


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DELIVERIES.ddl).parquet(folder)


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream receipt lines from files arriving in a folder, using the declared schema."""
    return read_file_stream(spark, folder, "parquet", DELIVERIES.ddl, files_per_batch)

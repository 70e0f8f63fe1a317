"""Approximate metrics on the staged lines, computed from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import summaries
from tillhouse.plans import estimates
from tillhouse.queries import inputs


def approx_clients_by_day_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct client count for each row of the daily gender rollup."""
    return estimates.approx_clients_by_day_and_gender(
        inputs.read_purchases(spark, data_dir)
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily client sketches and estimate rolling 7-day and 30-day active clients from them alone."""
    warehouse = inputs.create_empty_warehouse(spark)
    summaries.add_to_client_sketches(warehouse, inputs.staged_lines(spark, data_dir))
    return estimates.approx_active_clients(
        warehouse.read(summaries.DAILY_CLIENT_SKETCHES)
    )


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt value for each store."""
    return estimates.approx_receipt_quantiles(inputs.staged_lines(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among client codes, item codes and salesman names by share of lines."""
    return estimates.approx_heavy_keys(inputs.staged_lines(spark, data_dir))


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Estimate monthly revenue from a stored, reproducible 10% sample of the purchases."""
    return summaries.sample_purchases(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir), seed
    )

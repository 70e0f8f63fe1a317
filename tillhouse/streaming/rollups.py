"""Streaming jobs that maintain daily and weekly rollups. Late-arriving lines update their sale date's totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    to_date,
    window,
)

from tillhouse.functions.measures import is_finite, line_revenue, round_money
from tillhouse.jobs.updates import get_affected_partitions, upsert
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import marts
from tillhouse.session import temporary_copy
from tillhouse.sources.warehouse import Load
from tillhouse.streaming.sink import StreamJob
from tillhouse.tables import ROLLUP_MEASURES_DDL, Table

LIVE_GENDER_ROLLUP = Table(
    "live_date_purchases_by_gender",
    f"day timestamp_ntz, gender string, {ROLLUP_MEASURES_DDL}",
    key=("day", "gender"),
    month_of="day",
)
BRANCH_WEEKLY_REVENUE = Table(
    "branch_weekly_revenue",
    "branchnr bigint, window_start timestamp_ntz, window_end timestamp_ntz, line_count bigint, revenue double",
    key=("branchnr", "window_start"),
    month_of="window_start",
)
CATEGORY_REVENUE = Table(
    "category_revenue",
    "day date, category string, line_count bigint, revenue double, unrounded double",
    key=("day", "category"),
    month_of="day",
)

UNKNOWN_CATEGORY = "Unknown"


def date_purchases_by_gender(deliveries: DataFrame, load_time: datetime) -> StreamJob:
    """Build a job that maintains the daily rollup by gender in ``live_date_purchases_by_gender``."""
    rollup = marts.date_purchases_by_gender(marts.to_purchases(deliveries, load_time))
    return _make_upsert_job(LIVE_GENDER_ROLLUP, rollup)


def branch_weekly_revenue(deliveries: DataFrame) -> StreamJob:
    """Build a job that maintains line counts and revenue per branch in ``branch_weekly_revenue``.

    Totals cover seven-day sliding windows, with a new window starting every midnight.
    """
    lines = deliveries.filter(_has_date_and_finite_measures() & isnotnull("branchnr"))
    weekly_totals = lines.groupBy("branchnr", window("date_", "7 days", "1 day")).agg(
        count("*").alias("line_count"),
        round_money(F.sum(line_revenue())).alias("revenue"),
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }
    return _make_upsert_job(
        BRANCH_WEEKLY_REVENUE, weekly_totals.withColumns(window_bounds).drop("window")
    )


def category_revenue(
    deliveries: DataFrame, items: DataFrame, categories: DataFrame
) -> StreamJob:
    """Build a job that maintains daily line counts and revenue per top-level category in ``category_revenue``.

    The category is looked up from the stored item. Each batch is pre-aggregated by item and day, so
    best-selling items do not skew the join.
    """
    catalog = items.groupBy(col("item_code").alias("itemcode"))
    catalog = catalog.agg(min_by("category_id", "item_id").alias("category_id"))
    catalog = lookup_join(
        catalog, categories.select("category_id", "category_name1"), ["category_id"]
    )
    sum_exprs = F.sum("line_count").alias("line_count"), F.sum("unrounded").alias(
        "unrounded"
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        item_sales = (
            batch_df.groupBy("day", "itemcode")
            .agg(*sum_exprs)
            .join(catalog, "itemcode", "left")
        )
        new_rows = item_sales.withColumn(
            "category", coalesce("category_name1", lit(UNKNOWN_CATEGORY))
        )
        partitions = get_affected_partitions(load, CATEGORY_REVENUE, batch_df)
        combined = load.read(CATEGORY_REVENUE, partitions).unionByName(
            new_rows, allowMissingColumns=True
        )
        totals = combined.groupBy(*CATEGORY_REVENUE.key).agg(*sum_exprs)
        load.replace(
            CATEGORY_REVENUE,
            totals.withColumn("revenue", round_money("unrounded")),
            partitions,
        )

    lines = deliveries.filter(_has_date_and_finite_measures()).select(
        to_date("date_").alias("day"),
        "itemcode",
        lit(1).alias("line_count"),
        line_revenue().alias("unrounded"),
    )
    return StreamJob(CATEGORY_REVENUE.name, lines, process_batch)


def _make_upsert_job(table: Table, aggregate_df: DataFrame) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into ``table`` on each batch."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        # Materialize the batch: the upsert reads it several times, but the state store should be updated only once.
        with temporary_copy(batch_df, load.spark) as updates:
            upsert(load, table, updates)

    return StreamJob(table.name, aggregate_df, process_batch, is_aggregate=True)


def _has_date_and_finite_measures() -> Column:
    return isnotnull("date_") & is_finite(col("amount")) & is_finite(col("price"))

"""Queries that run the streaming jobs until all delivered lines and uploaded workbooks are processed.

Jobs that load tables receive their input in two batches and restart from their checkpoint for the second,
simulating two nightly runs. Report jobs stream directly from the extract.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import inputs
from tillhouse.queries import shared_sql as sql
from tillhouse.session import create_scratch_folder
from tillhouse.sources.deliveries import stream_deliveries
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workbooks import export_uploads
from tillhouse.streaming import lines, receipts, rollups
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.workbooks import ingest_workbooks
from tillhouse.tables import (
    CATEGORIES,
    CLIENTS,
    DATE_PURCHASES,
    PURCHASES_WITH_DELIVERED_AT,
    ITEMS,
)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks from a watched folder into all warehouse tables, and return the daily rollup."""
    warehouse = inputs.create_empty_warehouse(spark)
    upload_dir = create_scratch_folder(spark, "uploads")
    for batch_df in inputs.split_by_arrival_time(
        inputs.read_uploads(spark, data_dir), "arrived_at"
    ):
        export_uploads(batch_df, upload_dir)
        ingest_workbooks(spark, upload_dir, inputs.LOAD_TIME).catch_up(warehouse)
    return warehouse.read(DATE_PURCHASES).drop("id")


def stream_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming lines to the purchases fact table, quarantining invalid ones."""
    warehouse = _replay(
        spark, data_dir, lambda stream_df: lines.purchases(stream_df, inputs.LOAD_TIME)
    )
    purchases_df = warehouse.read(PURCHASES_WITH_DELIVERED_AT)
    return purchases_df.select(
        "delivered_at", "clientcode", "gender", "price", "amount", "timestamp"
    )


STREAM_PURCHASES_SQL = f"""
SELECT delivered_at, * EXCLUDE (delivered_at) FROM {sql.purchases_sql("daily_lines", "delivered_at")}
"""


def stream_date_purchases_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily gender rollup, restating earlier days for late-arriving lines."""
    warehouse = _replay(
        spark,
        data_dir,
        lambda stream_df: rollups.date_purchases_by_gender(stream_df, inputs.LOAD_TIME),
    )
    return warehouse.read(rollups.LIVE_GENDER_ROLLUP)


STREAM_DATE_PURCHASES_BY_GENDER_SQL = f"""
SELECT {sql.DAY} AS day, gender, {sql.ROLLUP_MEASURES} FROM {sql.purchases_sql("daily_lines")} GROUP BY 1, 2
"""


def stream_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each client not already in the warehouse the first time it appears in a delivery."""
    existing_clients_df = inputs.get_stored_table_reader(spark, data_dir)(CLIENTS)
    return _replay(
        spark,
        data_dir,
        lambda stream_df: lines.new_clients(stream_df, existing_clients_df),
    ).read(lines.NEW_CLIENTS)


STREAM_NEW_CLIENTS_SQL = f"""
SELECT DISTINCT ON (clientcode)
       clientcode AS client_code, clientname AS client_name, delivered_at AS first_delivered_at
FROM daily_lines ANTI JOIN stored_clients s ON clientcode = s.client_code
WHERE {sql.HAS_CLIENT_FIELDS} ORDER BY delivered_at, clientname
"""


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered lines in the stream, keeping corrected lines."""
    return _replay(spark, data_dir, lines.distinct_lines).read(lines.DISTINCT_LINES)


STREAM_DISTINCT_LINES_SQL = "SELECT DISTINCT * EXCLUDE (delivered_at) FROM daily_lines"


def stream_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals for each receipt, whose lines may span multiple deliveries."""
    return _replay(spark, data_dir, receipts.receipt_totals).read(
        receipts.RECEIPT_TOTALS
    )


STREAM_RECEIPT_TOTALS_SQL = f"""
SELECT ficheno, date_, count(*) AS line_count, round({sql.finite_sum_sql("linenettotal")}, 4) AS total,
       count(DISTINCT delivered_at) AS deliveries,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM daily_lines WHERE ficheno IS NOT NULL AND date_ IS NOT NULL GROUP BY 1, 2
"""


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming lines to the stored items and maintain daily revenue per top-level category."""
    items_df, categories_df = map(
        inputs.get_stored_table_reader(spark, data_dir), (ITEMS, CATEGORIES)
    )
    warehouse = _run_once(
        spark,
        data_dir,
        lambda stream_df: rollups.category_revenue(stream_df, items_df, categories_df),
    )
    return warehouse.read(rollups.CATEGORY_REVENUE).drop("unrounded")


_VALUED = "(FROM daily_lines WHERE date_ IS NOT NULL AND isfinite(amount) AND isfinite(price))"

STREAM_CATEGORY_REVENUE_SQL = f"""
SELECT date_::DATE AS day, coalesce(c.category_name1, 'Unknown') AS category,
       count(*) AS line_count, round(sum(amount * price), 4) AS revenue
FROM {_VALUED}
LEFT JOIN (SELECT DISTINCT ON (item_code) item_code, category_id FROM stored_items ORDER BY item_id)
    ON itemcode = item_code
LEFT JOIN stored_categories c USING (category_id)
GROUP BY 1, 2
"""


def stream_branch_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each branch's revenue over sliding seven-day event-time windows."""
    return _run_once(spark, data_dir, rollups.branch_weekly_revenue).read(
        rollups.BRANCH_WEEKLY_REVENUE
    )


STREAM_BRANCH_WEEKLY_REVENUE_SQL = f"""
SELECT branchnr, window_start, window_start + INTERVAL 7 DAY AS window_end,
       count(*) AS line_count, round(sum(amount * price), 4) AS revenue
FROM (SELECT *, (date_::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM {_VALUED})
WHERE branchnr IS NOT NULL GROUP BY 1, 2
"""


def stream_client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's incoming lines into shopping visits."""
    warehouse = _run_once(spark, data_dir, receipts.client_visits)
    return warehouse.read(receipts.CLIENT_VISITS).drop("unrounded", "day")


STREAM_CLIENT_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, date_ > lag(date_) OVER (PARTITION BY clientcode ORDER BY date_) + INTERVAL 30 MINUTE AS opens
    FROM daily_lines WHERE clientcode IS NOT NULL AND date_ IS NOT NULL)
SELECT clientcode, min(date_) AS first_time, max(date_) AS last_time, count(*) AS line_count,
       round({sql.finite_sum_sql("linenettotal")}, 4) AS total
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY clientcode ORDER BY date_) AS visit FROM marked)
GROUP BY clientcode, visit
"""


def _run_once(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], StreamJob]
) -> Warehouse:
    warehouse = inputs.create_empty_warehouse(spark)
    job(inputs.read_delivery_stream(spark, data_dir)).catch_up(warehouse)
    return warehouse


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], StreamJob]
) -> Warehouse:
    warehouse = inputs.create_empty_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for batch_df in inputs.split_by_arrival_time(
        inputs.read_delivered_lines(spark, data_dir), "delivered_at"
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        job(stream_deliveries(spark, landing_dir)).catch_up(warehouse)
    return warehouse

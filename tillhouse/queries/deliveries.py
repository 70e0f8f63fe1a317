"""Nightly deliveries: validated loads, upserts into stored tables, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.jobs import deliveries as delivery_jobs
from tillhouse.jobs.staging import import_tables
from tillhouse.jobs.stores import enforce_store_consistency
from tillhouse.plans import deliveries, marts
from tillhouse.queries import inputs
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import DATE_PURCHASES_BY_GENDER


def load_deliveries_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each delivery atomically, rejecting those that violate a constraint."""
    delivered_lines = inputs.read_delivered_lines(spark, data_dir)
    return delivery_jobs.load_deliveries_atomically(
        inputs.create_empty_warehouse(spark), delivered_lines
    )


LOAD_DELIVERIES_ATOMICALLY_SQL = f"""
WITH conflicts AS (
    SELECT delivered_at
    FROM (SELECT DISTINCT delivered_at, {sql.BRANCH_ATTRIBUTES} FROM daily_lines WHERE {sql.HAS_BRANCH_FIELDS})
    GROUP BY delivered_at, branch_nr HAVING count(*) > 1),
counted AS (
    SELECT delivered_at, count(*) AS line_count,
           (SELECT count(*) FROM conflicts c WHERE c.delivered_at = d.delivered_at) AS branch_conflicts,
           count(*) FILTER ({sql.HAS_CLIENT_FIELDS} AND {sql.HAS_OVERLONG_GENDER}) AS overlong_genders
    FROM daily_lines d GROUP BY delivered_at)
SELECT *, if(branch_conflicts + overlong_genders = 0, 'committed', 'refused') AS status,
       if(status = 'committed', line_count, 0) AS staged_rows
FROM counted
"""


def enforce_stores_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in two runs, rejecting any that conflict with known store attributes."""
    warehouse_uri = inputs.create_empty_warehouse(spark).folder.uri
    earlier_lines, later_lines = inputs.split_by_arrival_time(
        inputs.read_delivered_lines(spark, data_dir), "delivered_at"
    )
    enforce_store_consistency(Warehouse(spark, warehouse_uri), earlier_lines)
    return enforce_store_consistency(Warehouse(spark, warehouse_uri), later_lines)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the latest delivery's load between staging and the marts, then resume from persisted state."""
    warehouse = inputs.create_empty_warehouse(spark)
    delivered_lines = inputs.read_delivered_lines(spark, data_dir)
    earlier_lines = delivered_lines.filter(
        col("delivered_at") < delivered_lines.agg(F.max("delivered_at")).scalar()
    )
    delivery_jobs.run_nightly_load(warehouse, earlier_lines, inputs.LOAD_TIME)
    delivery_jobs.stage_deliveries(warehouse, delivered_lines)
    reopened_warehouse = Warehouse(spark, warehouse.folder.uri)
    return delivery_jobs.run_nightly_load(
        reopened_warehouse, delivered_lines, inputs.LOAD_TIME
    )


RESUME_INTERRUPTED_RUN_SQL = f"""
SELECT delivered_at, count(*) AS staged_rows, count(*) FILTER ({sql.IS_PURCHASE}) AS purchase_count,
       coalesce(sum(amount * price) FILTER ({sql.IS_PURCHASE}), 0) AS revenue
FROM daily_lines GROUP BY 1
"""


def upsert_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the stored gender rollup of the staged lines."""
    warehouse = inputs.create_empty_warehouse(spark)
    rollup = marts.date_purchases_by_gender(inputs.read_purchases(spark, data_dir))
    import_tables(warehouse, {DATE_PURCHASES_BY_GENDER: rollup})
    delivered_lines = inputs.read_delivered_lines(spark, data_dir)
    merged = delivery_jobs.upsert_daily_rollup(
        warehouse, delivered_lines, inputs.LOAD_TIME
    )
    return merged.select(*rollup.columns, "action")


UPSERT_DAILY_ROLLUP_SQL = f"""
SELECT {sql.DAY} AS day, gender, {sql.ROLLUP_MEASURES},
       CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, false AS added FROM {sql.PURCHASES} UNION ALL SELECT *, true FROM {sql.purchases_sql("daily_lines")})
GROUP BY 1, 2
"""


def upsert_corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent and corrected lines into the staged lines by line id."""
    warehouse = inputs.create_empty_warehouse(spark)
    delivery_jobs.init_current_lines(warehouse, inputs.staged_lines(spark, data_dir))
    return delivery_jobs.upsert_corrected_lines(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


UPSERT_CORRECTED_LINES_SQL = """
WITH lines AS (FROM daily_lines UNION ALL SELECT NULL, * FROM temp_data)
FROM lines WHERE id IS NULL
UNION ALL
SELECT DISTINCT * FROM lines WHERE id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST) = 1
"""


def overlong_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered gender values that are too long for the clients table and would fail a load."""
    return deliveries.overlong_genders(inputs.read_delivered_lines(spark, data_dir))


OVERLONG_GENDERS_SQL = f"""
SELECT clientcode, gender, count(*) AS line_count, min(delivered_at) AS first_delivered_at
FROM daily_lines WHERE {sql.HAS_CLIENT_FIELDS} AND {sql.HAS_OVERLONG_GENDER} GROUP BY 1, 2
"""


def late_and_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving and resent lines in each delivery."""
    delivered_lines = inputs.read_delivered_lines(spark, data_dir)
    return deliveries.late_and_resent_lines(
        delivered_lines, inputs.staged_lines(spark, data_dir)
    )


LATE_AND_RESENT_LINES_SQL = """
SELECT delivered_at, count(*) AS line_count, count(*) FILTER (date_ IS NULL) AS undated_lines,
       count(*) FILTER (age > 1) AS late_lines, count(DISTINCT date_::DATE) FILTER (age > 1) AS restated_days,
       (max(age) FILTER (age > 1))::INT AS max_age, count(*) FILTER (resent) AS resent_lines
FROM (
    SELECT *, delivered_at::DATE - date_::DATE AS age,
           id IN (SELECT id FROM temp_data)
           OR EXISTS (FROM daily_lines e WHERE e.id = d.id AND e.delivered_at < d.delivered_at) AS resent
    FROM daily_lines d)
GROUP BY 1
"""

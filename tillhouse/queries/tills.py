"""Data quality checks on the uploaded workbooks and staged lines, for issues originating at the branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import tills
from tillhouse.queries import inputs


def repeated_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks uploaded under a different name, which would be loaded twice."""
    return tills.repeated_workbooks(inputs.read_uploads(spark, data_dir))


REPEATED_WORKBOOKS_SQL = """
SELECT file_name, arrived_at, first(file_name) OVER copies AS first_file_name,
       first(arrived_at) OVER copies AS first_arrived_at
FROM workbooks WINDOW copies AS (PARTITION BY file_bytes ORDER BY arrived_at, file_name)
QUALIFY row_number() OVER copies > 1
"""


def conflicting_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose lines have conflicting client, salesman or branch values."""
    return tills.conflicting_receipts(inputs.staged_lines(spark, data_dir))


CONFLICTING_RECEIPTS_SQL = """
SELECT ficheno, date_, count(*) AS line_count, count(DISTINCT clientcode) > 1 AS several_clients,
       count(DISTINCT salesman) > 1 AS several_sellers, count(DISTINCT branchnr) > 1 AS several_stores
FROM temp_data WHERE ficheno IS NOT NULL AND date_ IS NOT NULL
GROUP BY 1, 2 HAVING several_clients OR several_sellers OR several_stores
"""


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a branch has no lines, which may indicate a lost delivery."""
    return tills.missing_store_days(inputs.staged_lines(spark, data_dir))


MISSING_STORE_DAYS_SQL = """
WITH days AS (
    SELECT branchnr, date_::DATE AS day, count(*) AS lines FROM temp_data
    WHERE branchnr IS NOT NULL AND date_ IS NOT NULL GROUP BY 1, 2),
ends AS (
    SELECT branchnr, day FROM days UNION SELECT branchnr, (SELECT max(date_)::DATE + 1 FROM temp_data) FROM days)
SELECT d.branchnr, d.day + 1 AS first_day, min(later.day) - 1 AS last_day,
       (min(later.day) - d.day - 1)::INT AS missing_days,
       missing_days * (SELECT avg(lines) FROM days WHERE branchnr = d.branchnr) AS expected_lines
FROM days d JOIN ends later ON later.branchnr = d.branchnr AND later.day > d.day
GROUP BY d.branchnr, d.day HAVING missing_days > 0
"""


def line_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed revenue (amount * price) with the charged line totals for each branch."""
    return tills.line_total_gaps(inputs.staged_lines(spark, data_dir))


LINE_TOTAL_GAPS_SQL = """
SELECT branchnr, count(*) AS line_count,
       count(*) FILTER (amount * price - linenettotal > 0.01) AS undercharged_lines,
       count(*) FILTER (linenettotal - amount * price > 0.01) AS overcharged_lines,
       round(sum(amount * price), 4) AS priced_revenue, round(sum(linenettotal), 4) AS charged_revenue
FROM temp_data WHERE branchnr IS NOT NULL AND isfinite(amount * price) AND isfinite(linenettotal) GROUP BY 1
"""

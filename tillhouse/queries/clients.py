"""Client RFM scoring, cohort retention and entity resolution on the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import clients
from tillhouse.queries.inputs import staged_lines
from tillhouse.queries.shared_sql import FINITE_PURCHASES


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value."""
    return clients.client_rfm_scores(staged_lines(spark, data_dir))


CLIENT_RFM_SCORES_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT clientcode, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(DISTINCT day) AS frequency, round(sum(amount * price), 4) AS monetary
    FROM {FINITE_PURCHASES} GROUP BY 1)
"""


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for client cohorts defined by month of first purchase."""
    return clients.client_cohort_retention(staged_lines(spark, data_dir))


CLIENT_COHORT_RETENTION_SQL = f"""
WITH firsts AS (
    SELECT clientcode, date_trunc('month', min(day))::DATE AS cohort_month FROM {FINITE_PURCHASES} GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_later,
       count(DISTINCT clientcode) AS active_clients, cohort_size, active_clients / cohort_size AS retention
FROM {FINITE_PURCHASES} JOIN firsts USING (clientcode) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, cohort_size
"""


def linked_client_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the client codes that parse to the same number in the marts or share a receipt."""
    return clients.linked_client_codes(staged_lines(spark, data_dir))

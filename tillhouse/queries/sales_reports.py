"""Sales reports built on the stored snowflake schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import sales_reports
from tillhouse.queries.inputs import get_stored_table_reader
from tillhouse.queries.shared_sql import finite_sum_sql

_REVENUE = finite_sum_sql("line_net_total")
_CHECKOUT_SECONDS = """CASE
    WHEN start_date <> TIMESTAMP '1970-01-01' AND end_date <> TIMESTAMP '1970-01-01' AND end_date >= start_date
    THEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6 END"""


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the eight tables into one row per sale line."""
    return sales_reports.sales_ledger(get_stored_table_reader(spark, data_dir))


SALES_LEDGER_SQL = """
SELECT sale_item_id, fisheno, sale_date, client_code, client_name, gender, salesman_name,
       branch_nr, branch_name, city, region, item_code, item_name, price, brand_name,
       category_name1, category_name2, category_name3, amount, line_net_total, line_net
FROM stored_sale_items
LEFT JOIN stored_sales USING (sale_id) LEFT JOIN stored_clients USING (client_id)
LEFT JOIN stored_salesmen USING (salesman_id) LEFT JOIN stored_branches USING (branch_id)
LEFT JOIN stored_items USING (item_id) LEFT JOIN stored_brands USING (brand_id)
LEFT JOIN stored_categories USING (category_id)
"""


def receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each receipt: line counts, distinct items, and totals with and without tax."""
    return sales_reports.receipt_baskets(get_stored_table_reader(spark, data_dir))


RECEIPT_BASKETS_SQL = f"""
SELECT sale_id, sale_date, client_id, count(sale_item_id) AS line_count,
       count(DISTINCT item_id) AS distinct_items, count(*) FILTER (amount < 0) AS return_lines,
       round({_REVENUE}, 4) AS gross, round({finite_sum_sql("line_net")}, 4) AS net
FROM stored_sales LEFT JOIN stored_sale_items USING (sale_id) GROUP BY 1, 2, 3
"""


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, receipt counts and client counts by branch, city and region, with a grand total."""
    return sales_reports.revenue_by_geography(get_stored_table_reader(spark, data_dir))


REVENUE_BY_GEOGRAPHY_SQL = f"""
SELECT CASE grouping(region, city, branch_id)
           WHEN 0 THEN 'branch' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, city, branch_id, {_REVENUE} AS revenue,
       count(DISTINCT sale_id) AS receipts, count(DISTINCT client_id) AS client_count
FROM stored_sale_items JOIN stored_sales USING (sale_id)
JOIN stored_salesmen USING (salesman_id) JOIN stored_branches USING (branch_id)
GROUP BY ROLLUP (region, city, branch_id)
"""


def revenue_by_category_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue at each level of the category hierarchy, pivoted by client gender."""
    return sales_reports.revenue_by_category_and_gender(
        get_stored_table_reader(spark, data_dir)
    )


REVENUE_BY_CATEGORY_AND_GENDER_SQL = f"""
SELECT (3 - grouping(category_name2) - grouping(category_name3))::INT AS depth,
       category_name1, category_name2, category_name3,
       round({finite_sum_sql("if(gender = 'F', line_net_total, 0)")}, 4) AS revenue_f,
       round({finite_sum_sql("if(gender = 'M', line_net_total, 0)")}, 4) AS revenue_m,
       round({finite_sum_sql("if(gender IN ('F', 'M'), 0, line_net_total)")}, 4) AS revenue_other
FROM stored_sale_items JOIN stored_items USING (item_id) JOIN stored_categories USING (category_id)
LEFT JOIN stored_sales USING (sale_id) LEFT JOIN stored_clients USING (client_id)
GROUP BY category_name1, ROLLUP (category_name2, category_name3)
"""


def top_items_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by revenue for each branch."""
    return sales_reports.top_items_per_branch(get_stored_table_reader(spark, data_dir))


TOP_ITEMS_PER_BRANCH_SQL = f"""
SELECT branch_id, (row_number() OVER (PARTITION BY branch_id ORDER BY revenue DESC, item_id))::INT AS position,
       item_id, item_code, item_name, revenue
FROM (
    SELECT branch_id, item_id, item_code, item_name, round({_REVENUE}, 4) AS revenue
    FROM stored_sale_items JOIN stored_items USING (item_id)
    JOIN stored_sales USING (sale_id) JOIN stored_salesmen USING (salesman_id)
    WHERE branch_id IS NOT NULL GROUP BY 1, 2, 3, 4)
QUALIFY position <= 10
"""


def salesman_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts, clients and revenue by salesman and month, ranked by revenue within each branch."""
    return sales_reports.salesman_monthly_results(
        get_stored_table_reader(spark, data_dir)
    )


SALESMAN_MONTHLY_RESULTS_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY month, branch_id ORDER BY revenue DESC))::INT AS branch_rank
FROM (
    SELECT salesman_id, date_trunc('month', sale_date)::DATE AS month, branch_id,
           count(DISTINCT sale_id) AS receipts, count(DISTINCT client_id) AS client_count,
           round({_REVENUE}, 4) AS revenue
    FROM stored_sales JOIN stored_salesmen USING (salesman_id) LEFT JOIN stored_sale_items USING (sale_id)
    WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3)
"""


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly share of top-level category revenue, alongside the previous month's share."""
    return sales_reports.brand_share_by_category(
        get_stored_table_reader(spark, data_dir)
    )


BRAND_SHARE_BY_CATEGORY_SQL = f"""
WITH earned AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, category_name1, brand_id, brand_name,
           round({_REVENUE}, 4) AS revenue
    FROM stored_sale_items JOIN stored_sales USING (sale_id) JOIN stored_items USING (item_id)
    JOIN stored_brands USING (brand_id) JOIN stored_categories USING (category_id)
    WHERE sale_date IS NOT NULL AND category_name1 IS NOT NULL GROUP BY 1, 2, 3, 4),
shares AS (
    SELECT * EXCLUDE (total), CASE WHEN total > 0 THEN revenue / total END AS share
    FROM (SELECT *, round(sum(revenue) OVER (PARTITION BY month, category_name1), 4) AS total FROM earned))
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p
    ON p.category_name1 = s.category_name1 AND p.brand_id = s.brand_id AND p.month + INTERVAL 1 MONTH = s.month
"""


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by revenue and assign ABC classes."""
    return sales_reports.item_abc_classes(get_stored_table_reader(spark, data_dir))


ITEM_ABC_CLASSES_SQL = f"""
WITH earned AS (
    SELECT item_id, round({_REVENUE}, 4) AS revenue, revenue::DECIMAL(28, 4) AS money
    FROM stored_items LEFT JOIN stored_sale_items USING (item_id) GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(money) OVER best AS so_far, sum(money) OVER () AS total
    FROM earned WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, item_id))
SELECT item_id, revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - money < 0.8 * total THEN 'A' WHEN so_far - money < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
UNION ALL SELECT item_id, revenue, NULL, NULL, 'none' FROM earned WHERE revenue <= 0
"""


def checkout_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt counts and checkout durations by branch and hour of day, to plan checkout staffing."""
    return sales_reports.checkout_times(get_stored_table_reader(spark, data_dir))


CHECKOUT_TIMES_SQL = f"""
SELECT branch_id, hour_of_day, receipts, n AS timed_receipts,
       durations[(n + 1) // 2] AS median_seconds, durations[(9 * n + 9) // 10] AS p90_seconds
FROM (
    SELECT branch_id, hour(sale_date)::INT AS hour_of_day, count(*) AS receipts,
           count({_CHECKOUT_SECONDS}) AS n, list_sort(list({_CHECKOUT_SECONDS}), 'ASC', 'NULLS LAST') AS durations
    FROM stored_sales JOIN stored_salesmen USING (salesman_id)
    WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
"""


def checkout_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of checkout duration on receipt line count for each branch."""
    return sales_reports.checkout_time_model(get_stored_table_reader(spark, data_dir))


CHECKOUT_TIME_MODEL_SQL = f"""
SELECT branch_id, count(*) AS receipts,
       CASE WHEN min(x) < max(x) THEN avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) END AS base_seconds,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS seconds_per_line,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r_squared
FROM (
    SELECT branch_id, sale_id, {_CHECKOUT_SECONDS} AS y, count(*) AS x
    FROM stored_sales JOIN stored_salesmen USING (salesman_id) JOIN stored_sale_items USING (sale_id)
    GROUP BY 1, 2, 3)
WHERE branch_id IS NOT NULL AND y IS NOT NULL GROUP BY 1
"""

"""Queries on selling prices and refunds in the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import prices
from tillhouse.queries.inputs import staged_lines, get_stored_table_reader
from tillhouse.tables import ITEMS

_PRICED = (
    "(FROM temp_data WHERE itemcode IS NOT NULL AND isfinite(price) AND price > 0)"
)


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's stored catalog price with its actual selling prices."""
    return prices.catalog_price_drift(
        staged_lines(spark, data_dir), get_stored_table_reader(spark, data_dir)(ITEMS)
    )


CATALOG_PRICE_DRIFT_SQL = f"""
SELECT item_id, item_code, stored_price, count(*) AS line_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       CASE WHEN isfinite(stored_price) AND stored_price > 0 THEN avg(price) / stored_price END AS drift
FROM {_PRICED}
JOIN (SELECT DISTINCT ON (item_code) item_id, item_code, price AS stored_price FROM stored_items ORDER BY item_id)
    ON itemcode = item_code
GROUP BY 1, 2, 3
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the lines whose unit price is far from the item's median price."""
    return prices.price_outliers(staged_lines(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
SELECT id, itemcode, date_, price, median_price
FROM {_PRICED}
JOIN (SELECT itemcode, list_sort(list(price))[(count(*) + 1) // 2] AS median_price FROM {_PRICED} GROUP BY 1)
    USING (itemcode)
WHERE price > 4 * median_price OR price < median_price / 4
"""


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history as validity intervals."""
    return prices.item_price_history(staged_lines(spark, data_dir))


ITEM_PRICE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT DISTINCT ON (itemcode, day) itemcode, date_::DATE AS day, price
    FROM {_PRICED} WHERE date_ IS NOT NULL GROUP BY 1, 2, 3 ORDER BY count(*) DESC, price),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY itemcode ORDER BY day)
              - row_number() OVER (PARTITION BY itemcode, price ORDER BY day) AS run
    FROM daily)
SELECT itemcode, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY itemcode ORDER BY min(day)) AS valid_to, price, count(*) AS selling_days
FROM runs GROUP BY itemcode, price, run
"""


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the client's most recent prior purchase of that item."""
    return prices.match_returns(staged_lines(spark, data_dir))


MATCH_RETURNS_SQL = """
WITH usable AS (
    FROM temp_data
    WHERE clientcode IS NOT NULL AND itemcode IS NOT NULL AND date_ IS NOT NULL
      AND isfinite(amount) AND isfinite(price)),
bought AS (
    SELECT clientcode, itemcode, date_ AS bought_at, min(price) AS bought_price
    FROM usable WHERE amount > 0 GROUP BY 1, 2, 3)
SELECT id, r.clientcode, r.itemcode, date_ AS returned_at, amount, price AS refund_price, bought_at, bought_price
FROM (FROM usable WHERE amount < 0) r
ASOF LEFT JOIN bought b ON r.clientcode = b.clientcode AND r.itemcode = b.itemcode AND date_ > bought_at
"""

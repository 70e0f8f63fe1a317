"""Market basket analysis of the staged receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import baskets
from tillhouse.queries.inputs import staged_lines


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products that are bought together, with their confidence and lift."""
    return baskets.item_pair_lift(staged_lines(spark, data_dir))


_WITH_BASKETS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY ficheno, date_) AS basket, itemcode FROM temp_data
    WHERE ficheno IS NOT NULL AND date_ IS NOT NULL AND itemcode IS NOT NULL AND isfinite(amount) AND amount > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY itemcode) AS baskets, max(basket) OVER () AS total FROM members)
"""

ITEM_PAIR_LIFT_SQL = f"""{_WITH_BASKETS}
SELECT a.itemcode AS item_a, b.itemcode AS item_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together / a.baskets AS confidence_ab, together / b.baskets AS confidence_ba,
       together * a.total / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.itemcode < b.itemcode
GROUP BY a.itemcode, b.itemcode, a.baskets, b.baskets, a.total HAVING count(*) >= 3
"""


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return baskets.item_copurchase_rank(staged_lines(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of any size, treating each receipt as a basket."""
    return baskets.frequent_item_sets(staged_lines(spark, data_dir))


FREQUENT_ITEM_SETS_SQL = f"""{_WITH_BASKETS},
holders AS (
    SELECT [itemcode] AS item_codes, basket, total FROM counted WHERE baskets >= greatest(5, total / 1000)
    UNION ALL
    SELECT list_append(item_codes, itemcode), h.basket, total
    FROM holders h JOIN members m ON m.basket = h.basket AND itemcode > item_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY item_codes, itemcode) >= greatest(5, total / 1000))
SELECT item_codes, len(item_codes)::INT AS set_size, count(*) AS baskets, count(*) / total AS support
FROM holders GROUP BY item_codes, total
"""

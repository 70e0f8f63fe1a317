"""Market basket analysis. A basket is the set of items purchased on one receipt, excluding return lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, size, struct

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import is_positive
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.session import run_concurrently
from tillhouse.tables import RECEIPT_KEY


def item_pair_lift(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence (in both directions) and lift for item pairs in at least ``min_baskets`` baskets."""
    baskets = Baskets(_get_basket_items(lines))
    pairs = baskets.frequent_pairs(min_baskets)
    for side in "ab":
        item_details = baskets.items.select("item", struct("code", "baskets")).toDF(
            side, f"about_{side}"
        )
        pairs = baskets.by_item(pairs, item_details, side)
    item_a = least("about_a", "about_b")
    item_b = greatest("about_a", "about_b")
    pair_count = col("together")
    return pairs.select(
        item_a["code"].alias("item_a"),
        item_b["code"].alias("item_b"),
        pair_count,
        item_a["baskets"].alias("baskets_a"),
        item_b["baskets"].alias("baskets_b"),
        (pair_count / item_a["baskets"]).alias("confidence_ab"),
        (pair_count / item_b["baskets"]).alias("confidence_ba"),
        (pair_count / item_a["baskets"] * baskets.count / item_b["baskets"]).alias(
            "lift"
        ),
    )


def item_copurchase_rank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each item's degree (``neighbors``) and PageRank ``score`` in the co-purchase graph."""
    baskets = Baskets(_get_basket_items(lines))
    neighbor_counts, scores = run_concurrently(
        lines.sparkSession,
        baskets.neighbor_counts,
        lambda: baskets.page_rank(iterations, damping),
    )
    ranked_items = baskets.items.join(neighbor_counts, "item").join(scores, "item")
    return ranked_items.select(col("code").alias("itemcode"), "neighbors", "score")


def frequent_item_sets(
    lines: DataFrame, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find itemsets of any size that occur in at least ``min_baskets`` baskets with support >= ``1 / one_in``."""
    itemsets = find_frequent_itemsets(
        _get_basket_items(lines), min_baskets, one_in
    ).withColumnRenamed("codes", "item_codes")
    return itemsets.select(
        "item_codes", size("item_codes").alias("set_size"), "baskets", "support"
    )


def _get_basket_items(lines: DataFrame) -> DataFrame:
    purchase_lines = lines.filter(
        all_not_null(*RECEIPT_KEY, "itemcode") & is_positive(col("amount"))
    )
    return purchase_lines.select(
        struct(*RECEIPT_KEY).alias("basket"), col("itemcode").alias("code")
    )

"""Next-purchase recommendations for each client.

Grocery clients make repeat purchases in a few categories, so the model is a two-level count model:

    P(item | client) = P(category | client) * P(item | category, client)

Each factor is estimated from the client's history and smoothed toward the global distribution. Items that a
client never bought therefore rank by popularity within their category. The top items thus come from three
candidate sets: the client's past purchases, the best sellers in the client's categories and the overall best
sellers. Scoring only those gives exactly the same result as scoring every client-item pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    desc,
    inline,
    lit,
    struct,
    to_date,
)

from tillhouse.functions.cleaning import all_not_null, null_if_placeholder
from tillhouse.functions.measures import is_positive
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.ordered import top_k
from tillhouse.session import run_concurrently, materialize, materialize_for_join

# Smoothing strength: the global prior has the same weight as this many of a client's own purchases.
PRIOR_PURCHASES = 20


def recommend_items(
    lines: DataFrame, count: int = 10, held_out_days: int = 56
) -> DataFrame:
    """Return each client's ``count`` most likely items, ranked by ``position``, with their probability as ``score``.

    The last ``held_out_days`` days are excluded from training so that they can be used for evaluation. Pass
    0 to train on all data.
    """
    purchases = _get_training_lines(lines, held_out_days)
    purchase_days = purchases.select("clientcode", "itemcode", "day").distinct()
    history = materialize(
        purchase_days.groupBy("clientcode", "itemcode").agg(F.count("*").alias("times"))
    )
    items = materialize(_compute_popularity(history, purchases))
    client_items = lookup_join(history, items, ["itemcode"])
    by_popularity = [desc("popularity"), "itemcode"]
    category_counts, top_by_category = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            client_items.groupBy("clientcode", "category").agg(
                F.sum("times").alias("in_category")
            )
        ),
        lambda: materialize(
            top_k(items, ["category"], by_popularity, count).drop("position")
        ),
    )
    clients = category_counts.groupBy("clientcode").agg(
        F.sum("in_category").alias("in_all")
    )
    best_sellers = (
        top_by_category.orderBy(*by_popularity)
        .limit(count)
        .agg(collect_list(struct(*items.columns)))
    )
    with_best_sellers = clients.select(
        "clientcode", best_sellers.scalar().alias("best_sellers")
    )

    # Client counts that a candidate source lacks default to 0, which can only lower an item's weight.
    # An item's true weight is therefore its maximum across all sources.
    client_items = lookup_join(
        materialize_for_join(client_items), category_counts, ["clientcode", "category"]
    )
    category_items = lookup_join(
        category_counts, top_by_category, ["category"]
    ).withColumn("times", lit(0))
    zero_counts = {"times": lit(0), "in_category": lit(0)}
    global_items = with_best_sellers.select(
        "clientcode", inline("best_sellers")
    ).withColumns(zero_counts)
    candidates = union_all(
        _select_top_candidates(_score_candidates(source), count)
        for source in (client_items, category_items, global_items)
    )
    top_items = _select_top_candidates(
        candidates.groupBy("clientcode", "itemcode").agg(
            F.max("weight").alias("weight")
        ),
        count,
    )

    score = col("weight") / (col("in_all") + PRIOR_PURCHASES)
    return top_items.join(clients, "clientcode").select(
        "clientcode", "position", "itemcode", score.alias("score")
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Compute each candidate's ``weight``: its probability up to a per-client normalizing constant."""
    category_weight = col("in_category") + PRIOR_PURCHASES * col("category_popularity")
    pseudo_count = PRIOR_PURCHASES * col("popularity") / col("category_popularity")
    item_probability = (col("times") + pseudo_count) / (
        col("in_category") + PRIOR_PURCHASES
    )
    return candidates.select(
        "clientcode", "itemcode", (category_weight * item_probability).alias("weight")
    )


def _select_top_candidates(scored: DataFrame, count: int) -> DataFrame:
    return top_k(scored, ["clientcode"], [desc("weight"), "itemcode"], count)


def _get_training_lines(lines: DataFrame, held_out_days: int) -> DataFrame:
    """Return purchase lines with a non-null client and item from before the hold-out period, adding ``day``."""
    valid_lines = lines.filter(
        all_not_null("clientcode", "itemcode", "date_") & is_positive(col("amount"))
    )
    valid_lines = valid_lines.withColumn("day", to_date("date_"))
    (cutoff_date,) = valid_lines.agg(date_sub(F.max("day"), held_out_days)).first()
    return valid_lines.filter(col("day") <= lit(cutoff_date))


def _compute_popularity(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each item's ``category`` from its lines, and the item's and category's shares of all purchases."""
    line_categories = purchases.select(
        "itemcode", null_if_placeholder(col("category_name1")).alias("category")
    )
    item_categories = deduplicate_by_key(
        line_categories, ["itemcode"], mostly_repeats=True
    ).fillna("", ["category"])
    items = materialize_for_join(
        history.groupBy("itemcode")
        .agg(F.sum("times").alias("times"))
        .join(item_categories, "itemcode")
    )
    category_totals = items.groupBy("category").agg(
        F.sum("times").alias("category_times")
    )
    total = history.agg(F.sum("times")).scalar()
    return lookup_join(items, category_totals, ["category"]).select(
        "itemcode",
        "category",
        (col("times") / total).alias("popularity"),
        (col("category_times") / total).alias("category_popularity"),
    )

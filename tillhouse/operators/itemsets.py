"""Frequent itemset mining for itemsets of any size, extended one item at a time.

Spark's ``FPGrowth`` is avoided because it keeps the tree of all baskets containing an item in one task's memory,
and a single large basket makes that tree deep enough to overflow the stack. Here each step is a simple count.

Intermediate state is stored as *suffixes*. Each row counts the ``baskets`` that contain every code in ``prefix``
and have the candidate extensions in ``tail``. Codes are sorted by ascending frequency to keep suffixes short,
and a code is pruned from a suffix as soon as it is infrequent in combination with the prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.keys import assign_increasing_ids
from tillhouse.session import materialize, repartition_by_key


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, one_in: int
) -> DataFrame:
    """Find all sets of ``code`` that occur in at least ``min_baskets`` baskets and have support >= 1 / ``one_in``.

    Returns the sorted ``codes``, their number of ``baskets`` and their ``support``.
    """
    members = materialize(basket_items.select("basket", "code").distinct())
    basket_count = members.select("basket").distinct().count()
    is_frequent = (col("baskets") >= min_baskets) & (
        col("baskets") * one_in >= basket_count
    )

    frequent_items = materialize(
        members.groupBy("code").agg(count("*").alias("baskets")).filter(is_frequent)
    )
    itemsets = [frequent_items.select(array("code").alias("codes"), "baskets")]
    suffixes = _merge_suffixes(_build_initial_suffixes(members, frequent_items))
    while not suffixes.isEmpty():
        extended = _extend_prefixes(suffixes)
        candidates = extended.select(
            "prefix", explode("tail").alias("code"), "baskets"
        ).groupBy("prefix", "code")
        frequent_extensions = materialize(
            candidates.agg(F.sum("baskets").alias("baskets")).filter(is_frequent)
        )
        itemsets.append(
            frequent_extensions.select(
                array_append("prefix", col("code")).alias("codes"), "baskets"
            )
        )
        suffixes = _merge_suffixes(
            _prune_infrequent_codes(extended, frequent_extensions)
        )

    support = try_divide("baskets", lit(basket_count)).alias("support")
    return union_all(itemsets).select(
        sort_array("codes").alias("codes"), "baskets", support
    )


def _build_initial_suffixes(members: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Convert each basket to a suffix with an empty prefix.

    Only frequent codes are collected. Their number is at most ``one_in`` times the mean basket size, which
    bounds the suffix length regardless of the size of the input or of any single basket.
    """
    by_basket = lookup_join(members, frequent_items, ["code"]).groupBy("basket")
    sorted_codes = by_basket.agg(
        sort_array(collect_list(struct("baskets", "code"))).alias("ranked")
    )
    return sorted_codes.selectExpr(
        "CAST(array() AS array<string>) AS prefix",
        "ranked.code AS tail",
        "1L AS baskets",
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix code but the last, keeping the codes after it as the new suffix.

    Positions are repartitioned before the suffixes are replicated, so a long suffix is spread across tasks.
    """
    positions = suffixes.selectExpr(
        "id", "explode(sequence(1, size(tail) - 1)) AS place"
    )
    return lookup_join(
        repartition_by_key(positions, "id", "place"),
        suffixes,
        ["id"],
        hot=HotKeys(positions, ["id"]),
    ).selectExpr(
        "array_append(prefix, tail[place - 1]) AS prefix",
        "slice(tail, place + 1, size(tail)) AS tail",
        "baskets",
    )


def _prune_infrequent_codes(
    suffixes: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    allowed_codes = frequent_extensions.groupBy("prefix").agg(
        collect_list("code").alias("allowed")
    )
    extendable = lookup_join(
        suffixes, allowed_codes.filter(size("allowed") > 1), ["prefix"]
    )
    return extendable.select(
        "prefix", array_intersect("tail", "allowed").alias("tail"), "baskets"
    )


def _merge_suffixes(suffixes: DataFrame) -> DataFrame:
    """Materialize the suffixes that can still yield a larger itemset, merging duplicates and summing their counts."""
    extendable = suffixes.filter(size("tail") > 1)
    return materialize(
        assign_increasing_ids(
            extendable.groupBy("prefix", "tail").agg(F.sum("baskets").alias("baskets")),
            "id",
        )
    )

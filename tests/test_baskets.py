"""Tests for co-occurrence metrics against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    create_df_from_ddl,
)
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.queries.baskets import item_copurchase_rank


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, code) for basket_id, basket in enumerate(baskets) for code in basket
    ]
    return create_df_from_ddl(spark, "basket bigint, code string", rows + rows[:20])


def reference_centrality(baskets, iterations, damping=0.85):
    """Compute each item code's neighbor count and PageRank from the explicit weighted graph."""
    weights = defaultdict(Counter)
    for basket in baskets:
        for source, target in permutations(basket, 2):
            weights[source][target] += 1
    codes = set().union(*baskets)
    scores = dict.fromkeys(codes, 1 / len(codes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            codes, sum(scores[code] for code in codes if not weights[code]) / len(codes)
        )
        for source, targets in weights.items():
            total_weight = targets.total()
            for target, weight in targets.items():
                contributions[target] += scores[source] * weight / total_weight
        scores = {
            code: (1 - damping) / len(codes) + damping * contributions[code]
            for code in codes
        }
    return [(code, len(weights[code]), scores[code]) for code in codes]


@pytest.fixture(scope="module")
def mixed():
    """Return many small baskets, overlapping large baskets, and items that are always bought alone."""
    rng = random.Random(3)
    codes = [f"c{i}" for i in range(150)]
    sizes = [rng.randint(1, 4) for _ in range(150)] + [140, 90, 90, 60, 30, 12, 9, 9]
    return [set(rng.sample(codes[: max(size + 10, 25)], size)) for size in sizes] + [
        {"alone"},
        {"alone"},
        {"solo"},
    ]


@pytest.fixture(scope="module")
def baskets(strained, mixed):
    return Baskets(create_basket_items_df(strained, mixed), large=8)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_when_large_baskets_are_handled_separately(
    baskets, mixed, min_baskets
):
    code_by_item = dict(collect_rows(baskets.items, "item", "code"))
    actual = [
        (*sorted([code_by_item[a], code_by_item[b]]), n)
        for a, b, n in collect_rows(baskets.frequent_pairs(min_baskets))
    ]
    counts = Counter(
        pair for basket in mixed for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        actual, [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    )


def test_neighbor_counts_and_page_rank_match_reference(baskets, mixed):
    ranked_df = baskets.items.join(baskets.neighbor_counts(), "item").join(
        baskets.page_rank(3, 0.85), "item"
    )
    assert_same_rows(
        ranked_df.select("code", "neighbors", "score"), reference_centrality(mixed, 3)
    )


def test_page_rank_recovers_from_lost_cache_blocks(spark, mixed, monkeypatch):
    original_method = Baskets._with_pots

    def drop_cached_blocks_then_call(*args):
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().removeRdd(
                rdd.id()
            )
        return original_method(*args)

    monkeypatch.setattr(Baskets, "_with_pots", drop_cached_blocks_then_call)
    baskets = Baskets(create_basket_items_df(spark, mixed), large=200)
    scores_df = baskets.items.join(baskets.page_rank(5, 0.85), "item").select(
        "code", "score"
    )
    assert_same_rows(
        scores_df, [(code, score) for code, _, score in reference_centrality(mixed, 5)]
    )


def test_large_basket_is_not_expanded_into_pairs(spark):
    # Expanding this basket would produce five billion pairs.
    size = 100_000
    large_basket_df = spark.range(size).select(
        lit(-1).alias("basket"), col("id").cast("string").alias("code")
    )
    baskets = Baskets(
        large_basket_df.union(
            create_basket_items_df(spark, [{"1", "2"}, {"1", "2", "extra"}])
        )
    )
    assert collect_rows(baskets.frequent_pairs(3), "together") == [(3,)]
    degree_counts_df = baskets.neighbor_counts().groupBy("neighbors").count()
    assert_same_rows(degree_counts_df, [(size - 1, size - 2), (size, 2), (2, 1)])


@pytest.mark.parametrize(
    "min_baskets, one_in, threshold", [(5, 1000, 5), (2, 10, 13), (500, 1000, 500)]
)
def test_finds_all_frequent_itemsets(spark, min_baskets, one_in, threshold):
    rng = random.Random(5)
    random_baskets = [
        set(rng.sample("abcdefghi", rng.randint(1, 7))) for _ in range(120)
    ] + [{"rare"}]
    counts = Counter(
        itemset
        for basket in random_baskets
        for size in range(1, 8)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(itemset), n, n / len(random_baskets))
        for itemset, n in counts.items()
        if n >= threshold
    ]
    assert_same_rows(
        find_frequent_itemsets(
            create_basket_items_df(spark, random_baskets), min_baskets, one_in
        ),
        expected,
    )


def test_itemset_support_includes_basket_with_all_frequent_items(strained):
    triples = [[f"{i}{letter}" for letter in "abc"] for i in range(500)]
    all_codes = [code for triple in triples for code in triple]
    expected = [
        list(itemset)
        for triple in triples
        for size in (1, 2, 3)
        for itemset in combinations(triple, size)
    ]
    itemsets_df = find_frequent_itemsets(
        create_basket_items_df(strained, [all_codes, *triples * 4]),
        min_baskets=5,
        one_in=1000,
    )
    assert_same_rows(itemsets_df, [(codes, 5, 5 / 2001) for codes in expected])


def test_copurchase_rank_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    receipts = connect_duckdb(data_dir).sql(
        """SELECT list(DISTINCT itemcode) FROM temp_data
        WHERE itemcode IS NOT NULL AND ficheno IS NOT NULL AND date_ IS NOT NULL AND isfinite(amount) AND amount > 0
        GROUP BY ficheno, date_"""
    )
    expected = reference_centrality(
        [set(codes) for (codes,) in receipts.fetchall()], 20
    )
    assert_same_rows(item_copurchase_rank(spark, data_dir), expected)

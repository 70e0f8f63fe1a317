"""Compare operators with brute-force results, using a hot key and a session that partitions even small groups."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, xxhash64

from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_rows,
    create_df_from_ddl,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.keys import (
    anti_join_by_key,
    assign_sequential_ids,
    drop_exact_duplicates,
    deduplicate_by_key,
    except_distinct,
)
from tillhouse.operators.ordered import (
    exact_quantiles,
    asof_join,
    running_totals,
    top_k,
)
from tillhouse.operators.sampling import repeatable_sample
from tillhouse.operators.sessions import build_event_spans, merge_spans


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(strained, draw, how):
    keys = draw.choices([1, None, 2, 3, 4, 5], [40, 30, 5, 5, 5, 5], k=300)
    df = create_df_from_ddl(strained, "key int, n bigint", zip(keys, range(300)))
    lookup_df = create_df_from_ddl(
        strained,
        "key bigint, name string",
        [(1, "hot"), (2, "two"), (None, "none"), (2**40, "far")],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(strained):
    df = strained.range(0, 6000, numPartitions=24).select(lit(1).alias("key"))
    joined_df = lookup_join(
        df,
        create_df_from_ddl(strained, "key int, name string", [(1, "hot")]),
        ["key"],
        "left",
    )
    partition_counts = Counter(collect_rows(joined_df, spark_partition_id(), "name"))
    assert sum(partition_counts.values()) == 6000 and len(partition_counts) > 1


def test_salted_lookup_join_preserves_unhashable_columns(strained):
    df = strained.range(600).selectExpr(
        "1 AS key", "id AS `a.b`", "struct(map(1, id)) AS tags", "parse_json('1')"
    )
    joined_df = lookup_join(
        df, create_df_from_ddl(strained, "key int, name string", [(1, "hot")]), ["key"]
    )
    assert joined_df.columns == [*df.columns, "name"] and joined_df.count() == 600


def test_hot_key_detection_handles_multiple_join_keys(strained):
    df = strained.range(0, 9000, numPartitions=300).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS skewed"
    )
    hot_keys = HotKeys(df, ["id"], ["skewed"], ["id", "skewed"])
    assert hot_keys.hashes(["skewed"]) == [df.select(xxhash64("skewed")).first()[0]]
    assert (
        hot_keys.hashes(["id"])
        == hot_keys.hashes(["id", "skewed"])
        == HotKeys(df.limit(0), ["id"]).hashes(["id"])
        == []
    )


def test_drop_exact_duplicates_preserves_values_at_any_input_size(spark, strained):
    rows = [
        (1, -0.0),
        (2, -0.0),
        (2, -0.0),
        (3, math.nan),
        (3, math.nan),
        (None, 1.0),
        (None, 1.0),
    ]
    for session in (spark, strained):
        deduplicated_df = drop_exact_duplicates(
            create_df_from_ddl(session, "id bigint, amount double", rows), ["id"]
        )
        assert sorted(str(amount) for _, amount in deduplicated_df.collect()) == [
            "-0.0",
            "-0.0",
            "1.0",
            "1.0",
            "nan",
        ]


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("mostly_repeats", [False, True])
def test_deduplicate_by_key_keeps_one_whole_row_with_nulls_last(spark, mostly_repeats):
    rows = [
        ("k", "b", 1),
        ("k", "a", None),
        ("k", "a", 9),
        ("k", None, 0),
        ("other", None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        create_df_from_ddl(spark, "key string, name string, n bigint", rows * 2),
        ["key"],
        mostly_repeats,
    )
    assert_same_rows(deduplicated_df, [("k", "a", 9), ("other", None, None)])


def test_anti_join_distinguishes_null_positions_in_composite_key(spark):
    incoming_df = create_df_from_ddl(
        spark, "a string, b string", [("x", None), (None, "x"), (None, None)]
    )
    existing_df = create_df_from_ddl(
        spark, "a string, b string", [("x", None), (None, None), (None, None)]
    )
    assert collect_rows(anti_join_by_key(incoming_df, existing_df, ["a", "b"])) == [
        (None, "x")
    ]


def test_except_distinct_deduplicates_with_null_and_nan_safe_equality(spark):
    existing = [("x", None), (None, math.nan), ("only seen", 1.0)]
    incoming = [*existing[:2], ("x", math.nan), (None, None)] * 2
    new_df = except_distinct(
        *(
            create_df_from_ddl(spark, "a string, b double", rows)
            for rows in (incoming, existing)
        )
    )
    assert_same_rows(new_df, [("x", math.nan), (None, None)])


@pytest.mark.parametrize("partitions", [1, 13])
def test_sequential_ids_follow_sort_order_regardless_of_partitioning(
    strained, draw, partitions
):
    codes = [str(number) for number in draw.sample(range(10_000), 500)] + [
        "",
        "é",
        "😀",
        "￿",
    ]
    df = create_df_from_ddl(strained, "code string", zip(codes)).repartition(partitions)
    assert_same_rows(
        assign_sequential_ids(df, "id", ["code"], start=10),
        enumerate(sorted(codes), start=10),
    )


def test_running_totals_accumulate_across_partitions(strained, draw):
    rows = [
        (draw.choice(["hot", "hot", "hot", "cold", None]), step, draw.randint(1, 9))
        for step in range(200)
    ]
    totals_df = running_totals(
        create_df_from_ddl(strained, "g string, step bigint, w bigint", rows),
        ["g"],
        ["step"],
        ["w"],
    )

    def sum_weights(group, before_step):
        return sum(
            weight
            for row_group, step, weight in rows
            if row_group == group and step < before_step
        )

    assert_same_rows(
        totals_df,
        [
            (*row, sum_weights(row[0], row[1]), sum_weights(row[0], math.inf))
            for row in rows
        ],
    )


def test_quantiles_are_exact(strained, draw):
    groups = {
        "hot": [draw.randint(0, 99) for _ in range(410)],
        "tied": [5] * 10 + [6],
        "single": [3],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            create_df_from_ddl(strained, "g string, v bigint", rows),
            ["g"],
            "v",
            quantiles,
        ),
        expected,
    )


def test_asof_join_matches_latest_prior_event_across_partitions(strained, draw):
    events = [
        ("hot", 10, 7),
        ("hot", 10, 4),
        ("hot", 150, 9),
        ("cold", 5, 1),
        ("unprobed", 1, 1),
    ]
    probes = [("hot", time) for time in range(200)] + [
        ("cold", 5),
        ("cold", 6),
        ("cold", 6),
        ("new", 9),
    ]

    def get_expected_match(key, time):
        prior_events = [
            (-event_time, value)
            for event_key, event_time, value in events
            if event_key == key and event_time < time
        ]
        return (
            (key, time, -min(prior_events)[0], min(prior_events)[1])
            if prior_events
            else (key, time, None, None)
        )

    probes_df = create_df_from_ddl(strained, "k string, t bigint", probes)
    events_df = create_df_from_ddl(strained, "k string, t bigint, v bigint", events)
    matched_df = asof_join(probes_df, events_df, ["k"], "t", "v").select(
        "k", "t", "match.*"
    )
    assert_same_rows(matched_df, [get_expected_match(*probe) for probe in probes])


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(0, 100, numPartitions=4).withColumn("low", col("id") < 90),
        ["low"],
        [desc("id")],
        2,
    )
    top_df.explain()
    assert (
        "Partial"
        in capsys.readouterr().out.rpartition("WindowGroupLimit")[2].splitlines()[0]
    )
    assert_same_rows(
        top_df, [(99, False, 1), (98, False, 2), (89, True, 1), (88, True, 2)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    chain = draw.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    edges += [
        (draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = [
        (node, min(group))
        for group in reference_connected_components(edges)
        for node in group - {min(group)}
    ]
    assert_same_rows(
        connected_components(create_df_from_ddl(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_sample_is_deterministic_per_seed_and_samples_duplicates_independently(
    strained,
):
    df = strained.range(9000).select(greatest("id", lit(2999)).alias("n"))
    sample_counts = Counter(collect_rows(repeatable_sample(df, 0.1, seed=1)))
    assert (
        Counter(
            collect_rows(
                repeatable_sample(df.repartition(5), 0.1, seed=1, copies_per_block=70)
            )
        )
        == sample_counts
    )
    assert Counter(collect_rows(repeatable_sample(df, 0.1, seed=2))) != sample_counts
    assert 230 < sample_counts[(2999,)] < 370 and 780 < sample_counts.total() < 1020
    assert repeatable_sample(df, 1.0, seed=1, copies_per_block=70).count() == 9000


def test_sessionization_matches_sequential_reference(spark, draw):
    gap = timedelta(minutes=7)
    start = datetime(2024, 1, 31, 20)
    times = sorted(
        start + timedelta(minutes=draw.randrange(600), microseconds=draw.randrange(2))
        for _ in range(150)
    )
    expected = []
    for time in times:
        if expected and time - expected[-1][2] <= gap:
            expected[-1] = ("k", expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append(("k", time, time, 1))
    events_df = create_df_from_ddl(
        spark,
        "key string, t timestamp_ntz, n bigint",
        [("k", time, 1) for time in times],
    )
    assert_same_rows(
        merge_spans(
            build_event_spans(events_df, "key", "t", gap, ["n"]), "key", gap, ["n"]
        ),
        expected,
    )

"""Test that store attributes stay consistent across deliveries, against a sequential reference implementation."""

import math
import random
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_deliveries_df,
    make_line,
    collect_rows,
)
from tillhouse.jobs.stores import (
    CONFLICTING_STORES,
    CONFLICTING_LINES,
    enforce_store_consistency,
)
from tillhouse.queries.deliveries import enforce_stores_across_runs
from tillhouse.tables import BRANCHES, STAGING


def reference_enforce_stores(rows):
    deliveries, known_stores, staged_count = defaultdict(list), {}, 0
    for row in rows:
        deliveries[row["delivered_at"]].append(row)
    for delivered_at, lines in sorted(deliveries.items()):
        store_variants = defaultdict(set)
        for row in lines:
            branch_nr, *names = (
                row[column] for column in ("branchnr", "branch", "city", "region")
            )
            coordinates = (
                None if not x or math.isnan(x) else x
                for x in (row["latitude"], row["longitude"])
            )
            if None not in (branch_nr, *names):
                store_variants[branch_nr].add((*names, *coordinates))
        conflicts = [
            len(variants)
            for branch_nr, variants in store_variants.items()
            if len(variants | known_stores.get(branch_nr, set())) > 1
        ]
        if not conflicts:
            known_stores, staged_count = (
                known_stores | store_variants,
                staged_count + len(lines),
            )
        status = "refused" if conflicts else "committed"
        yield delivered_at, len(lines), len(conflicts), conflicts.count(
            1
        ), status, staged_count, len(known_stores)


def test_rejected_delivery_does_not_affect_later_deliveries(spark, warehouse):
    cities_per_delivery = [
        {1: "A"},
        {1: "B", 2: "B"},
        {2: "C"},
        {2: "D", 3: "D"},
        {3: "E", 1: "A"},
    ]
    delivery_times = [datetime(2024, 1, day) for day in range(1, 6)]
    rows = [
        make_line(delivered_at=t, branchnr=n, city=city)
        for t, cities in zip(delivery_times, cities_per_delivery)
        for n, city in cities.items()
    ]
    enforce_store_consistency(warehouse, create_deliveries_df(spark, rows[:1]))
    initial_stores = collect_rows(warehouse.read(BRANCHES))
    report_df = enforce_store_consistency(warehouse, create_deliveries_df(spark, rows))

    assert [row.status for row in sorted(report_df.collect())] == [
        "committed",
        "refused",
    ] * 2 + ["committed"]
    assert_same_rows(
        warehouse.read(BRANCHES).select("branch_nr", "city"),
        [(1, "A"), (2, "C"), (3, "E")],
    )
    assert set(initial_stores) < set(collect_rows(warehouse.read(BRANCHES)))
    assert_same_rows(
        warehouse.read(CONFLICTING_STORES),
        [(delivery_times[1], 1), (delivery_times[3], 2)],
    )
    assert (
        warehouse.read(STAGING).count()
        == warehouse.read(CONFLICTING_LINES).count()
        == 4
    )

    version = warehouse.snapshot().version
    assert_same_rows(
        enforce_store_consistency(warehouse, create_deliveries_df(spark, rows)),
        collect_rows(report_df),
    )
    assert warehouse.snapshot().version == version


@pytest.mark.parametrize("last_days", [[0, 20], [3, 11, 20]])
def test_splitting_deliveries_across_runs_gives_same_result(
    spark, warehouse, last_days
):
    rng = random.Random(5)
    rows = [
        make_line(
            delivered_at=datetime(2024, 1, rng.randint(1, 20)),
            branchnr=rng.choice([None, *range(9)]),
            city=rng.choice(["A", "A", "A", "a", None]),
            latitude=rng.choice([0.0, -0.0, math.nan, None]),
        )
        for _ in range(70)
    ]
    for last_day in last_days:
        input_rows = [row for row in rows if row["delivered_at"].day <= last_day]
        report_df = enforce_store_consistency(
            warehouse, create_deliveries_df(spark, input_rows)
        )
    assert_same_rows(report_df, list(reference_enforce_stores(rows)))


def test_sample_deliveries_match_reference(spark, data_root):
    rows = pq.read_table(f"{data_root}/sf0.01/daily_lines.parquet").to_pylist()
    assert_same_rows(
        enforce_stores_across_runs(spark, f"{data_root}/sf0.01"),
        list(reference_enforce_stores(rows)),
    )

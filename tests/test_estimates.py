"""Tests that sketch and sampling estimates stay within their stated error bounds."""

import math

import pytest

from tests.odd_tables import write_odd_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_line,
    create_lines_df,
    collect_rows,
)
from tillhouse.jobs.summaries import DAILY_CLIENT_SKETCHES, add_to_client_sketches
from tillhouse.plans.estimates import approx_active_clients, approx_heavy_keys
from tillhouse.queries import estimates
from tillhouse.queries import shared_sql as sql

DATED_PURCHASES = f"(SELECT *, date_::DATE AS day FROM {sql.purchases_sql('temp_data', 'date_')} WHERE day NOTNULL)"


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return f"{data_root}/sf0.1"
    path = str(tmp_path_factory.mktemp("odd"))
    write_odd_tables(path)
    return path


def pair_estimates_with_exact(estimates_df, data_dir, exact_sql, key_size):
    """Pair the estimated and exact values by key, asserting that both results have the same keys."""
    approx_rows = collect_rows(estimates_df)
    exact_rows = connect_duckdb(data_dir).sql(exact_sql).fetchall()
    assert sorted(row[:key_size] for row in approx_rows) == sorted(
        row[:key_size] for row in exact_rows
    )
    return [
        (approx[key_size:], exact[key_size:])
        for approx, exact in zip(sorted(approx_rows), sorted(exact_rows))
    ]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_clients_by_day_and_gender(spark, folder):
    exact_sql = f"SELECT {sql.DAY}, gender, count(*), count(DISTINCT clientcode) FROM {sql.PURCHASES} GROUP BY 1, 2"
    for approx, exact in pair_estimates_with_exact(
        estimates.approx_clients_by_day_and_gender(spark, folder), folder, exact_sql, 2
    ):
        assert approx[0] == exact[0] and is_close_count(approx[1], exact[1])


def test_active_clients(spark, folder):
    exact_sql = f"""
        SELECT d.day, count(DISTINCT clientcode) FILTER (p.day > d.day - 7), count(DISTINCT clientcode)
        FROM (SELECT DISTINCT day FROM {DATED_PURCHASES}) d
        JOIN (SELECT DISTINCT day, clientcode FROM {DATED_PURCHASES}) p ON p.day BETWEEN d.day - 29 AND d.day
        GROUP BY 1"""
    for approx, exact in pair_estimates_with_exact(
        estimates.approx_active_clients(spark, folder), folder, exact_sql, 1
    ):
        assert all(map(is_close_count, approx, exact))


def test_sketches_handle_late_and_duplicate_lines(spark, warehouse):
    for codes in (["1", "2"], ["002", "3"]):
        add_to_client_sketches(
            warehouse,
            create_lines_df(spark, [make_line(clientcode=code) for code in codes]),
        )
    assert collect_rows(
        approx_active_clients(warehouse.read(DAILY_CLIENT_SKETCHES)).drop("day")
    ) == [(3, 3)]


def test_receipt_quantiles(spark, folder):
    exact_sql = """
        SELECT branchnr, list_sort(list(value)) FROM (
            SELECT branchnr, round(sum(linenettotal), 4) AS value FROM temp_data
            WHERE branchnr NOTNULL AND ficheno NOTNULL AND date_ NOTNULL AND isfinite(linenettotal)
            GROUP BY branchnr, ficheno, date_)
        GROUP BY 1"""
    for (count, *quantiles), (values,) in pair_estimates_with_exact(
        estimates.approx_receipt_quantiles(spark, folder), folder, exact_sql, 1
    ):
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_heavy_keys(spark, folder):
    exact_sql = """
        SELECT name, value, count(*) AS lines, sum(count(*)) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT (SELECT clientcode, itemcode, salesman FROM temp_data) ON COLUMNS(*))
        GROUP BY 1, 2 QUALIFY lines * 100 >= total"""
    assert all(
        approx == exact
        for approx, exact in pair_estimates_with_exact(
            estimates.approx_heavy_keys(spark, folder), folder, exact_sql, 2
        )
    )


def test_heavy_keys_avoid_single_partition_shuffle(spark):
    code_expr = """CASE WHEN id % 2 = 1 THEN NULL WHEN id % 200 = 0 THEN 'everywhere' WHEN id < 6062 THEN 'in one place'
                   WHEN id % 200 = 2 THEN 'just too rare' ELSE string(id) END AS code"""
    lines_df = spark.range(0, 600_000, numPartitions=100).selectExpr(
        code_expr, "string(NULL) AS blank"
    )
    heavy_keys_df = approx_heavy_keys(lines_df, ["code", "blank"])
    assert (
        "SinglePartition"
        not in heavy_keys_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        heavy_keys_df,
        [("code", value, 3000, 300_000) for value in ("everywhere", "in one place")],
    )
    assert approx_heavy_keys(lines_df.limit(0), ["code"]).isEmpty()


def test_sampled_revenue(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', day)::DATE, count(*), sum(amount * price), sum((amount * price) ^ 2)
        FROM {DATED_PURCHASES} GROUP BY 1"""
    for approx, exact in pair_estimates_with_exact(
        estimates.sampled_revenue_estimate(spark, folder), folder, exact_sql, 1
    ):
        (count, sample_size, estimate), (exact_count, revenue, sum_of_squares) = (
            approx,
            exact,
        )
        assert (
            count == exact_count
            and abs(sample_size - count / 10) <= 1.8 * math.sqrt(count) + 1
        )
        assert math.isinf(revenue) or abs(estimate - revenue) <= 18 * math.sqrt(
            sum_of_squares
        )

"""Test that physical plans scan only the required data and broadcast only inputs known to be small."""

import re

import pytest
from pyspark.sql.functions import col, expr

from tests.support import LOAD_TIME
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import anti_join_by_key
from tillhouse.plans import marts, sales_reports, sheets, snowflake
from tillhouse.queries import inputs
from tillhouse.queries.catalog import named_queries
from tillhouse.session import fits_broadcast, materialize, materialize_for_join
from tillhouse.tables import SALE_ITEMS, STAGING


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.001"


def capture_executed_plans(spark, action):
    """Run `action` and return (final plan tree, full plan description) for each SQL execution it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    previous_execution_id = status_store.executionsList().last().executionId()
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        previous_execution_id + 1,
        status_store.executionsList().last().executionId() + 1,
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    return [(re.split(r"== Initial Plan|\n\n", plan)[0], plan) for plan in plans]


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_purchases_use_one_column_pruned_scan_and_no_shuffle(spark, sample, plan_of):
    plan = plan_of(marts.to_purchases(inputs.staged_lines(spark, sample), LOAD_TIME))
    assert get_scanned_columns(plan) == [set(marts.PURCHASE_COLUMNS)]
    assert "IsNotNull(price)" in plan and "Exchange" not in plan


def test_rollup_uses_partial_aggregation_and_one_shuffle(spark, sample, plan_of):
    plan = plan_of(marts.date_purchases(inputs.read_purchases(spark, sample)))
    assert get_scanned_columns(plan) == [{"clientcode", "price", "amount", "date_"}]
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "variants",
    [snowflake.store_variants, snowflake.client_variants, snowflake.product_variants],
)
def test_variants_use_hash_aggregation_without_sort(spark, sample, plan_of, variants):
    plan = plan_of(variants(inputs.staged_lines(spark, sample)))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_brands_are_deduplicated_before_sort(spark, sample, plan_of):
    plan = plan_of(snowflake.build_brands(inputs.staged_lines(spark, sample)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("Sort")


def test_cells_are_validated_and_converted_without_python_udfs(spark, sample, plan_of):
    plan = plan_of(
        sheets.stage_lines(
            sheets.validate_lines(inputs.read_sheet_cells(spark, sample))
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_join_is_eliminated_for_table_without_files(spark, warehouse, sample, plan_of):
    lines_df = inputs.staged_lines(spark, sample)
    empty_df = warehouse.read(STAGING)
    assert "Join" not in plan_of(
        anti_join_by_key(lines_df, empty_df, ["id"])
    ) + plan_of(anti_join_by_key(empty_df, lines_df, ["id"]))


def test_ledger_broadcasts_small_parent_tables_and_salts_only_hot_keys(
    spark, strained, sample, plan_of
):
    broadcast_plan = plan_of(
        sales_reports.sales_ledger(inputs.get_stored_table_reader(spark, sample))
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    shuffle_plan = plan_of(
        sales_reports.sales_ledger(inputs.get_stored_table_reader(strained, sample))
    )
    assert "_salt" not in shuffle_plan and "Broadcast" not in shuffle_plan

    read_table = inputs.get_stored_table_reader(strained, sample)
    skewed_item_id = expr("if(sale_item_id % 3 = 0, 1, item_id)")
    skewed_df = read_table(SALE_ITEMS).withColumn("item_id", skewed_item_id)
    skewed_plan = plan_of(
        sales_reports.sales_ledger(
            lambda table: skewed_df if table == SALE_ITEMS else read_table(table)
        )
    )
    assert "_salt" in skewed_plan and "Broadcast" not in skewed_plan


@pytest.mark.parametrize(
    "name, most_scans, most_searches",
    [("normalize_staging", 6, 2), ("lost_sale_lines", 4, 3), ("sales_ledger", 0, 4)],
)
def test_large_inputs_stay_within_scan_and_hot_key_search_limits(
    strained, sample, name, most_scans, most_searches
):
    plans = capture_executed_plans(
        strained, lambda: named_queries()[name](strained, sample).collect()
    )
    scan_locations = [
        re.search(rf"\({node_id}\) Scan parquet.*?Location: (.*?)\n", plan, re.DOTALL)[
            1
        ]
        for tree, plan in plans
        for node_id in re.findall(r"Scan parquet +\((\d+)\)", tree)
    ]
    assert (
        scan_locations
        and sum(STAGING.name in location for location in scan_locations) <= most_scans
    )
    assert 1 <= sum("approx_top_k" in plan for _, plan in plans) <= most_searches


def test_aggregate_of_large_input_is_broadcast_only_after_materialization(
    spark, plan_of
):
    aggregated_df = (
        spark.range(5_000_000).select((col("id") % 3).alias("id")).distinct()
    )
    assert not fits_broadcast(aggregated_df)
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(spark.range(10**12), materialize_for_join(aggregated_df), ["id"])
    )


def test_input_of_unknown_size_prevents_broadcast(spark):
    known_size_df = materialize(spark.range(3))
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id bigint")
    assert fits_broadcast(known_size_df) and not fits_broadcast(
        known_size_df.union(unknown_size_df)
    )

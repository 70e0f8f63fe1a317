"""Approximate aggregates from sketches and samples. All sketches are bounded in size and mergeable across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import is_finite, line_revenue, round_money
from tillhouse.functions.times import start_of_day, start_of_month
from tillhouse.operators.joins import sketch_merge_group
from tillhouse.plans.marts import dated_purchases
from tillhouse.tables import RECEIPT_KEY

# HyperLogLog with 2^14 buckets: 8 kB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000

# Sketch entries per possible heavy hitter. Keeps the count error below a fifth of a heavy hitter's count.
_ENTRIES_PER_HEAVY_KEY = 15


def approx_clients_by_day_and_gender(purchases: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct clients for each row of the daily gender rollup."""
    return purchases.groupBy(start_of_day(col("timestamp")).alias("day"), "gender").agg(
        count("*").alias("purchase_count"),
        hll_sketch_estimate(_client_sketch()).alias("approx_clients"),
    )


def daily_client_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``clients`` for each ``day`` with a purchase."""
    return dated_purchases(lines).groupBy("day").agg(_client_sketch().alias("clients"))


def approx_active_clients(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct active clients over trailing windows ending on each day in ``sketches``."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    unions = {
        days: hll_union_agg(when(col("age") < days, col("clients")))
        for days in window_days
    }
    trailing_counts = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        F.min("age").alias("age"),
        *(
            hll_sketch_estimate(union).alias(f"clients_{days}d")
            for days, union in unions.items()
        ),
    )
    return trailing_counts.filter(col("age") == 0).drop("age")


def approx_receipt_quantiles(
    lines: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the receipt count and approximate percentiles of receipt value for each branch."""
    valid_lines = lines.filter(
        all_not_null("branchnr", *RECEIPT_KEY) & is_finite(col("linenettotal"))
    )
    receipts = valid_lines.groupBy("branchnr", *RECEIPT_KEY).agg(
        round_money(F.sum("linenettotal")).alias("value")
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    )
    return receipts.groupBy("branchnr").agg(
        count("*").alias("receipts"), *quantile_columns
    )


def approx_heavy_keys(
    lines: DataFrame,
    columns: Sequence[str] = ("clientcode", "itemcode", "salesman"),
    one_in: int = 100,
) -> DataFrame:
    """Find heavy hitters: values that make up at least ``1 / one_in`` of a string column's non-null rows.

    Tasks are split into a fixed number of groups, and a global heavy hitter must be a heavy hitter in at
    least one of them. For each column and group, a frequent-items sketch yields at most ``2 * one_in``
    candidates with no false negatives. A second pass counts only those candidates, so neither pass shuffles
    the long tail of rare values.
    """
    values = lines.unpivot([], list(columns), "column_name", "value").filter(
        isnotnull("value")
    )
    top_values = expr(
        f"approx_top_k(value, {2 * one_in}, {_ENTRIES_PER_HEAVY_KEY * one_in}).item"
    ).alias("values")
    top_by_group = (
        values.select("*", sketch_merge_group())
        .groupBy("column_name", "group")
        .agg(top_values)
    )
    candidates = top_by_group.select(
        "column_name", explode("values").alias("value")
    ).distinct()
    candidates = broadcast(candidates.withColumn("key_value", col("value")))

    joined = values.join(candidates, ["column_name", "value"], "left")
    counts = joined.groupBy("column_name", "key_value").agg(
        count("*").alias("approx_lines")
    )
    counts = counts.withColumn(
        "total_lines", F.sum("approx_lines").over(Window.partitionBy("column_name"))
    )
    return counts.filter(
        isnotnull("key_value") & (col("approx_lines") * one_in >= col("total_lines"))
    )


def sampled_revenue_estimate(
    purchases: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Estimate the monthly revenue of dated purchases from a ``sample`` drawn with the given ``fraction``."""
    month = start_of_month(col("day")).alias("month")
    counts = purchases.groupBy(month).agg(count("*").alias("purchase_count"))
    sample_totals = sample.groupBy(month).agg(
        count("*").alias("sampled"), F.sum(line_revenue()).alias("revenue")
    )
    return counts.join(sample_totals, "month", "left").select(
        *counts.columns,
        zeroifnull("sampled").alias("sampled"),
        (zeroifnull("revenue") / fraction).alias("revenue_estimate"),
    )


def _client_sketch() -> Column:
    return hll_sketch_agg("clientcode", _SKETCH_PRECISION)

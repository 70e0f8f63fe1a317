"""Reports on the records that normalization silently drops, computed from staged lines without running a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tillhouse.functions.cleaning import all_not_null, nan_to_null
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.plans import snowflake
from tillhouse.plans.marts import is_purchase
from tillhouse.session import materialize_for_join
from tillhouse.tables import RECEIPT_KEY

_ITEM_DROP_REASONS = ("no_name", "no_price", "no_brand", "no_category")


def lost_items(lines: DataFrame) -> DataFrame:
    """Find item codes that have no valid line, with a line count for each drop reason."""
    variants = lines.groupBy(
        "itemcode",
        "brandcode",
        (snowflake.has_brand_fields() & (col("brandcode") != "")).alias("loads_brand"),
        isnull("itemname").alias("no_name"),
        nan_to_null(col("price")).isNull().alias("no_price"),
        (~snowflake.has_clean_category()).alias("no_category"),
    )
    variants = materialize_for_join(variants.count())

    brands = materialize_for_join(
        variants.filter("loads_brand").select("brandcode").distinct()
    ).withColumn("no_brand", lit(False))
    variants = lookup_join(
        variants.filter(isnotnull("itemcode")), brands, ["brandcode"], "left"
    )
    by_item = variants.fillna({"no_brand": True}).groupBy("itemcode")
    reason_counts = by_item.agg(
        F.sum("count").alias("line_count"),
        *(
            sum_or_zero(when(col(reason), col("count"))).alias(reason)
            for reason in _ITEM_DROP_REASONS
        ),
        bool_and(greatest(*_ITEM_DROP_REASONS)).alias("lost"),
    )
    return reason_counts.filter("lost").drop("lost")


def find_dropped_receipts(lines: DataFrame) -> DataFrame:
    """Find receipts with no line whose client and salesman would both be loaded."""
    flags = snowflake.has_branch_fields().alias(
        "loads_branch"
    ), snowflake.has_client_fields().alias("loads_client")
    variants = materialize_for_join(
        lines.select(
            *RECEIPT_KEY, "clientcode", "salesman", "branchnr", *flags
        ).distinct()
    )
    salesmen = materialize_for_join(
        variants.select("salesman", "branchnr", "loads_branch").distinct()
    )
    salesmen = salesmen.join(
        salesmen.filter("loads_branch").select("branchnr"), "branchnr", "left_semi"
    )
    dimensions = {"salesman": salesmen, "clientcode": variants.filter("loads_client")}

    headers = variants.filter(all_not_null(*RECEIPT_KEY)).select(
        *RECEIPT_KEY, *dimensions
    )
    hot_keys = HotKeys(headers, *([key] for key in dimensions))
    for key, dimension in dimensions.items():
        known_keys = materialize_for_join(dimension.select(key).distinct()).withColumn(
            f"known_{key}", lit(True)
        )
        headers = lookup_join(headers, known_keys, [key], "left", hot=hot_keys)
    is_loadable = all_not_null("known_salesman", "known_clientcode")
    receipts = headers.groupBy(*RECEIPT_KEY).agg(bool_or(is_loadable).alias("loaded"))
    return receipts.filter(~col("loaded")).drop("loaded")


def lost_sale_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would not be loaded as sale items, with the first applicable ``reason``."""
    dropped_lines = _with_drop_reason(lines, ["id"]).filter(isnotnull("reason"))
    return dropped_lines.select("id", *RECEIPT_KEY, "itemcode", "reason")


def reconcile_marts_with_sale_items(lines: DataFrame, load_time: datetime) -> DataFrame:
    """Compute daily line counts and revenue, grouped by inclusion in the purchases fact and the sale items."""
    revenue = nan_to_null(col("amount")) * nan_to_null(col("price"))
    lines_with_revenue = lines.withColumns(
        {"in_purchases": is_purchase(), "revenue": revenue}
    )
    day = to_date(coalesce("date_", timestamp_ntz_lit(load_time))).alias("day")
    return (
        _with_drop_reason(lines_with_revenue, ["in_purchases", "revenue"])
        .groupBy(day, "in_purchases", isnull("reason").alias("in_sale_items"))
        .agg(count("*").alias("line_count"), sum_or_zero("revenue").alias("revenue"))
    )


def _with_drop_reason(lines: DataFrame, extra_columns: list[str]) -> DataFrame:
    """Add a drop ``reason`` by joining to the dropped receipts and items, which are far fewer than the loaded ones."""
    flagged_lines = lines.select(
        *extra_columns,
        *RECEIPT_KEY,
        "itemcode",
        snowflake.has_measures().alias("measured"),
    )
    dropped_receipts = materialize_for_join(find_dropped_receipts(lines)).withColumn(
        "receipt_lost", lit(True)
    )
    dropped_items = materialize_for_join(
        lost_items(lines).select("itemcode")
    ).withColumn("item_lost", lit(True))
    hot_keys = HotKeys(lines, RECEIPT_KEY, ["itemcode"])
    flagged_lines = lookup_join(
        flagged_lines, dropped_receipts, RECEIPT_KEY, "left", hot=hot_keys
    )
    flagged_lines = lookup_join(
        flagged_lines, dropped_items, ["itemcode"], "left", hot=hot_keys
    )
    reason = (
        when(~all_not_null(*RECEIPT_KEY), "no_receipt_key")
        .when(col("receipt_lost"), "receipt_not_loaded")
        .when(isnull("itemcode") | col("item_lost"), "item_not_loaded")
        .when(~col("measured"), "null_measure")
    )
    return flagged_lines.withColumn("reason", reason)

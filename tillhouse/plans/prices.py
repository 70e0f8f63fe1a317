"""Analysis of actual selling prices, which the single catalog price in the items table does not capture."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    row_number,
    to_date,
    when,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import is_finite, is_positive
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.ordered import exact_quantiles, asof_join
from tillhouse.session import materialize_for_join


def catalog_price_drift(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each sold item's catalog and selling prices; ``drift`` is ``mean_price / stored_price``."""
    price_stats = _filter_priced_lines(lines).groupBy(
        col("itemcode").alias("item_code")
    )
    price_stats = price_stats.agg(
        count("*").alias("line_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("mean_price"),
    )
    catalog_prices = items.select(
        "item_id", "item_code", col("price").alias("stored_price")
    )
    drift = when(
        is_positive(col("stored_price")), col("mean_price") / col("stored_price")
    )
    joined = deduplicate_by_key(catalog_prices, ["item_code"]).join(
        price_stats, "item_code"
    )
    return joined.select(
        *catalog_prices.columns, *price_stats.columns[1:], drift.alias("drift")
    )


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` per ``itemcode``, using only lines with a positive price."""
    return materialize_for_join(
        exact_quantiles(
            _filter_priced_lines(lines),
            ["itemcode"],
            "price",
            {"median_price": Fraction(1, 2)},
        )
    )


def price_outliers(lines: DataFrame, factor: float = 4) -> DataFrame:
    """Find lines priced above ``median * factor`` or below ``median / factor`` for their item."""
    priced_lines = _filter_priced_lines(lines).select(
        "id", "itemcode", "date_", "price"
    )
    price = col("price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price < median / factor)
    return lookup_join(priced_lines, median_prices(lines), ["itemcode"]).filter(
        is_outlier
    )


def item_price_history(lines: DataFrame) -> DataFrame:
    """Build each item's price history as validity intervals (SCD Type 2). Days without sales do not end an interval.

    The daily price is the mode, with ties broken by the lowest price. The windows run over one row per item
    and day, so partition size is bounded by the number of days.
    """
    dated_lines = _filter_priced_lines(lines).filter(isnotnull("date_"))
    price_counts = dated_lines.groupBy(
        "itemcode", to_date("date_").alias("day"), "price"
    ).count()
    candidates = price_counts.select(
        "itemcode", "day", (-col("count")).alias("rarity"), "price"
    )
    daily_prices = deduplicate_by_key(candidates, ["itemcode", "day"])

    item_window = Window.partitionBy("itemcode")
    ordered_window = item_window.orderBy("day")
    numbered_days = daily_prices.withColumns(
        {
            "day_number": row_number().over(ordered_window),
            "day_count": count("*").over(item_window),
            "changed": ~lag("price").over(ordered_window).eqNullSafe(col("price")),
        }
    )
    next_start = coalesce(lead("day_number").over(ordered_window), col("day_count") + 1)
    return numbered_days.filter("changed").select(
        "itemcode",
        col("day").alias("valid_from"),
        lead("day").over(ordered_window).alias("valid_to"),
        "price",
        (next_start - col("day_number")).alias("selling_days"),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return line to the time and price of the client's most recent prior purchase of that item."""
    has_finite_measures = is_finite(col("amount")) & is_finite(col("price"))
    valid_lines = lines.filter(
        all_not_null("clientcode", "itemcode", "date_") & has_finite_measures
    )
    valid_lines = valid_lines.select(
        "id", "clientcode", "itemcode", "date_", "amount", "price"
    )
    returns = materialize_for_join(valid_lines.filter(col("amount") < 0))
    purchases = valid_lines.filter(col("amount") > 0)
    return asof_join(
        returns, purchases, ["clientcode", "itemcode"], "date_", "price"
    ).select(
        "id",
        "clientcode",
        "itemcode",
        col("date_").alias("returned_at"),
        "amount",
        col("price").alias("refund_price"),
        col("match.date_").alias("bought_at"),
        col("match.price").alias("bought_price"),
    )


def _filter_priced_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("itemcode") & is_positive(col("price")))

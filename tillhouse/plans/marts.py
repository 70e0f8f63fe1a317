"""The purchases fact table, its daily rollups and revenue totals.

The marts are built from staged lines rather than from the snowflake schema. The two drop different lines,
so their totals differ; ``plans.losses`` reconciles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
)

from tillhouse.functions.cleaning import nan_to_null
from tillhouse.functions.measures import (
    is_finite,
    line_revenue,
    ratio,
    round_money,
    sum_or_zero,
)
from tillhouse.functions.parsing import to_long
from tillhouse.functions.times import start_of_day, start_of_month, timestamp_or_default
from tillhouse.operators.frames import union_all
from tillhouse.tables import (
    DATE_PURCHASES,
    DATE_PURCHASES_BY_GENDER,
    PURCHASES,
    TableReader,
)

# Placeholder for a missing gender, since the marts contain no nulls. It is grouped separately from ''.
UNKNOWN_GENDER = "None"

# The staging columns needed to build a purchase.
PURCHASE_COLUMNS = ["clientcode", "gender", "price", "amount", "date_"]


def is_purchase() -> Column:
    """Return whether a staged line has an integer client code, a price and an amount. Never null."""
    has_measures = (
        isnotnull("price") & ~isnan("price") & isnotnull("amount") & ~isnan("amount")
    )
    return has_measures & to_long(col("clientcode")).isNotNull()


def to_purchases(
    lines: DataFrame, load_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per purchase line, retaining duplicates, zero values and returns.

    Missing timestamps default to ``load_time``. ``keep`` lists additional columns to pass through.
    """
    timestamp = timestamp_or_default(col("date_"), load_time).alias("timestamp")
    return _select_purchases(lines, timestamp, *keep)


def dated_purchases(lines: DataFrame) -> DataFrame:
    """Return only purchases with a known ``day``, for analyses that imputed timestamps would distort."""
    return _select_purchases(
        lines.filter(isnotnull("date_")), to_date("date_").alias("day")
    )


def finite_purchases(lines: DataFrame) -> DataFrame:
    """Return the dated purchases that have a finite price and amount."""
    return dated_purchases(lines).filter(
        is_finite(col("price")) & is_finite(col("amount"))
    )


def _select_purchases(lines: DataFrame, *extra_columns: Column | str) -> DataFrame:
    # is_purchase() validates the client code's format, so a simple cast is sufficient.
    client_code = col("clientcode").try_cast("bigint").alias("clientcode")
    gender = coalesce("gender", lit(UNKNOWN_GENDER)).alias("gender")
    return lines.filter(is_purchase()).select(
        client_code, gender, "price", "amount", *extra_columns
    )


def rejected_purchases(lines: DataFrame) -> DataFrame:
    """Return the lines that fail purchase validation, unchanged, with the first applicable ``reason``."""
    reason = (
        when(isnull("clientcode"), "missing_clientcode")
        .when(to_long(col("clientcode")).isNull(), "bad_clientcode")
        .when(nan_to_null(col("price")).isNull(), "missing_price")
        .otherwise("missing_amount")
    )
    return lines.filter(~is_purchase()).withColumn("reason", reason)


def amount_price_gender(lines: DataFrame) -> DataFrame:
    """Extract the amount, price and gender of every line, exactly as staged, for external analysis."""
    return lines.select("amount", "price", "gender")


def date_purchases(purchases: DataFrame) -> DataFrame:
    """Compute the total quantity, the sum of prices and their ratio per day."""
    return _daily_rollup(purchases, DATE_PURCHASES.key)


def date_purchases_by_gender(purchases: DataFrame) -> DataFrame:
    """Compute the total quantity, the sum of prices and their ratio per day and gender."""
    return _daily_rollup(purchases, DATE_PURCHASES_BY_GENDER.key)


def merge_rollups(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two rollups without rereading the underlying purchases. Existing rows keep their ``id``."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        F.max("id").alias("id"), *_rollup_measures("date_amount", "date_price")
    )


def _daily_rollup(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    purchases_with_day = purchases.withColumn("day", start_of_day(col("timestamp")))
    return purchases_with_day.groupBy(*keys).agg(*_rollup_measures("amount", "price"))


def _rollup_measures(amount_column: str, price_column: str) -> list[Column]:
    """Build the aggregate expressions for a rollup.

    ``average_price`` is the sum of unit prices divided by total quantity, not a mean price or revenue per unit.
    """
    total_quantity = F.sum(amount_column)
    price_sum = F.sum(price_column)
    average_price = ratio(price_sum, total_quantity)
    return [
        total_quantity.alias("date_amount"),
        price_sum.alias("date_price"),
        average_price.alias("average_price"),
    ]


def total_revenue(purchases: DataFrame) -> DataFrame:
    """Return a single row with the sum of amount times price, or 0 if there are no purchases."""
    return purchases.agg(sum_or_zero(line_revenue()).alias("revenue"))


def revenue_for_gender(purchases: DataFrame, gender: str) -> DataFrame:
    """Return a single row with the revenue of the purchases that match ``gender`` exactly."""
    revenue = total_revenue(purchases.filter(col("gender") == gender))
    return revenue.select(lit(gender).alias("gender"), "revenue")


def monthly_purchases(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count, first and last timestamps, and revenue per month."""
    return purchases.groupBy(start_of_month(col("timestamp")).alias("month")).agg(
        count("*").alias("purchase_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(line_revenue()).alias("revenue"),
    )


def mart_totals(read: TableReader) -> DataFrame:
    """Compute control totals for the three marts. Sums and date ranges match if the marts are consistent."""
    rollup_columns = ("date_amount", "date_price", "day")
    columns_by_mart = {
        PURCHASES: ("amount", "price", "timestamp"),
        DATE_PURCHASES: rollup_columns,
        DATE_PURCHASES_BY_GENDER: rollup_columns,
    }
    return union_all(
        read(mart).agg(
            lit(mart.name).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_zero(amount_column).alias("amount_total"),
            sum_or_zero(price_column).alias("price_total"),
            start_of_day(F.min(time_column)).alias("first_day"),
            start_of_day(F.max(time_column)).alias("last_day"),
        )
        for mart, (amount_column, price_column, time_column) in columns_by_mart.items()
    )


def rolling_revenue_by_gender(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per gender, with its 7-day rolling sum, running total and value a week earlier.

    The windows run over daily aggregates, so partition size is bounded by the number of days.
    """
    daily_revenue = (
        finite_purchases(lines)
        .groupBy("gender", "day")
        .agg(F.sum(line_revenue()).alias("exact"))
    )
    window = Window.partitionBy("gender").orderBy(unix_date("day"))
    frame_bounds = {
        "revenue": (0, 0),
        "revenue_7d": (-6, 0),
        "running_revenue": (Window.unboundedPreceding, 0),
        "week_ago_revenue": (-7, -7),
    }
    sums = {
        name: round_money(F.sum("exact").over(window.rangeBetween(*bounds)))
        for name, bounds in frame_bounds.items()
    }
    return daily_revenue.withColumns(sums).drop("exact")

"""Reports on the snowflake schema. Each takes a ``read`` function, such as that of a warehouse snapshot.

Revenue is the sum of ``line_net_total``. Returns reduce it, and null, NaN and infinite values count as 0.
Where possible, sale items are pre-aggregated per receipt or per item before joining.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    zeroifnull,
)

from tillhouse.functions.cleaning import null_if_epoch
from tillhouse.functions.measures import (
    MONEY_DECIMALS,
    finite_or_zero,
    round_money,
    sum_or_zero,
)
from tillhouse.functions.times import seconds_between, start_of_month
from tillhouse.operators.joins import HotKeys, lookup_join, join_parents
from tillhouse.operators.ordered import exact_quantiles, running_totals, top_k
from tillhouse.session import materialize
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORIES,
    CATEGORY_COLUMNS,
    CLIENTS,
    ITEMS,
    SALE_ITEMS,
    SALES,
    SALESMEN,
    TableReader,
)

# An item qualifies for a class if higher-ranked items account for less than this percentage of total revenue.
_ABC_LIMITS = {"A": 80, "B": 95}


def sales_ledger(read: TableReader) -> DataFrame:
    """Return one denormalized row per sale item. Unmatched foreign keys produce nulls and never drop the row."""
    branches = read(BRANCHES).drop("latitude", "longitude")
    salesmen = join_parents(read(SALESMEN), branches, how="left")
    sales_hot_keys = HotKeys(read(SALES), ["client_id"], ["salesman_id"])
    sales = join_parents(
        read(SALES).drop("start_date", "end_date"),
        read(CLIENTS),
        how="left",
        hot=sales_hot_keys,
    )
    items = join_parents(
        read(ITEMS), read(BRANDS).drop("brand_code"), read(CATEGORIES), how="left"
    )
    # Join salesmen and their branches last to keep their string columns out of the earlier shuffles.
    lines = join_parents(read(SALE_ITEMS), sales, items, how="left")
    lines = lookup_join(lines, salesmen, ["salesman_id"], "left", hot=sales_hot_keys)
    receipt_columns = ["fisheno", "sale_date", "client_code", "client_name", "gender"]
    salesman_columns = ["salesman_name", "branch_nr", "branch_name", "city", "region"]
    item_columns = ["item_code", "item_name", "price", "brand_name", *CATEGORY_COLUMNS]
    return lines.select(
        "sale_item_id",
        *receipt_columns,
        *salesman_columns,
        *item_columns,
        "amount",
        "line_net_total",
        "line_net",
    )


def receipt_baskets(read: TableReader) -> DataFrame:
    """Summarize each receipt: counts of lines, distinct items and returns, and totals with and without tax."""
    baskets = read(SALE_ITEMS).groupBy("sale_id")
    baskets = baskets.agg(
        F.count("*").alias("line_count"),
        count_distinct("item_id").alias("distinct_items"),
        count_if(col("amount") < 0).alias("return_lines"),
        round_money(F.sum(_revenue())).alias("gross"),
        round_money(F.sum(finite_or_zero(col("line_net")))).alias("net"),
    )
    receipts = read(SALES).select("sale_id", "sale_date", "client_id")
    return receipts.join(baskets, "sale_id", "left").fillna(0, baskets.columns[1:])


def revenue_by_geography(read: TableReader) -> DataFrame:
    """Roll up revenue, receipt counts and distinct clients by branch, city and region, with a grand total."""
    branches = read(BRANCHES).select("branch_id", "region", "city")
    salesmen = join_parents(read(SALESMEN).drop("salesman_name"), branches)
    receipts = join_parents(
        read(SALES).select("sale_id", "client_id", "salesman_id"), salesmen
    )
    # Pre-aggregate by branch and client so the rollup has fewer rows to expand.
    by_client = (
        receipts.join(_revenue_by(read, "sale_id"), "sale_id")
        .groupBy("region", "city", "branch_id", "client_id")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("receipts"))
    )
    level = get(lit(["branch", "city", "region", "total"]), bit_count(grouping_id()))
    rolled_up = by_client.rollup("region", "city", "branch_id").agg(
        level.alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("receipts").alias("receipts"),
        count_distinct("client_id").alias("client_count"),
    )
    # A rollup over empty input has no grand total row, so add a placeholder that sums to zero.
    placeholder_total = rolled_up.sparkSession.range(1).select(
        lit("total").alias("level")
    )
    return (
        rolled_up.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("level", "region", "city", "branch_id")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("revenue", "receipts", "client_count")
            )
        )
    )


def revenue_by_category_and_gender(read: TableReader) -> DataFrame:
    """Compute revenue at each level of the category hierarchy, split by gender (F, M and all others)."""
    genders = (
        read(CLIENTS).filter(col("gender").isin("F", "M")).select("client_id", "gender")
    )
    sales_with_gender = join_parents(
        read(SALES).select("sale_id", "client_id"), genders
    ).drop("client_id")
    lines = join_parents(_lines(read), sales_with_gender, how="left")
    by_item = lines.groupBy("item_id", "gender").agg(F.sum("revenue").alias("revenue"))
    item_categories = join_parents(
        read(ITEMS).select("item_id", "category_id"), read(CATEGORIES)
    )

    def sum_revenue_for(gender: str | None) -> Column:
        return round_money(
            sum_or_zero(when(col("gender").eqNullSafe(gender), col("revenue")))
        )

    grouping_sets = [CATEGORY_COLUMNS[:depth] for depth in (1, 2, 3)]
    by_category = by_item.join(item_categories, "item_id").groupingSets(
        grouping_sets, *CATEGORY_COLUMNS
    )
    return by_category.agg(
        (len(CATEGORY_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        sum_revenue_for("F").alias("revenue_f"),
        sum_revenue_for("M").alias("revenue_m"),
        sum_revenue_for(None).alias("revenue_other"),
    ).select("depth", *CATEGORY_COLUMNS, "revenue_f", "revenue_m", "revenue_other")


def top_items_per_branch(read: TableReader, count: int = 10) -> DataFrame:
    """Return the top ``count`` items by revenue for each branch, breaking ties by lowest item id."""
    lines = join_parents(_lines(read), _get_sales_with_branch(read, "sale_id"))
    item_revenue = lines.groupBy("branch_id", "item_id").agg(
        round_money(F.sum("revenue")).alias("revenue")
    )
    matched_items = item_revenue.join(read(ITEMS), "item_id", "left_semi")
    top_items = top_k(matched_items, ["branch_id"], [desc("revenue"), "item_id"], count)
    enriched_items = top_items.join(read(ITEMS), "item_id")
    return enriched_items.select(
        "branch_id", "position", "item_id", "item_code", "item_name", "revenue"
    )


def salesman_monthly_results(read: TableReader) -> DataFrame:
    """Compute each salesman's monthly receipt count, distinct clients, revenue and revenue rank within the branch."""
    receipts = _dated_sales(read).join(_revenue_by(read, "sale_id"), "sale_id", "left")
    monthly_totals = receipts.groupBy("salesman_id", "month").agg(
        F.count("*").alias("receipts"),
        count_distinct("client_id").alias("client_count"),
        round_money(sum_or_zero("revenue")).alias("revenue"),
    )
    rank = F.rank().over(
        Window.partitionBy("branch_id", "month").orderBy(desc("revenue"))
    )
    return monthly_totals.join(read(SALESMEN), "salesman_id").select(
        "salesman_id",
        "month",
        "branch_id",
        "receipts",
        "client_count",
        "revenue",
        rank.alias("branch_rank"),
    )


def brand_share_by_category(read: TableReader) -> DataFrame:
    """Compute each brand's monthly revenue share of its top-level category, with the prior calendar month's share."""
    lines = join_parents(_lines(read), _dated_sales(read).select("sale_id", "month"))
    by_item = lines.groupBy("item_id", "month").agg(F.sum("revenue").alias("revenue"))
    top_level_categories = (
        read(CATEGORIES)
        .filter(isnotnull("category_name1"))
        .select("category_id", "category_name1")
    )
    items = join_parents(
        read(ITEMS).select("item_id", "brand_id", "category_id"), top_level_categories
    )
    by_brand = (
        by_item.join(items, "item_id")
        .groupBy("month", "category_name1", "brand_id")
        .agg(round_money(F.sum("revenue")).alias("revenue"))
        .join(read(BRANDS), "brand_id")
    )

    # Join the category totals back, since a window would put all brands of the largest category in one partition.
    join_keys = ["month", "category_name1"]
    by_brand = materialize(
        by_brand.select(*join_keys, "brand_id", "brand_name", "revenue")
    )
    category_totals = by_brand.groupBy(*join_keys).agg(
        round_money(F.sum("revenue")).alias("total")
    )
    share = when(col("total") > 0, col("revenue") / col("total"))
    shares = (
        lookup_join(by_brand, category_totals, join_keys)
        .withColumn("share", share)
        .drop("total")
    )

    brand_window = Window.partitionBy("category_name1", "brand_id").orderBy("month")
    is_consecutive_month = lag("month").over(brand_window) == add_months("month", -1)
    return shares.withColumn(
        "previous_share", when(is_consecutive_month, lag("share").over(brand_window))
    )


def item_abc_classes(read: TableReader) -> DataFrame:
    """Rank all items by revenue and assign ABC classes.

    A covers the first 80% of revenue, B the next 15% and C the rest. Items without positive revenue get 'none'.
    """
    items = (
        read(ITEMS)
        .select("item_id")
        .join(_revenue_by(read, "item_id"), "item_id", "left")
    )
    items = items.withColumn("revenue", round_money(zeroifnull("revenue")))
    # Use decimal running totals so floating-point error cannot misclassify an item exactly on a class boundary.
    decimal_revenue = col("revenue").try_cast(f"decimal(28, {MONEY_DECIMALS})")
    item_measures = items.withColumns(
        {"earns": col("revenue") > 0, "money": decimal_revenue, "items": lit(1)}
    )
    ranked_items = running_totals(
        item_measures, ["earns"], [desc("revenue"), "item_id"], ["money", "items"]
    )

    has_revenue = col("earns")
    preceding_revenue = col("money_before")
    total = col("money_total")
    abc_class = when(~has_revenue, "none")
    for name, percent in _ABC_LIMITS.items():
        abc_class = abc_class.when(preceding_revenue * 100 < total * percent, name)
    cumulative_share = (preceding_revenue + col("money")).cast("double") / total.cast(
        "double"
    )
    return ranked_items.select(
        "item_id",
        "revenue",
        when(has_revenue, col("items_before") + 1).alias("position"),
        when(has_revenue, cumulative_share).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def checkout_times(read: TableReader) -> DataFrame:
    """Compute the receipt count and exact median and p90 checkout seconds per branch and hour of day."""
    sales = _get_sales_with_branch(read, "sale_date", "start_date", "end_date").filter(
        isnotnull("sale_date")
    )
    hour = F.hour("sale_date").alias("hour_of_day")
    checkouts = sales.select("branch_id", hour, _checkout_seconds().alias("seconds"))
    group_keys = ["branch_id", "hour_of_day"]
    counts = checkouts.groupBy(*group_keys).agg(
        F.count("*").alias("receipts"), F.count("seconds").alias("timed_receipts")
    )
    fractions = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return counts.join(
        exact_quantiles(checkouts, group_keys, "seconds", fractions), group_keys, "left"
    )


def checkout_time_model(read: TableReader) -> DataFrame:
    """Fit a least squares regression of checkout seconds on receipt line count for each branch."""
    sales = _get_sales_with_branch(read, "sale_id", "start_date", "end_date")
    durations = sales.select(
        "sale_id", "branch_id", _checkout_seconds().alias("y")
    ).filter(isnotnull("y"))
    line_counts = read(SALE_ITEMS).groupBy("sale_id").agg(F.count("*").alias("x"))
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    return (
        durations.join(line_counts, "sale_id")
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("receipts"),
            when(x_varies, regr_intercept("y", "x")).alias("base_seconds"),
            when(x_varies, regr_slope("y", "x")).alias("seconds_per_line"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
    )


def _revenue() -> Column:
    return finite_or_zero(col("line_net_total"))


def _lines(read: TableReader) -> DataFrame:
    return read(SALE_ITEMS).select("sale_id", "item_id", _revenue().alias("revenue"))


def _revenue_by(read: TableReader, id_column: str) -> DataFrame:
    return read(SALE_ITEMS).groupBy(id_column).agg(F.sum(_revenue()).alias("revenue"))


def _dated_sales(read: TableReader) -> DataFrame:
    return (
        read(SALES)
        .filter(isnotnull("sale_date"))
        .withColumn("month", start_of_month(col("sale_date")))
    )


def _get_sales_with_branch(read: TableReader, *columns: str) -> DataFrame:
    """Return the given sales columns plus ``branch_id``, excluding sales that have no branch.

    A sale is linked to a branch only through its salesman.
    """
    salesmen = read(SALESMEN).filter(isnotnull("branch_id")).drop("salesman_name")
    return join_parents(read(SALES).select(*columns, "salesman_id"), salesmen).drop(
        "salesman_id"
    )


def _checkout_seconds() -> Column:
    """Return the checkout duration in seconds, or null if a timestamp is missing or the end precedes the start."""
    start = null_if_epoch(col("start_date"))
    end = null_if_epoch(col("end_date"))
    return when(end >= start, seconds_between(start, end))

"""Data quality checks for till and upload errors that pass load validation but distort the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    sha2,
    to_date,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import is_finite, line_revenue, round_money
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.session import materialize_for_join
from tillhouse.tables import RECEIPT_KEY

# Tills round each line total to a cent, so only larger differences from amount * price are significant.
_ROUNDING_TOLERANCE = 0.01

# Maps each conflict flag to a column that should be constant across a receipt's lines.
_HEADER_FLAGS = {
    "several_clients": "clientcode",
    "several_sellers": "salesman",
    "several_stores": "branchnr",
}


def repeated_workbooks(uploads: DataFrame) -> DataFrame:
    """Return uploads that are byte-for-byte duplicates of an earlier upload.

    Loads identify files by name, so the lines of a duplicate are counted twice.
    ``first_file_name`` and ``first_arrived_at`` identify the earliest upload with the same content.
    """
    digests = materialize_for_join(
        uploads.select(
            sha2("file_bytes", 256).alias("digest"), "arrived_at", "file_name"
        )
    )
    originals = deduplicate_by_key(digests, ["digest"]).toDF(
        "digest", "first_arrived_at", "first_file_name"
    )
    duplicates = lookup_join(digests, originals, ["digest"]).filter(
        col("file_name") != col("first_file_name")
    )
    return duplicates.select(
        "file_name", "arrived_at", "first_file_name", "first_arrived_at"
    )


def conflicting_receipts(lines: DataFrame) -> DataFrame:
    """Return receipts with multiple clients, salesmen or stores. The sales table keeps only one of each."""
    headers = (
        lines.filter(all_not_null(*RECEIPT_KEY))
        .groupBy(*RECEIPT_KEY, *_HEADER_FLAGS.values())
        .count()
    )
    flags = (
        coalesce(F.min(name) < F.max(name), lit(False)).alias(flag)
        for flag, name in _HEADER_FLAGS.items()
    )
    receipts = headers.groupBy(*RECEIPT_KEY).agg(
        F.sum("count").alias("line_count"), *flags
    )
    return receipts.filter(greatest(*_HEADER_FLAGS))


def missing_store_days(lines: DataFrame) -> DataFrame:
    """Return the date gaps for each store, between its first line and the latest date in the dataset.

    The rollups cannot distinguish a missing delivery from a day without sales. ``expected_lines`` estimates
    the missing volume as the gap length times the store's mean line count per day with sales.
    """
    daily_counts = materialize_for_join(
        lines.filter(isnotnull("date_"))
        .groupBy("branchnr", to_date("date_").alias("day"))
        .count()
    )
    (latest_day,) = daily_counts.agg(F.max("day")).first()
    store_window = Window.partitionBy("branchnr")
    next_day = coalesce(
        lead("day").over(store_window.orderBy("day")), date_add(lit(latest_day), 1)
    )
    missing_days = datediff(next_day, "day") - 1
    gaps = daily_counts.filter(isnotnull("branchnr")).select(
        "branchnr",
        date_add("day", 1).alias("first_day"),
        date_sub(next_day, 1).alias("last_day"),
        missing_days.alias("missing_days"),
        (missing_days * avg("count").over(store_window)).alias("expected_lines"),
    )
    return gaps.filter(col("missing_days") > 0)


def line_total_gaps(lines: DataFrame) -> DataFrame:
    """Reconcile charged line totals against amount times price for each store.

    The marts compute revenue as amount times price, while the sales reports use the line total. Discounts
    and incorrect totals therefore make them differ even for lines present in both.
    """
    charged_total = col("linenettotal")
    valid_lines = lines.filter(
        isnotnull("branchnr") & is_finite(line_revenue()) & is_finite(charged_total)
    )
    return valid_lines.groupBy("branchnr").agg(
        count("*").alias("line_count"),
        count_if(line_revenue() - charged_total > _ROUNDING_TOLERANCE).alias(
            "undercharged_lines"
        ),
        count_if(charged_total - line_revenue() > _ROUNDING_TOLERANCE).alias(
            "overcharged_lines"
        ),
        round_money(F.sum(line_revenue())).alias("priced_revenue"),
        round_money(F.sum(charged_total)).alias("charged_revenue"),
    )

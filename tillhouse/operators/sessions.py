"""Sessionization of events by key and inactivity gap.

Events are pre-aggregated by key into time buckets as wide as the gap, since events in one bucket always share
a session. This reduces a hot key to a few rows per hour regardless of its event count, and only those rows go
through a window. Sessions have the same schema as these spans, so new events can be merged into existing sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, to_date

from tillhouse.functions.times import second_of_day


def build_event_spans(
    events: DataFrame,
    key_column: str,
    time_column: str,
    gap: timedelta,
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate events by key and time bucket into ``first_time``, ``last_time`` and the sum of each measure."""
    if gap < timedelta(seconds=1):
        raise ValueError("the gap must be at least a second")
    time_bucket = floor(second_of_day(col(time_column)) / int(gap.total_seconds()))
    by_bucket = events.groupBy(
        key_column, to_date(time_column).alias("_day"), time_bucket.alias("_slot")
    )
    sums = (F.sum(name).alias(name) for name in measures)
    spans = by_bucket.agg(
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
        *sums,
    )
    return spans.drop("_day", "_slot")


def merge_spans(
    spans: DataFrame, key_column: str, gap: timedelta, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key_column).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", col("first_time") - max_previous_end > lit(gap)
    )
    with_session_ids = flagged.withColumn("_session", count_if("_opens").over(window))
    sums = (F.sum(name).alias(name) for name in measures)
    bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    return (
        with_session_ids.groupBy(key_column, "_session")
        .agg(*bounds, *sums)
        .drop("_session")
    )

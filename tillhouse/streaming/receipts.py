"""Streaming jobs that aggregate lines into receipts and shopping visits. Lines may arrive weeks apart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import finite_or_zero, round_money
from tillhouse.functions.times import NO_PERIOD
from tillhouse.jobs.updates import (
    rebalance_by_period,
    get_partitions,
    delete_and_insert,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sessions import build_event_spans, merge_spans
from tillhouse.session import temporary_copy
from tillhouse.sources.warehouse import Load
from tillhouse.streaming.sink import StreamJob
from tillhouse.tables import RECEIPT_KEY, Table

RECEIPT_PARTS = Table(
    "receipt_parts",
    "ficheno string, date_ timestamp_ntz, delivered_at timestamp_ntz, line_count bigint, unrounded double",
    day_of="date_",
)
RECEIPT_TOTALS = Table(
    "receipt_totals",
    "ficheno string, date_ timestamp_ntz, line_count bigint, total double, deliveries bigint, "
    "first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz",
    key=tuple(RECEIPT_KEY),
    day_of="date_",
)
# Visits are partitioned by start date. The few that extend past the next day have a null ``day``.
CLIENT_VISITS = Table(
    "client_visits",
    "clientcode string, first_time timestamp_ntz, last_time timestamp_ntz, line_count bigint, "
    "total double, unrounded double, day date",
    key=("clientcode", "first_time"),
    day_of="day",
)

VISIT_GAP = timedelta(minutes=30)


def receipt_totals(deliveries: DataFrame) -> StreamJob:
    """Build a job that maintains one up-to-date row per receipt in ``receipt_totals``.

    Partial aggregates per receipt and delivery are stored in ``receipt_parts``, so delivery counts stay
    exact even when a delivery spans several micro-batches. Each batch recomputes only the receipts it
    contains, and rewrites only the sale date partitions that already hold one of them.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        sum_exprs = F.sum("line_count").alias("line_count"), F.sum("unrounded").alias(
            "unrounded"
        )
        parts = rebalance_by_period(
            RECEIPT_PARTS,
            batch_df.groupBy(*RECEIPT_KEY, "delivered_at").agg(*sum_exprs),
        )
        affected_keys = load.append(RECEIPT_PARTS, parts).select(RECEIPT_KEY)
        partitions = get_partitions(RECEIPT_PARTS, affected_keys)

        def read_affected_rows(table: Table) -> DataFrame:
            return lookup_join(
                load.read(table, partitions), affected_keys, RECEIPT_KEY, "left_semi"
            )

        receipts = read_affected_rows(RECEIPT_PARTS).groupBy(*RECEIPT_KEY)
        totals = receipts.agg(
            *sum_exprs,
            count_distinct("delivered_at").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        totals = totals.withColumn("total", round_money("unrounded"))
        delete_and_insert(
            load, RECEIPT_TOTALS, read_affected_rows(RECEIPT_TOTALS), totals
        )

    lines = deliveries.filter(all_not_null(*RECEIPT_KEY)).select(
        *RECEIPT_KEY, "delivered_at", *_line_measures()
    )
    return StreamJob(RECEIPT_TOTALS.name, lines, process_batch)


def client_visits(deliveries: DataFrame, gap: timedelta = VISIT_GAP) -> StreamJob:
    """Build a job that sessionizes each client's lines into ``client_visits``.

    Consecutive lines at most ``gap`` apart belong to the same visit, so a late-arriving line may extend a
    visit or merge two. Each batch merges only its own clients' visits on days within ``gap`` of its lines,
    and rewrites only the partitions that contain such visits.
    """
    measures = ["line_count", "unrounded"]
    partition_day = when(
        datediff("last_time", "first_time") <= 1, to_date("first_time")
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        with (
            temporary_copy(
                build_event_spans(batch_df, "clientcode", "date_", gap, measures),
                load.spark,
            ) as spans,
            temporary_copy(
                _read_nearby_visits(load, spans, gap), load.spark
            ) as nearby_visits,
        ):
            visits = merge_spans(
                nearby_visits.select(spans.columns).union(spans),
                "clientcode",
                gap,
                measures,
            )
            visits = visits.withColumns(
                {"total": round_money("unrounded"), "day": partition_day}
            )
            delete_and_insert(load, CLIENT_VISITS, nearby_visits, visits)

    lines = deliveries.filter(all_not_null("clientcode", "date_")).select(
        "clientcode", "date_", *_line_measures()
    )
    return StreamJob(CLIENT_VISITS.name, lines, process_batch)


def _read_nearby_visits(load: Load, spans: DataFrame, gap: timedelta) -> DataFrame:
    """Return stored visits that share a calendar day with one of the client's new spans, padded by ``gap``."""
    if not load.was_written(CLIENT_VISITS):
        return load.read(CLIENT_VISITS)

    def explode_days(padding: timedelta) -> Column:
        start = col("first_time") - lit(padding)
        end = col("last_time") + lit(padding)
        return explode(sequence(start.cast("date"), end.cast("date"))).alias(
            "shared_day"
        )

    client_days = spans.select("clientcode", explode_days(gap)).distinct()
    partition_days = client_days.select(
        explode(array("shared_day", date_sub("shared_day", 1))).alias("day")
    )
    existing = load.read(
        CLIENT_VISITS, get_partitions(CLIENT_VISITS, partition_days) | {NO_PERIOD}
    )
    matched = lookup_join(
        existing.select("*", explode_days(timedelta(0))),
        client_days,
        client_days.columns,
        "left_semi",
    )
    return matched.drop("shared_day").distinct()


def _line_measures() -> list[Column]:
    return [
        lit(1).alias("line_count"),
        finite_or_zero(col("linenettotal")).alias("unrounded"),
    ]

"""Streaming jobs that append purchases, deduplicated lines and new clients."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, xxhash64

from tillhouse.jobs.marts import REJECTED_PURCHASES
from tillhouse.jobs.updates import get_partitions, delete_and_insert
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import (
    anti_join_by_key,
    deduplicate_by_key,
    except_distinct,
)
from tillhouse.plans import marts
from tillhouse.plans.snowflake import has_client_fields
from tillhouse.session import run_concurrently, fits_broadcast, temporary_copy
from tillhouse.sources.warehouse import Load
from tillhouse.streaming.sink import StreamJob
from tillhouse.tables import PURCHASES_WITH_DELIVERED_AT, LINE_COLUMNS, LINE_DDL, Table

REJECTED_DELIVERED_LINES = REJECTED_PURCHASES.widened("delivered_at timestamp_ntz")
DISTINCT_LINES = Table("distinct_lines", LINE_DDL, month_of="date_")
NEW_CLIENTS = Table(
    "new_clients",
    "client_code string, client_name string, first_delivered_at timestamp_ntz",
    key=("client_code",),
    day_of="first_delivered_at",
)


def purchases(deliveries: DataFrame, load_time: datetime | None = None) -> StreamJob:
    """Append valid incoming lines to ``purchases`` and invalid ones to ``rejected_purchases``.

    Missing dates are filled with ``load_time``, which defaults to the batch's processing time. Lines bypass
    staging, so use this only when no other job builds the warehouse's purchases table.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        valid_df = marts.to_purchases(
            batch_df, load_time or datetime.now(), keep=["delivered_at"]
        )
        run_concurrently(
            load.spark,
            lambda: load.append(PURCHASES_WITH_DELIVERED_AT, valid_df),
            lambda: load.append(
                REJECTED_DELIVERED_LINES, marts.rejected_purchases(batch_df)
            ),
        )

    return StreamJob(
        PURCHASES_WITH_DELIVERED_AT.name,
        deliveries.select("delivered_at", "id", *marts.PURCHASE_COLUMNS),
        process_batch,
    )


def distinct_lines(deliveries: DataFrame) -> StreamJob:
    """Append lines to ``distinct_lines``, dropping exact duplicates across all batches. Corrected lines are kept.

    Lines are deduplicated against the target table, as ``dropDuplicates`` would copy them all to the state store.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        if not load.was_written(DISTINCT_LINES):
            load.append(DISTINCT_LINES, batch_df.distinct())
            return
        with temporary_copy(
            batch_df.select("date_", _line_hash()), load.spark
        ) as keys_df:
            load.append(
                DISTINCT_LINES,
                except_distinct(batch_df, _read_duplicate_candidates(load, keys_df)),
            )

    return StreamJob(
        DISTINCT_LINES.name, deliveries.select(LINE_COLUMNS), process_batch
    )


def _read_duplicate_candidates(load: Load, keys_df: DataFrame) -> DataFrame:
    """Read the stored lines that may match lines in a batch, given the batch's sale timestamps and row hashes.

    Duplicates share a sale timestamp, so only the batch's month partitions are read. If the hashes can be
    broadcast, a semi join filters out nearly all of the stored lines before the shuffle.
    """
    stored_df = load.read(DISTINCT_LINES, get_partitions(DISTINCT_LINES, keys_df))
    if not fits_broadcast(keys_df):
        return stored_df
    return lookup_join(
        stored_df.select("*", _line_hash()),
        keys_df.select("hash"),
        ["hash"],
        "left_semi",
    ).drop("hash")


def _line_hash() -> Column:
    return xxhash64(*LINE_COLUMNS).alias("hash")


def new_clients(deliveries: DataFrame, known_clients_df: DataFrame) -> StreamJob:
    """Upsert clients that appear in a delivery but not in ``known_clients_df`` into ``new_clients``.

    Each client gets the lexicographically smallest name from its earliest delivery. If a later batch contains
    a smaller name from that delivery, the row is updated, so the result does not depend on how files are batched.
    """
    sort_key = struct("first_delivered_at", "client_name")

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        earliest_df = deduplicate_by_key(batch_df, ["client_code"], mostly_repeats=True)
        stored_df = load.read(NEW_CLIENTS).select(
            "client_code", sort_key.alias("announced")
        )
        joined_df = anti_join_by_key(
            earliest_df, known_clients_df, ["client_code"]
        ).join(stored_df, "client_code", "left")
        with temporary_copy(
            joined_df.filter(isnull("announced") | (sort_key < col("announced"))),
            load.spark,
        ) as upserts_df:
            superseded_df = upserts_df.filter(isnotnull("announced")).select(
                "client_code", "announced.*"
            )
            delete_and_insert(load, NEW_CLIENTS, superseded_df, upserts_df)

    clients_df = deliveries.filter(has_client_fields()).select(
        col("clientcode").alias("client_code"),
        col("delivered_at").alias("first_delivered_at"),
        col("clientname").alias("client_name"),
    )
    return StreamJob(NEW_CLIENTS.name, clients_df, process_batch)

"""Keep store attributes consistent across deliveries, regardless of how they are batched into runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.jobs.progress import (
    STAGED,
    STORES_CHECKED,
    PendingDeliveries,
    compute_delivery_stats,
)
from tillhouse.jobs.snowflake import SnowflakeLoader
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import snowflake
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.tables import BRANCHES, STAGING_WITH_DELIVERED_AT, DELIVERIES, Table

STORE_VERDICTS = Table(
    "store_verdicts",
    "delivered_at timestamp_ntz, line_count bigint, branch_conflicts bigint, cross_run_conflicts bigint, "
    "new_branches bigint",
)
# Quarantine tables: all lines of rejected deliveries, and the store numbers that caused each rejection.
CONFLICTING_LINES = Table("contradicting_lines", DELIVERIES.ddl)
CONFLICTING_STORES = Table(
    "contradicted_stores", "delivered_at timestamp_ntz, branch_nr bigint"
)


def enforce_store_consistency(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Process new deliveries in time order, rejecting those with conflicting store attributes.

    A conflict can be within a delivery or with an earlier committed one. Committing a delivery atomically
    appends its lines to staging and its new stores to the branches table. Rejected deliveries are
    quarantined and do not affect later ones. Reprocessing a delivery is a no-op.
    Returns the validation result of every delivery so far, with cumulative ``staged_rows`` and ``branch_rows``.
    """
    with warehouse.load() as load:
        pending = PendingDeliveries(
            load, compute_delivery_stats(deliveries), STORES_CHECKED, STAGED
        )
        pending.refuse_changes()
        if pending:
            _process_deliveries(load, pending, deliveries)

    is_committed = col("branch_conflicts") == 0
    cumulative_window = Window.orderBy("delivered_at")
    return load.read(STORE_VERDICTS).select(
        *STORE_VERDICTS.columns[:-1],
        when(is_committed, "committed").otherwise("refused").alias("status"),
        F.sum(when(is_committed, col("line_count")).otherwise(0))
        .over(cumulative_window)
        .alias("staged_rows"),
        F.sum("new_branches").over(cumulative_window).alias("branch_rows"),
    )


def _process_deliveries(
    load: Load, pending: PendingDeliveries, deliveries: DataFrame
) -> None:
    lines = pending.lines_among(deliveries)
    variants = snowflake.extract_branch_attributes(
        lines, keep=["delivered_at"]
    ).distinct()
    incoming = variants.groupBy("delivered_at", "branch_nr")
    incoming = materialize(
        incoming.agg(
            F.min(_store_description()).alias("description"),
            count("*").alias("variants"),
        )
    )
    stored = snowflake.get_stored_branch_attributes(load.read(BRANCHES)).select(
        "branch_nr", _store_description().alias("description")
    )
    effective = _get_effective_descriptions(incoming, stored)

    joined = incoming.join(effective, "branch_nr", "left")
    conflicts = materialize(joined.filter((col("variants") > 1) | _has_conflict()))
    rejected = conflicts.groupBy("delivered_at").agg(
        count("*").alias("branch_conflicts"),
        count_if(col("variants") == 1).alias("cross_run_conflicts"),
    )
    new_stores = effective.filter(isnotnull("since"))
    new_store_counts = new_stores.groupBy(col("since").alias("delivered_at")).agg(
        count("*").alias("new_branches")
    )
    results = (
        pending.tallies.join(rejected, "delivered_at", "left")
        .join(new_store_counts, "delivered_at", "left")
        .fillna(0)
    )
    committed = PendingDeliveries(
        load,
        pending.tallies.drop("is_changed").join(rejected, "delivered_at", "left_anti"),
        STAGED,
    )

    run_concurrently(
        load.spark,
        lambda: load.append(
            STAGING_WITH_DELIVERED_AT, committed.lines_among(deliveries)
        ),
        lambda: SnowflakeLoader(load, lines).insert_if_absent(
            BRANCHES, new_stores.select("branch_nr", "standing.*")
        ),
        lambda: load.append(
            CONFLICTING_LINES,
            lookup_join(lines, rejected, ["delivered_at"], "left_semi"),
        ),
        lambda: load.append(CONFLICTING_STORES, conflicts),
        lambda: load.append(STORE_VERDICTS, results),
    )
    pending.record(load, STORES_CHECKED)
    committed.record(load, STAGED)


def _get_effective_descriptions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each store's effective description (``standing``) and its start time (``since``, null if stored).

    Each iteration assumes that all remaining deliveries commit and picks the earliest description per store.
    The result is final up to the first conflicting delivery, so all deliveries that conflict with a
    description effective before then are rejected together, and the rest are evaluated again.
    """
    remaining = incoming.join(
        incoming.filter("variants > 1").select("delivered_at"),
        "delivered_at",
        "left_anti",
    )
    earliest = F.min(
        struct(col("delivered_at").alias("since"), col("description").alias("standing"))
    )
    while True:
        candidates = remaining.unionByName(stored, allowMissingColumns=True)
        effective = materialize(
            candidates.groupBy("branch_nr")
            .agg(earliest.alias("first"))
            .select("branch_nr", "first.*")
        )
        conflicts = remaining.join(effective, "branch_nr").filter(_has_conflict())
        (first_conflict_at,) = conflicts.agg(F.min("delivered_at")).first()
        if first_conflict_at is None:
            return effective
        rejected = conflicts.filter(
            _is_effective_before(timestamp_ntz_lit(first_conflict_at))
        ).select("delivered_at")
        remaining = materialize(remaining.join(rejected, "delivered_at", "left_anti"))


def _store_description() -> Column:
    return struct("branch_name", "city", "region", "latitude", "longitude")


def _is_effective_before(timestamp: Column) -> Column:
    return isnull("since") | (col("since") < timestamp)


def _has_conflict() -> Column:
    return _is_effective_before(col("delivered_at")) & (
        col("description") != col("standing")
    )

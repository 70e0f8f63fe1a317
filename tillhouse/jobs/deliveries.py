"""Jobs that ingest nightly deliveries.

Each step records its completed deliveries in the ``delivery_steps`` table, in the same load as its output
rows. This makes the steps idempotent: if deliveries are resubmitted, after a crash or by mistake, only the
pending work runs. If a processed delivery has gained lines, the nightly load appends them; the other
jobs cannot do so and raise ``ChangedDeliveryError``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from tillhouse.functions.measures import line_revenue
from tillhouse.jobs.marts import add_to_rollup, extend_marts
from tillhouse.jobs.progress import (
    CORRECTED,
    IN_MARTS,
    IN_ROLLUP,
    NORMALIZED,
    REFUSED,
    STAGED,
    PendingDeliveries,
    read_recorded_stats,
    compute_delivery_stats,
)
from tillhouse.jobs.snowflake import extend_snowflake
from tillhouse.jobs.updates import (
    rebalance_by_period,
    get_partitions,
    delete_and_insert,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import drop_exact_duplicates
from tillhouse.plans import marts
from tillhouse.plans.deliveries import validate_deliveries, resolve_latest_versions
from tillhouse.session import run_concurrently, materialize, materialize_for_join
from tillhouse.sources.warehouse import Load, Snapshot, Warehouse
from tillhouse.tables import (
    DATE_PURCHASES_BY_GENDER,
    PURCHASES_WITH_DELIVERED_AT,
    STAGING_WITH_DELIVERED_AT,
    DELIVERIES,
    Table,
)

REJECTED_LINES = Table(
    "refused_lines",
    f"{DELIVERIES.ddl}, branch_conflicts bigint, overlong_genders bigint",
    key=("delivered_at",),
    day_of="delivered_at",
)

# Staging with corrections applied: only the latest version of each line id is kept.
CURRENT_LINES = Table("current_lines", DELIVERIES.ddl, day_of="date_")


def load_deliveries_atomically(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataFrame:
    """Stage each delivery in full, or quarantine all of it if it violates a constraint.

    Returns each delivery's validation result and ``staged_rows``. A rejected delivery can be fixed and resent.
    """
    validation_results = materialize(validate_deliveries(deliveries))
    delivery_stats = materialize(
        compute_delivery_stats(deliveries).join(
            validation_results.select("delivered_at", "status"), "delivered_at"
        )
    )

    with warehouse.load() as load:
        unstaged = PendingDeliveries(load, delivery_stats, STAGED)
        unstaged.refuse_changes()
        unstaged_stats = unstaged.tallies.drop("is_changed")
        if valid := PendingDeliveries(
            load, unstaged_stats.filter("status = 'committed'"), STAGED
        ):
            load.append(STAGING_WITH_DELIVERED_AT, valid.lines_among(deliveries))
            valid.record(load, STAGED)
        if rejected := PendingDeliveries(
            load, unstaged_stats.filter("status = 'refused'"), REFUSED
        ):
            rejected_lines = lookup_join(
                rejected.lines_among(deliveries), validation_results, ["delivered_at"]
            )
            delete_and_insert(
                load,
                REJECTED_LINES,
                rejected.tallies.filter("is_changed"),
                rejected_lines,
            )
            rejected.record(load, REFUSED)
    return validation_results.join(
        _count_staged_rows(load.read(STAGING_WITH_DELIVERED_AT)), "delivered_at", "left"
    ).fillna({"staged_rows": 0})


def run_nightly_load(
    warehouse: Warehouse, deliveries: DataFrame, load_time: datetime
) -> DataFrame:
    """Stage new deliveries and refresh the marts, resuming where the previous run stopped.

    Returns the result of ``compute_delivery_totals`` for the whole warehouse.
    """
    stage_deliveries(warehouse, deliveries)
    catch_up_marts(warehouse, load_time)
    return compute_delivery_totals(warehouse.snapshot())


def stage_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append new deliveries to staging, along with the remaining lines of partially staged ones.

    Raises:
        ChangedDeliveryError: if a delivery is missing previously staged lines, so new ones cannot be identified.
    """
    with warehouse.load() as load:
        pending = PendingDeliveries(load, compute_delivery_stats(deliveries), STAGED)
        new_lines = pending.lines_among(deliveries).select(
            STAGING_WITH_DELIVERED_AT.columns
        )
        if pending.first_change:
            staged_lines = pending.lines_among(load.read(STAGING_WITH_DELIVERED_AT))
            if not staged_lines.exceptAll(new_lines).isEmpty():
                pending.refuse_changes()
            new_lines = new_lines.exceptAll(staged_lines)
        _run_step(
            load,
            STAGED,
            pending,
            lambda: load.append(STAGING_WITH_DELIVERED_AT, new_lines),
        )


def catch_up_marts(warehouse: Warehouse, load_time: datetime) -> None:
    """Load the staged deliveries that are not yet in the marts."""
    with warehouse.load() as load:
        pending = PendingDeliveries(load, read_recorded_stats(load, STAGED), IN_MARTS)
        _run_step(load, IN_MARTS, pending, lambda: extend_marts(load, load_time))


def catch_up_snowflake(warehouse: Warehouse) -> None:
    """Load the staged deliveries that are not yet in the snowflake schema."""
    with warehouse.load() as load:
        pending = PendingDeliveries(load, read_recorded_stats(load, STAGED), NORMALIZED)
        _run_step(load, NORMALIZED, pending, lambda: extend_snowflake(load))


def compute_delivery_totals(snapshot: Snapshot, since_version: int = 0) -> DataFrame:
    """Compute ``staged_rows``, ``purchase_count`` and ``revenue`` per delivery from the stored tables.

    If ``since_version`` is given, only rows written after that warehouse version are read.
    """
    purchases_by_delivery = snapshot.read_since(
        PURCHASES_WITH_DELIVERED_AT, since_version
    ).groupBy("delivered_at")
    purchases_by_delivery = purchases_by_delivery.agg(
        count("*").alias("purchase_count"), F.sum(line_revenue()).alias("revenue")
    )
    staged_counts = _count_staged_rows(
        snapshot.read_since(STAGING_WITH_DELIVERED_AT, since_version)
    )
    zero_filled_columns = {
        name: zeroifnull(name) for name in ("purchase_count", "revenue")
    }
    return staged_counts.join(
        purchases_by_delivery, "delivered_at", "left"
    ).withColumns(zero_filled_columns)


def upsert_daily_rollup(
    warehouse: Warehouse, deliveries: DataFrame, load_time: datetime
) -> DataFrame:
    """Merge new deliveries into the stored gender rollup without reading historical lines.

    Intended for a warehouse that stores only the rollup; ``run_nightly_load`` already includes this update.
    Returns the rollup with the ``action`` taken on each row: 'kept', 'updated' or 'inserted'.
    """
    table = DATE_PURCHASES_BY_GENDER
    join_keys = list(DATE_PURCHASES_BY_GENDER.key)
    with warehouse.load() as load:
        previous_rollup = load.read(table)
        pending = PendingDeliveries(
            load, compute_delivery_stats(deliveries), IN_ROLLUP, IN_MARTS
        )
        pending.refuse_changes()
        increments = materialize(
            marts.date_purchases_by_gender(
                marts.to_purchases(pending.lines_among(deliveries), load_time)
            )
        )
        _run_step(
            load, IN_ROLLUP, pending, lambda: add_to_rollup(load, table, increments)
        )

    rollup = load.read(table)
    flagged = rollup.join(
        previous_rollup.select(*join_keys, lit(True).alias("was_stored")),
        join_keys,
        "left",
    )
    flagged = flagged.join(
        increments.select(*join_keys, lit(True).alias("touched")), join_keys, "left"
    )
    action = (
        when(isnull("touched"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return flagged.select(*rollup.columns, action.alias("action"))


def init_current_lines(warehouse: Warehouse, staged_lines: DataFrame) -> None:
    """Seed ``current_lines`` from staged lines, ranked older than any delivery. Drop exact duplicates with an id."""
    lines = drop_exact_duplicates(staged_lines, ["id"]).withColumn(
        "delivered_at", lit(None)
    )
    with warehouse.load() as load:
        load.replace(CURRENT_LINES, rebalance_by_period(CURRENT_LINES, lines))


def upsert_corrected_lines(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into ``current_lines``, replacing earlier rows with the same line id. Return the table.

    Only sale-day partitions with a superseded line are rewritten; from the others, just two columns are read.
    """

    def rewrite_partitions(new_lines: DataFrame) -> None:
        existing_lines = load.read(CURRENT_LINES).select("id", "date_")
        affected_days = get_partitions(
            CURRENT_LINES,
            lookup_join(
                existing_lines,
                materialize_for_join(new_lines.select("id").distinct()),
                ["id"],
                "left_semi",
            ),
        )
        retained_lines, added_lines = resolve_latest_versions(
            load.read(CURRENT_LINES, affected_days), new_lines
        )
        load.replace(
            CURRENT_LINES,
            retained_lines.unionByName(rebalance_by_period(CURRENT_LINES, added_lines)),
            affected_days,
        )

    with warehouse.load() as load:
        pending = PendingDeliveries(load, compute_delivery_stats(deliveries), CORRECTED)
        pending.refuse_changes()
        _run_step(
            load,
            CORRECTED,
            pending,
            lambda: rewrite_partitions(pending.lines_among(deliveries)),
        )
    return load.read(CURRENT_LINES)


def _run_step(
    load: Load, step: str, pending: PendingDeliveries, step_fn: Callable[[], object]
) -> None:
    """Run ``step_fn`` if any deliveries are pending, and record the step as complete for them."""
    if pending:
        run_concurrently(load.spark, step_fn, lambda: pending.record(load, step))


def _count_staged_rows(staging: DataFrame) -> DataFrame:
    delivered_lines = staging.filter(isnotnull("delivered_at"))
    return delivered_lines.groupBy("delivered_at").agg(count("*").alias("staged_rows"))

"""Track which processing steps each delivery has completed.

A delivery spans many files, so a job may see only part of it. Each step therefore records the row count and
checksum of the lines it processed. A delivery whose stats have changed is not considered complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from tillhouse.errors import ChangedDeliveryError
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.jobs.updates import upsert
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import anti_join_by_key
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Load, Snapshot
from tillhouse.tables import Table

DELIVERY_STEPS = Table(
    "delivery_steps",
    "delivered_at timestamp_ntz, step string, line_count bigint, checksum bigint",
    key=("delivered_at", "step"),
)

# Processing steps that can be recorded for a delivery.
STAGED = "staged"
REFUSED = "refused"
NORMALIZED = "normalized"
STORES_CHECKED = "stores_checked"
IN_MARTS = "in_marts"
IN_ROLLUP = "in_rollup"
CORRECTED = "corrected"

# Stats are computed for every input delivery on every run, so the checksum reads only a few narrow columns.
_CHECKSUM_COLUMNS = ("id", "date_", "amount", "price")
_CHECKSUM_TERMS = 1 << 22


def compute_delivery_stats(deliveries: DataFrame) -> DataFrame:
    checksum = F.sum(pmod(F.hash(*_CHECKSUM_COLUMNS), lit(_CHECKSUM_TERMS))).alias(
        "checksum"
    )
    return deliveries.groupBy("delivered_at").agg(
        count("*").alias("line_count"), checksum
    )


def read_recorded_stats(snapshot: Snapshot, *steps: str) -> DataFrame:
    return snapshot.read(DELIVERY_STEPS).filter(col("step").isin(*steps)).drop("step")


class PendingDeliveries:
    """Deliveries whose current stats are not recorded for any of the given steps. Falsy when empty.

    Attributes:
        tallies: stats per pending delivery, with ``is_changed`` set if it completed a step with different lines.
        first_change: the timestamp of the earliest changed delivery, or None.
    """

    def __init__(self, snapshot: Snapshot, delivery_stats: DataFrame, *steps: str):
        recorded_stats = read_recorded_stats(snapshot, *steps)
        recorded_deliveries = recorded_stats.select(
            "delivered_at", lit(True).alias("is_changed")
        ).distinct()
        pending_stats = anti_join_by_key(
            delivery_stats, recorded_stats, recorded_stats.columns
        ).join(recorded_deliveries, "delivered_at", "left")
        self.tallies = materialize(pending_stats.fillna({"is_changed": False}))
        changed_delivery_time = when(col("is_changed"), col("delivered_at"))
        self._earliest, self.first_change = self.tallies.agg(
            F.min("delivered_at"), F.min(changed_delivery_time)
        ).first()

    def __bool__(self) -> bool:
        return self._earliest is not None

    def lines_among(self, lines: DataFrame) -> DataFrame:
        if not self:
            return lines.limit(0)
        # Unlike the join, this filter is pushed down to the scan, which skips files from earlier deliveries.
        recent_lines = lines.filter(
            col("delivered_at") >= timestamp_ntz_lit(self._earliest)
        )
        return lookup_join(
            recent_lines,
            self.tallies.select("delivered_at"),
            ["delivered_at"],
            "left_semi",
        )

    def refuse_changes(self) -> None:
        """Raise if any delivery has changed. Used by steps that cannot roll back or complete a partial delivery."""
        if self.first_change:
            raise ChangedDeliveryError(
                f"the delivery of {self.first_change} was taken with other lines than it has now; "
                "offer its new lines under a time of their own"
            )

    def record(self, load: Load, step: str) -> None:
        completed_steps = self.tallies.withColumn("step", lit(step))
        upsert(load, DELIVERY_STEPS, completed_steps.select(DELIVERY_STEPS.columns))

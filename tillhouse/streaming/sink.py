"""Exactly-once streaming sink for the warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import nullcontext, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import ConcurrentLoadError, TillhouseError
from tillhouse.session import session_setting, shuffle_partitions
from tillhouse.sources.warehouse import Load, Warehouse

# Every partition of a streaming aggregation commits state files on every batch. These aggregations hold a few rows
# per day and are pre-aggregated before the shuffle, so they do not need the thousands of partitions raw lines do.
_STATE_PARTITIONS = 8

# Maximum number of times to retry a batch after a concurrent commit to the same warehouse.
_MAX_RETRIES = 10

# By default Spark runs one listing task per file in a batch, which takes longer than reading small files.
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS = 64

# Start aggregation queries one at a time, since each temporarily overrides the session config.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that writes its micro-batches to the warehouse.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a crash is
    detected and skipped. The checkpoint is stored in the warehouse directory under the job's name.

    Attributes:
        rows: Streaming DataFrame. Select only the required columns, as Spark cannot prune a batch's columns.
        apply: Handler called with a load and one micro-batch. Each action on the batch recomputes it.
        is_aggregate: Whether ``rows`` is a streaming aggregation, whose batches contain only changed rows.
        state_partitions: Maximum number of state partitions for an aggregation. The count is fixed on first start.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Load, DataFrame], None]
    is_aggregate: bool = False
    state_partitions: int = _STATE_PARTITIONS

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every ``interval`` (e.g. '5 minutes')."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.option(
                "checkpointLocation", f"{warehouse.folder.uri}/_checkpoints/{self.name}"
            )
            .foreachBatch(
                lambda batch_df, batch_id: self._write(warehouse, batch_df, batch_id)
            )
            .trigger(**trigger)
        )
        if not self.is_aggregate:
            return writer.start()
        spark = self.rows.sparkSession
        num_partitions = min(self.state_partitions, shuffle_partitions(spark))
        # A streaming query copies the session config when it starts.
        with _START_LOCK, session_setting(
            spark, "spark.sql.shuffle.partitions", num_partitions
        ):
            return writer.outputMode("update").start()

    def catch_up(self, warehouse: Warehouse, interval: str | None = None) -> None:
        """Process all data received since the last run and block until done. With ``interval``, run until stopped."""
        spark = self.rows.sparkSession
        is_listing_configured = spark.conf.get(_LISTING_SETTING, None) is not None
        with (
            nullcontext()
            if is_listing_configured
            else session_setting(spark, _LISTING_SETTING, _LISTING_TASKS)
        ):
            self.start(warehouse, interval).awaitTermination()

    def _write(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(_MAX_RETRIES):
            with suppress(ConcurrentLoadError):
                return self._write_once(warehouse, batch_df, batch_id)
        return self._write_once(warehouse, batch_df, batch_id)

    def _write_once(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        marker_key = f"stream {self.name}"
        with warehouse.load() as load:
            last_batch_id = load.marks.get(marker_key, -1)
            if batch_id < last_batch_id:
                raise TillhouseError(
                    f"the checkpoint of {self.name} is older than the tables it has written"
                )
            if batch_id > last_batch_id:
                self.apply(load, batch_df)
                load.marks[marker_key] = batch_id
            elif self.is_aggregate:
                # A replayed batch must still be evaluated so that the aggregation commits its state.
                batch_df.write.format("noop").mode("overwrite").save()

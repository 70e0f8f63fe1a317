"""Helpers for Spark session setup, shared scratch storage, size estimation and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.sources.files import ScratchFolder

T = TypeVar("T")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when every partition of the lookup table is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, every streaming query start recompiles its code and launches its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# Target input bytes per task for ``repartition_by_key``.
_REPARTITION_BYTES = 1 << 20


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster configuration."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether all the inputs of ``rows`` together are within ``spark.sql.autoBroadcastJoinThreshold``.

    That bounds ``rows`` as long as they come from filters, aggregates and lookups, which add no rows.
    Spark's own estimate is of no use here, as it multiplies the sizes of joined tables. An input of
    unknown size never fits.
    """
    return _input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_by_key(rows: DataFrame, *key: str, by_range: bool = False) -> DataFrame:
    """Repartition by key before processing that is expensive relative to the compressed input size.

    The partition count is explicit because AQE would otherwise coalesce partitions by size. It provides one
    task per core and scales with the input, capped at the session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, _input_bytes(rows) // _REPARTITION_BYTES
    )
    num_partitions = min(target_partitions, shuffle_partitions(spark))
    return (
        rows.repartitionByRange(num_partitions, *key)
        if by_range
        else rows.repartition(num_partitions, *key)
    )


def materialize_for_join(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table so that its actual size is known when planning a join.

    Otherwise Spark only discovers that it can be broadcast after shuffling the other side.
    """
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss, truncates lineage and gives the planner its actual size.
    """
    return _write_and_read_parquet(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession, "rows")
    )


@contextmanager
def temporary_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy with the given session and delete it on exit."""
    scratch = ScratchFolder(spark, _shared_folder(spark), "rows")
    try:
        yield _write_and_read_parquet(rows, spark, scratch.uri)
    finally:
        scratch.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits, so that repeated passes reuse their partitioning.

    Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    try:
        # The planner only knows a cache's partitioning once the cache is materialized.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    return ScratchFolder(spark, _shared_folder(spark), label).uri


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the plan's leaf nodes: files, caches and other inputs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise TillhouseError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _write_and_read_parquet(
    rows: DataFrame, spark: SparkSession, folder: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return spark.read.schema(rows.schema).parquet(f"{folder}/data")

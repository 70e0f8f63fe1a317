"""Parquet tables under one root folder, updated with the write-audit-publish pattern.

A job writes its rows to new folders that are invisible to readers, validates them, and then publishes a
small manifest that lists the folders of every table::

    <root>/temp_data/load6-5f0c.../part-*.parquet
    <root>/purchases/load7-91ab.../period=202401/part-*.parquet
    <root>/_published/000000007.json

As a result, multi-table loads are atomic, a failed job leaves every table unchanged, and a table can be
rewritten from its own data. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id

from tillhouse.errors import ConcurrentLoadError, SchemaMismatchError
from tillhouse.functions.times import day_key, month_key
from tillhouse.session import repartition_by_key
from tillhouse.sources.files import Folder
from tillhouse.tables import Table

_PERIOD = "period"
_WRITE_PATTERN = "load[0-9]*-" + "[0-9a-f]" * 32

_log = logging.getLogger(__name__)


class Warehouse:
    """The tables under ``root``. Loads use optimistic concurrency: if two overlap, the second to publish fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest published version."""
        return Snapshot(self)

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        return self.snapshot().read(table, periods)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Stage changes and publish them on exit, unless the block raises or abandons the load."""
        load = Load(self)
        yield load
        load.publish()


class Snapshot:
    """A consistent view of all tables, isolated from later loads.

    Attributes:
        version: the number of loads published so far.
        marks: metadata that jobs publish atomically with their rows, such as the last applied batch ID.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._folder = warehouse.folder
        self.version = _latest_version(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._types: dict[str, dict[str, str]] = manifest.get("types", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def tables(self) -> list[Table]:
        """Return the existing tables with their declared schemas."""
        return [
            Table(
                name,
                ", ".join(
                    f"{column} {data_type}" for column, data_type in types.items()
                ),
            )
            for name, types in self._types.items()
        ]

    def as_stored(self, table: Table) -> Table:
        """Return the table extended with any columns added by earlier loads, which a rewrite must preserve."""
        stored_types = self._types.get(table.name, {})
        extra_columns = [
            f"{name} {data_type}"
            for name, data_type in stored_types.items()
            if name not in table.types
        ]
        return table.widened(", ".join(extra_columns)) if extra_columns else table

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given month (202401) or day (20240131) partitions."""
        folders = self._folders.get(table.name, [])
        return self._read(
            table, [folder for folder in folders if _in_periods(folder, periods)]
        )

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows written to a table after the given warehouse version."""
        folders = self._folders.get(table.name, [])
        return self._read(
            table, [folder for folder in folders if _parse_version(folder) > version]
        )

    def was_written(self, table: Table) -> bool:
        """Return whether the table has any data files. False guarantees that it is empty."""
        return bool(self._folders.get(table.name))

    def is_empty(self, table: Table) -> bool:
        return not self.was_written(table) or self.read(table).isEmpty()

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by rewrites and failed loads. Delete them only while no job or reader is running."""
        unused = []
        for name in self._folder.names(".", "[^_]*"):
            used = set(self._folders.get(name, []))
            for write_path in (
                f"{name}/{child}" for child in self._folder.names(name, _WRITE_PATTERN)
            ):
                unused += [
                    folder
                    for folder in self._period_folders(write_path) or [write_path]
                    if folder not in used
                ]
        return [f"{self._folder.uri}/{folder}" for folder in unused]

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            # The optimizer recognizes this as an empty relation and prunes it from joins and unions.
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in table.types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        return self.spark.read.schema(table.ddl).parquet(
            *(f"{self._folder.uri}/{name}" for name in folders)
        )

    def _period_folders(self, write_path: str) -> list[str]:
        return [
            f"{write_path}/{name}" for name in self._folder.names(write_path, "*=*")
        ]


class Load(Snapshot):
    """A writable snapshot whose changes are invisible to other readers until published.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.next_version = self.version + 1
        self._listing_at_start = self._listing()
        self._abandoned = False

    def create(self, *tables: Table) -> None:
        """Create missing tables and columns, and validate existing columns against their declared types."""
        for table in tables:
            stored_types = self._types.setdefault(table.name, {})
            for column, data_type in table.types.items():
                if stored_types.setdefault(column, data_type) != data_type:
                    raise SchemaMismatchError(
                        f"{table.name}.{column} is {stored_types[column]}, not {data_type}"
                    )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name and ignoring extra ones. Return the new rows as written."""
        self.create(table)
        write_path = _new_write_path(table, self.next_version)
        writer = _conform_to_table(table, df).write
        writer.parquet(
            f"{self._folder.uri}/{write_path}",
            partitionBy=_PERIOD if table.period_column else None,
        )
        folders = (
            self._period_folders(write_path) if table.period_column else [write_path]
        )
        self._folders.setdefault(table.name, []).extend(folders)
        _log.info("wrote %s", write_path)
        return self._read(table, folders)

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only the given partitions, with ``df``. Return the rows as written."""
        folders = self._folders.get(table.name, [])
        self._folders[table.name] = [
            folder for folder in folders if not _in_periods(folder, periods)
        ]
        return self.append(table, df)

    def merge_small_folders(
        self, table: Table, threshold_bytes: int, up_to_version: int
    ) -> None:
        """Compact the small folders written up to a version into one, or one per partition if partitioned.

        The output keeps the latest version of its inputs, so its rows are not treated as new.
        """
        folders = self._folders.get(table.name, [])
        candidates_by_partition = defaultdict(list)
        for folder in folders:
            if (
                _parse_version(folder) <= up_to_version
                and self._folder.size(folder) < threshold_bytes
            ):
                _, _, *partition = folder.split("/")
                candidates_by_partition[tuple(partition)].append(folder)
        for partition, candidates in candidates_by_partition.items():
            if len(candidates) > 1:
                compacted_path = "/".join(
                    [
                        _new_write_path(table, max(map(_parse_version, candidates))),
                        *partition,
                    ]
                )
                self._read(table, candidates).hint("rebalance").write.parquet(
                    f"{self._folder.uri}/{compacted_path}"
                )
                folders[:] = [*sorted(set(folders) - set(candidates)), compacted_path]

    def drop(self, *tables: Table) -> None:
        """Drop the given tables if they exist."""
        for table in tables:
            self._types.pop(table.name, None)
            self._folders.pop(table.name, None)

    def abandon(self) -> None:
        """Abort this load. Its unpublished data remains readable through this object for error reporting."""
        _log.warning(
            "abandoned a load of %s; its tables stay at version %d",
            self._folder.uri,
            self.version,
        )
        self._abandoned = True

    def publish(self) -> None:
        """Commit all changes atomically. A load with no changes does not create a version."""
        manifest = self._listing()
        if self._abandoned or manifest == self._listing_at_start:
            return
        if not self._folder.create_text(_manifest_path(self.next_version), manifest):
            raise ConcurrentLoadError(
                f"{self._folder.uri} was changed by another load; nothing was published"
            )
        _log.info("published version %d of %s", self.next_version, self._folder.uri)

    def _listing(self) -> str:
        return json.dumps(
            {"types": self._types, "folders": self._folders, "marks": self.marks},
            indent=1,
        )


def period_number(table: Table) -> Column:
    """Return the expression for the table's month or day partition key."""
    return (
        day_key(col(table.day_of)) if table.day_of else month_key(col(table.month_of))
    )


def _manifest_path(version: int) -> str:
    return f"_published/{version:09d}.json"


def _latest_version(folder: Folder) -> int:
    """Find the latest version by binary search instead of listing manifests. Relies on consecutive versions."""
    upper_bound = 1
    while folder.exists(_manifest_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not folder.exists(_manifest_path(version)),
    )


def _new_write_path(table: Table, version: int) -> str:
    return f"{table.name}/load{version}-{uuid.uuid4().hex}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("/load")[2].partition("-")[0])


def _in_periods(folder: str, periods: Collection[int] | None) -> bool:
    return periods is None or int(folder.rpartition("=")[2]) in periods


def _conform_to_table(table: Table, df: DataFrame) -> DataFrame:
    """Apply the table's schema, partitioning and sort order to ``df``, and generate any missing UUIDs."""
    if table.uuid_column and table.uuid_column not in df.columns:
        df = df.withColumn(table.uuid_column, lit(None))
    df = df.selectExpr(
        [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        ]
    )
    if table.order:
        df = _range_partition(table, df)
    if table.period_column:
        df = df.withColumn(_PERIOD, period_number(table))
    if table.order:
        df = df.sortWithinPartitions(
            *([_PERIOD] if table.period_column else []), *table.order
        )
    if table.uuid_column:
        # Generate UUIDs after the shuffle: a task retry may produce different ones, which must not affect partitioning.
        df = df.withColumn(
            table.uuid_column, coalesce(table.uuid_column, expr("uuid()"))
        )
    return df


def _range_partition(table: Table, df: DataFrame) -> DataFrame:
    if table.order == table.key:
        return df.repartitionByRange(*table.order)
    # Salt the sort key so that a skewed value is split across files. The salt hashes the row's content and
    # source partition ID, both of which are stable across task retries.
    salted_df = df.withColumn("_tie", F.hash(*df.columns, spark_partition_id()))
    return repartition_by_key(salted_df, *table.order, "_tie", by_range=True).drop(
        "_tie"
    )

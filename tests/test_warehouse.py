from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_add, when

from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    create_df,
    collect_rows,
    create_df_from_ddl,
)
from tillhouse.errors import ConcurrentLoadError, SchemaMismatchError
from tillhouse.jobs.maintenance import compact
from tillhouse.jobs.updates import upsert
from tillhouse.session import materialize, temporary_copy
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import PURCHASES, PURCHASES_BY_TIME, STAGING, Table

NOTES = Table("notes", "n bigint, text string")
COPIES = Table("copies", NOTES.ddl)
READINGS = Table(
    "readings", "day timestamp_ntz, n bigint", key=("day",), month_of="day"
)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
MID_FEBRUARY = datetime(2024, 2, 15)


def get_input_files(df):
    return {Path(urlsplit(uri).path) for uri in df.inputFiles()}


def test_created_table_is_empty_with_declared_schema(warehouse):
    with warehouse.load() as load:
        load.create(NOTES)
    assert warehouse.snapshot().tables() == [NOTES]
    assert warehouse.read(NOTES).dtypes == [("n", "bigint"), ("text", "string")]
    assert warehouse.snapshot().is_empty(NOTES)


def test_append_resolves_columns_by_name_and_persists_across_instances(
    spark, warehouse
):
    for number in (1, 2):
        with warehouse.load() as load:
            load.append(
                NOTES,
                create_df_from_ddl(
                    spark, "extra string, text string, n int", [("x", "a", number)]
                ),
            )
    assert_same_rows(
        Warehouse(spark, warehouse.folder.uri).read(NOTES), [(1, "a"), (2, "a")]
    )


def test_failed_load_leaves_tables_unchanged(spark, warehouse):
    with warehouse.load() as load:
        load.append(NOTES, create_df(spark, NOTES, [(1, "kept")]))
    with pytest.raises(Exception, match="broken row"), warehouse.load() as load:
        load.replace(NOTES, create_df(spark, NOTES, [(2, "lost")]))
        assert collect_rows(warehouse.read(NOTES)) == [(1, "kept")]
        load.append(
            COPIES, load.read(NOTES).withColumn("text", raise_error("broken row"))
        )
    assert collect_rows(warehouse.read(NOTES)) == [(1, "kept")]
    assert warehouse.snapshot().tables() == [NOTES]


def test_unused_folders_lists_only_folders_written_by_loads(spark, warehouse, tmp_path):
    with warehouse.load() as load:
        written_df = load.append(
            NOTES, create_df(spark, NOTES, [(1, "never published")])
        )
        load.abandon()
    (tmp_path / "warehouse" / "notes" / "kept by someone else").mkdir()
    assert warehouse.snapshot().unused_folders() == [
        f"file:{get_input_files(written_df).pop().parent}"
    ]


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    with warehouse.load() as load:
        original_df = load.append(NOTES, create_df(spark, NOTES, [(1, "a")]))
    with warehouse.load() as load:
        load.replace(NOTES, load.read(NOTES).withColumn("n", col("n") + 1))
    assert (collect_rows(original_df), collect_rows(warehouse.read(NOTES))) == (
        [(1, "a")],
        [(2, "a")],
    )
    assert warehouse.snapshot().unused_folders() == [
        f"file:{get_input_files(original_df).pop().parent}"
    ]


def test_concurrent_load_that_commits_second_is_rejected(warehouse):
    with pytest.raises(ConcurrentLoadError), warehouse.load() as slow_load:
        slow_load.create(NOTES)
        with warehouse.load() as fast_load:
            fast_load.create(COPIES)
    assert warehouse.snapshot().tables() == [COPIES]


def test_column_type_change_requires_dropping_table(warehouse):
    retyped_table = Table(NOTES.name, "n string")
    with warehouse.load() as load:
        load.create(NOTES)
        with pytest.raises(SchemaMismatchError, match="notes.n"):
            load.create(retyped_table)
        load.drop(NOTES, COPIES)
        load.create(retyped_table)
    assert warehouse.snapshot().tables() == [retyped_table]


def test_upsert_does_not_rewrite_other_month_partitions(spark, warehouse):
    with warehouse.load() as load:
        load.append(
            READINGS,
            create_df(
                spark,
                READINGS,
                [(JANUARY, 1), (FEBRUARY, 2), (MID_FEBRUARY, 3), (None, 4)],
            ),
        )
    january_files = get_input_files(warehouse.read(READINGS, [202401]))
    with warehouse.load() as load:
        upsert(load, READINGS, create_df(spark, READINGS, [(FEBRUARY, 20), (None, 40)]))
    assert_same_rows(
        warehouse.read(READINGS),
        [(JANUARY, 1), (FEBRUARY, 20), (MID_FEBRUARY, 3), (None, 40)],
    )
    assert get_input_files(warehouse.read(READINGS, [202401])) == january_files


def test_compaction_merges_small_folders_per_month_partition(spark, warehouse):
    rows = [(JANUARY, 1), (FEBRUARY, 2), (MID_FEBRUARY, 3)]
    for row in rows:
        with warehouse.load() as load:
            load.append(READINGS, create_df(spark, READINGS, [row]))
    compact(warehouse, small_bytes=1)
    assert len(get_input_files(warehouse.read(READINGS))) == 3
    compact(warehouse)
    assert len(get_input_files(warehouse.read(READINGS))) == 2
    assert_same_rows(warehouse.read(READINGS, [202402]), rows[1:])


def test_sorted_write_splits_skewed_timestamp_across_non_overlapping_files(
    strained, tmp_path
):
    minute_offset = when(col("id") % 3 == 0, 45_000).otherwise(
        col("id") * 7919 % 90_000
    )
    purchases_df = strained.range(0, 6000, numPartitions=6).select(
        col("id").alias("clientcode"),
        lit("F").alias("gender"),
        lit(1.0).alias("price"),
        lit(1.0).alias("amount"),
        timestamp_add(
            "minute", minute_offset, lit("2024-01-01").cast("timestamp_ntz")
        ).alias("timestamp"),
    )
    with Warehouse(strained, str(tmp_path)).load() as load:
        written_df = load.replace(PURCHASES_BY_TIME, purchases_df)

    timestamps_per_file = sorted(
        pq.ParquetFile(path).read()["timestamp"].to_pylist()
        for path in get_input_files(written_df)
    )
    all_timestamps = [ts for timestamps in timestamps_per_file for ts in timestamps]
    assert all_timestamps == sorted(all_timestamps) and len(all_timestamps) == 6000
    assert (
        sum(datetime(2024, 2, 1, 6) in timestamps for timestamps in timestamps_per_file)
        > 1
    )
    assert written_df.select("id").distinct().count() == 6000


def test_duplicate_purchases_span_multiple_files_despite_high_compression(
    spark, warehouse
):
    duplicates_df = spark.range(0, 9000, numPartitions=9).selectExpr(
        "7 AS clientcode",
        "'F' AS gender",
        "1.0 AS price",
        "1.0 AS amount",
        "'2024-01-01' AS timestamp",
    )
    with warehouse.load() as load:
        assert len(get_input_files(load.replace(PURCHASES_BY_TIME, duplicates_df))) > 1


def test_scratch_copies_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        path.is_relative_to(urlsplit(checkpoint_dir).path)
        for path in get_input_files(materialized_df)
    )
    with temporary_copy(materialized_df, spark) as temp_df:
        temp_files = get_input_files(temp_df)
        assert temp_df.count() == 3
    assert (
        not any(path.exists() for path in temp_files) and materialized_df.count() == 3
    )

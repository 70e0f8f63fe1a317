"""Tests for streaming jobs: restarts, replayed batches, split deliveries and late-arriving data."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    create_deliveries_df,
    create_df,
    make_line,
    collect_rows,
)
from tests.workbook_files import build_workbook_from_lines, write_files
from tillhouse.jobs.snowflake import OVERLONG_GENDER_LINES
from tillhouse.jobs.workbooks import WORKBOOK_CHECKS, run_initial_load
from tillhouse.sources.deliveries import stream_deliveries
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.streaming import lines, receipts, rollups, workbooks
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.workbooks import ingest_workbooks
from tillhouse.tables import (
    CATEGORIES,
    CLIENTS,
    DATE_PURCHASES,
    ITEMS,
    PURCHASES,
    SALE_ITEMS,
    STAGING,
)

FIRST = datetime(2017, 2, 3, 2)
SECOND = datetime(2017, 2, 4, 2)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes any given rows as one landing file and runs a job from its checkpoint until caught up."""
    landing_dir = str(tmp_path / "landing")

    def write_and_run(build_job, *rows):
        if rows:
            deliveries_df = create_deliveries_df(
                spark, [{"delivered_at": FIRST} | row for row in rows]
            )
            deliveries_df.coalesce(1).write.mode("append").parquet(landing_dir)
        build_job(stream_deliveries(spark, landing_dir)).catch_up(warehouse)

    return write_and_run


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    "make_job, table, amount",
    [
        (lines.purchases, PURCHASES, "amount"),
        (rollups.date_purchases_by_gender, rollups.LIVE_GENDER_ROLLUP, "date_amount"),
    ],
    ids=["stateless", "stateful"],
)
def test_batch_is_applied_exactly_once_after_crash(
    deliver, warehouse, monkeypatch, make_job, table, amount, published
):
    original_publish = Load.publish

    def build_job(stream_df):
        return make_job(stream_df, LOAD_TIME)

    def failing_publish(load):
        if published:
            original_publish(load)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Load, "publish", failing_publish)
        deliver(build_job, make_line(amount=1.0), make_line(amount=1.0))
    deliver(build_job, make_line(amount=10.0))
    assert sum(value for (value,) in collect_rows(warehouse.read(table), amount)) == 12

    version = warehouse.snapshot().version
    deliver(build_job)
    assert warehouse.snapshot().version == version


def test_batch_is_retried_after_concurrent_commit(deliver, warehouse):
    def apply_with_conflict(load, batch_df):
        load.append(STAGING, batch_df)
        with warehouse.load() as concurrent_load:
            concurrent_load.create(CLIENTS)

    deliver(
        lambda stream_df: StreamJob("staging", stream_df, apply_with_conflict),
        make_line(),
    )
    assert [table.name for table in warehouse.snapshot().tables()] == [
        CLIENTS.name,
        STAGING.name,
    ]
    assert warehouse.read(STAGING).count() == 1


def test_stream_fails_when_checkpoint_is_older_than_tables(deliver, warehouse):
    with warehouse.load() as load:
        load.marks["stream distinct_lines"] = 5
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        deliver(lines.distinct_lines, make_line())


def test_aggregation_limits_state_partitions_without_changing_session_conf(
    spark, tmp_path
):
    session = spark.newSession()
    landing_dir = str(tmp_path / "landing")
    session.conf.set("spark.sql.shuffle.partitions", "500")
    create_deliveries_df(session, [make_line(delivered_at=FIRST)]).write.parquet(
        landing_dir
    )
    job = rollups.branch_weekly_revenue(stream_deliveries(session, landing_dir))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    original_conf = session.conf.getAll
    query = job.start(warehouse)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8
    job.catch_up(warehouse)
    assert session.conf.getAll == original_conf


def test_invalid_lines_are_quarantined(deliver, warehouse):
    deliver(
        lines.purchases,
        make_line(clientcode="X9"),
        make_line(price=None),
        make_line(date_=None),
    )
    rejected_df = warehouse.read(lines.REJECTED_DELIVERED_LINES).select(
        "delivered_at", "reason"
    )
    assert_same_rows(rejected_df, [(FIRST, "bad_clientcode"), (FIRST, "missing_price")])
    assert abs(
        warehouse.read(PURCHASES).first().timestamp - datetime.now()
    ) < timedelta(minutes=10)


def test_delivery_split_across_batches_is_counted_once(deliver, warehouse):
    for row in (
        make_line(),
        make_line(delivered_at=SECOND, linenettotal=None),
        make_line(),
    ):
        deliver(receipts.receipt_totals, row)
    totals_df = warehouse.read(receipts.RECEIPT_TOTALS)
    assert collect_rows(totals_df) == [
        ("F1", make_line()["date_"], 3, 12.0, 2, FIRST, SECOND)
    ]


def test_late_line_merges_visits_across_month_boundary(deliver, warehouse):
    old_visit_time = datetime(2016, 11, 5)
    start_time = datetime(2017, 1, 31, 23, 40)
    end_time = start_time + timedelta(hours=1)
    deliver(
        receipts.client_visits,
        make_line(date_=old_visit_time),
        make_line(date_=start_time),
        make_line(date_=end_time),
    )
    assert warehouse.read(receipts.CLIENT_VISITS).count() == 3
    deliver(receipts.client_visits, make_line(date_=start_time + timedelta(minutes=30)))
    visits_df = warehouse.read(receipts.CLIENT_VISITS).select(
        "first_time", "last_time", "line_count", "total"
    )
    assert_same_rows(
        visits_df,
        [(old_visit_time, old_visit_time, 1, 6.0), (start_time, end_time, 3, 18.0)],
    )


def test_very_late_line_does_not_rewrite_later_months(deliver, warehouse):
    old_visit_time = datetime(2016, 11, 5)
    midnight = datetime(2017, 2, 1)
    cross_month_lines = [
        make_line(date_=midnight + timedelta(minutes=minutes))
        for minutes in (-40, -20, 5)
    ]
    deliver(
        receipts.client_visits,
        make_line(date_=datetime(2016, 12, 5)),
        *cross_month_lines
    )
    december_files = warehouse.read(receipts.CLIENT_VISITS, [20161205]).inputFiles()
    deliver(
        receipts.client_visits,
        make_line(date_=old_visit_time),
        make_line(date_=midnight - timedelta(minutes=60)),
    )
    assert (
        december_files
        and warehouse.read(receipts.CLIENT_VISITS, [20161205]).inputFiles()
        == december_files
    )
    assert_same_rows(
        warehouse.read(receipts.CLIENT_VISITS).select("line_count"), [(1,), (1,), (4,)]
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (receipts.receipt_totals, receipts.RECEIPT_TOTALS),
        (receipts.client_visits, receipts.CLIENT_VISITS),
    ],
)
def test_late_line_does_not_rewrite_adjacent_day_partitions(
    deliver, warehouse, job, table
):
    deliver(
        job,
        *(make_line(date_=datetime(2017, 1, day, 12)) for day in (1, 2, 3)),
        make_line(ficheno="F2", clientcode="2")
    )
    adjacent_files = sorted(warehouse.read(table, [20170101, 20170103]).inputFiles())
    deliver(job, make_line(date_=datetime(2017, 1, 2, 12)))
    assert (
        len(adjacent_files) == 2
        and sorted(warehouse.read(table, [20170101, 20170103]).inputFiles())
        == adjacent_files
    )
    assert_same_rows(
        warehouse.read(table).select("line_count"), [(1,), (1,), (1,), (2,)]
    )


def test_multi_day_visit_merges_lines_from_any_of_its_days(deliver, warehouse):
    timestamps = [
        datetime(2017, 1, 1, 23) + timedelta(minutes=30 * step) for step in range(150)
    ]
    for batch_timestamps in (
        timestamps[:4],
        timestamps[4:-1],
        [timestamps[-1], timestamps[70]],
    ):
        deliver(
            receipts.client_visits, *(make_line(date_=ts) for ts in batch_timestamps)
        )
    visits_df = warehouse.read(receipts.CLIENT_VISITS)
    assert collect_rows(visits_df, "first_time", "last_time", "line_count") == [
        (timestamps[0], timestamps[-1], 151)
    ]


def test_new_client_gets_min_name_from_delivery_split_across_batches(
    spark, deliver, warehouse
):
    def build_job(stream_df):
        return lines.new_clients(
            stream_df, create_df(spark, CLIENTS, [(1, "known", "Stored", None)])
        )

    deliver(
        build_job,
        make_line(clientname="Zed"),
        make_line(clientcode="2"),
        make_line(clientcode="known"),
    )
    deliver(
        build_job,
        make_line(clientname="Abe"),
        make_line(clientcode="2", clientname="Aa", delivered_at=SECOND),
    )
    assert_same_rows(
        warehouse.read(lines.NEW_CLIENTS),
        [("100", "Abe", FIRST), ("2", "Alpha", FIRST)],
    )


def test_late_batch_adds_to_existing_category_revenue(spark, deliver, warehouse):
    def build_job(stream_df):
        items_df = create_df(spark, ITEMS, [(1, "I1", "Milk", None, 5, 3.0)])
        return rollups.category_revenue(
            stream_df, items_df, create_df(spark, CATEGORIES, [(5, "Food", None, None)])
        )

    sale_time = make_line()["date_"]
    later_sale_time = datetime(2017, 1, 20)
    deliver(build_job, make_line(), make_line(date_=later_sale_time))
    deliver(build_job, make_line(amount=5.0), make_line(itemcode="new"))
    assert_same_rows(
        warehouse.read(rollups.CATEGORY_REVENUE).drop("unrounded"),
        [
            (sale_time.date(), "Food", 2, 21.0),
            (sale_time.date(), "Unknown", 1, 6.0),
            (later_sale_time.date(), "Food", 1, 6.0),
        ],
    )


def test_late_batch_updates_overlapping_weekly_windows(deliver, warehouse):
    deliver(rollups.branch_weekly_revenue, make_line(date_=datetime(2017, 1, 5, 9)))
    deliver(
        rollups.branch_weekly_revenue,
        make_line(date_=datetime(2017, 1, 2, 9), amount=1.0),
    )
    weekly_df = warehouse.read(rollups.BRANCH_WEEKLY_REVENUE).orderBy("window_start")
    assert weekly_df.first().window_start == datetime(2016, 12, 27)
    assert (
        collect_rows(weekly_df, "line_count", "revenue")
        == [(1, 3.0)] * 3 + [(2, 9.0)] * 4 + [(1, 6.0)] * 3
    )


def test_upload_folder_is_scanned_for_empty_files_once_per_run(
    spark, warehouse, tmp_path, monkeypatch
):
    calls = []
    original_empty_files = workbooks.empty_files
    monkeypatch.setattr(
        workbooks,
        "empty_files",
        lambda *args: calls.append(1) or original_empty_files(*args),
    )
    upload_dir = write_files(
        tmp_path / "uploads",
        {"a.xlsx": b"no workbook", "b.xlsx": b"nor this", "c.xlsx": b""},
    )
    ingest_workbooks(spark, upload_dir, LOAD_TIME, files_per_batch=2).catch_up(
        warehouse
    )
    assert (
        len(calls),
        warehouse.snapshot().version,
        warehouse.read(WORKBOOK_CHECKS).count(),
    ) == (1, 2, 3)


def test_deduplicates_across_restarts_and_keeps_corrections(deliver, warehouse):
    initial_rows = [
        make_line(amount=0.0),
        make_line(price=math.nan, date_=None),
        make_line(city="Central", region=None),
    ]
    # The second row's hash collides with that of the last initial row, because hashing skips nulls.
    new_rows = [make_line(amount=9.0), make_line(city=None, region="Central")]
    deliver(lines.distinct_lines, *initial_rows, *initial_rows)
    deliver(
        lines.distinct_lines,
        make_line(amount=-0.0),
        *initial_rows[1:],
        *new_rows,
        *new_rows
    )
    assert_same_rows(
        warehouse.read(lines.DISTINCT_LINES),
        [row.values() for row in initial_rows + new_rows],
    )


def test_workbook_stream_ingests_each_file_once(spark, warehouse, tmp_path):
    run_initial_load(
        warehouse,
        write_files(
            tmp_path / "history",
            {"old.xlsx": build_workbook_from_lines([make_line(clientcode="5")])},
        ),
    )
    content = build_workbook_from_lines(
        [
            make_line(),
            make_line(clientcode="X9"),
            make_line(clientcode="300", gender="Female"),
        ]
    )
    upload_dir = write_files(
        tmp_path / "uploads", {"a.xlsx": content, "empty.xlsx": b""}
    )
    ingest_workbooks(spark, upload_dir, LOAD_TIME).catch_up(warehouse)
    initial_clients = set(collect_rows(warehouse.read(CLIENTS)))

    write_files(
        tmp_path / "uploads",
        {
            "copy of a.xlsx": content,
            "b.xlsx": build_workbook_from_lines([make_line(clientcode="1")]),
        },
    )
    ingest_workbooks(spark, upload_dir, LOAD_TIME).catch_up(warehouse)
    assert initial_clients < set(collect_rows(warehouse.read(CLIENTS)))
    tables = (STAGING, SALE_ITEMS, OVERLONG_GENDER_LINES, PURCHASES)
    assert [warehouse.read(table).count() for table in tables] == [6, 4, 2, 6]
    assert collect_rows(warehouse.read(DATE_PURCHASES), "date_amount") == [(12.0,)]
    assert_same_rows(
        warehouse.read(WORKBOOK_CHECKS).select("status"),
        [("accepted",)] * 3 + [("unreadable",)],
    )

    version = warehouse.snapshot().version
    ingest_workbooks(spark, upload_dir, LOAD_TIME).catch_up(warehouse)
    assert warehouse.snapshot().version == version

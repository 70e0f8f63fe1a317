"""Tests that deliveries are applied exactly once, regardless of replays or arrival order."""

from datetime import datetime

import pytest

from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    create_deliveries_df,
    make_line,
    create_lines_df,
    collect_rows,
)
from tillhouse.errors import ChangedDeliveryError
from tillhouse.jobs import deliveries
from tillhouse.sources.warehouse import Load, Warehouse
from tillhouse.tables import (
    DATE_PURCHASES,
    STAGING_WITH_DELIVERED_AT,
    PURCHASES,
    SALE_ITEMS,
)

FIRST, SECOND, THIRD = (datetime(2017, 1, day, 2) for day in (3, 4, 5))


def test_rejected_delivery_is_fully_quarantined_and_reloads_once_fixed(
    spark, warehouse
):
    rows = [
        make_line(delivered_at=FIRST),
        make_line(delivered_at=SECOND),
        make_line(delivered_at=SECOND, city="riverton"),
        make_line(delivered_at=THIRD, city="Moved"),
        make_line(delivered_at=THIRD, city="Moved", gender="Female"),
    ]
    for _ in range(2):
        load_status_df = deliveries.load_deliveries_atomically(
            warehouse, create_deliveries_df(spark, rows)
        )
    assert_same_rows(
        load_status_df,
        [
            (FIRST, 1, 0, 0, "committed", 1),
            (SECOND, 2, 1, 0, "refused", 0),
            (THIRD, 2, 0, 1, "refused", 0),
        ],
    )
    reasons_df = warehouse.read(deliveries.REJECTED_LINES).select(
        "branch_conflicts", "overlong_genders"
    )
    assert_same_rows(reasons_df, [(1, 0), (1, 0), (0, 1), (0, 1)])

    deliveries.load_deliveries_atomically(
        warehouse, create_deliveries_df(spark, [rows[1], rows[1]])
    )
    assert_same_rows(
        warehouse.read(STAGING_WITH_DELIVERED_AT).select("delivered_at"),
        [(FIRST,), (SECOND,), (SECOND,)],
    )


@pytest.mark.parametrize("steps_finished", [0, 1])
def test_failed_run_resumes_from_persisted_state(
    spark, warehouse, monkeypatch, steps_finished
):
    rows = [
        make_line(delivered_at=FIRST),
        make_line(delivered_at=SECOND),
        make_line(delivered_at=SECOND),
    ]
    deliveries.run_nightly_load(
        warehouse, create_deliveries_df(spark, rows[:1]), LOAD_TIME
    )
    original_publish = Load.publish
    failure_version = warehouse.snapshot().version + steps_finished

    def publish_or_fail(load):
        if load.version == failure_version:
            raise OSError("stopped")
        original_publish(load)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Load, "publish", publish_or_fail)
        deliveries.run_nightly_load(
            warehouse, create_deliveries_df(spark, rows), LOAD_TIME
        )
    assert warehouse.read(STAGING_WITH_DELIVERED_AT).count() == 1 + 2 * steps_finished
    assert warehouse.read(PURCHASES).count() == 1

    reopened = Warehouse(spark, warehouse.folder.uri)
    report_df = deliveries.run_nightly_load(
        reopened, create_deliveries_df(spark, rows), LOAD_TIME
    )
    assert_same_rows(report_df, [(FIRST, 1, 1, 6.0), (SECOND, 2, 2, 12.0)])
    assert collect_rows(reopened.read(DATE_PURCHASES), "date_amount") == [(6.0,)]

    version = reopened.snapshot().version
    deliveries.run_nightly_load(reopened, create_deliveries_df(spark, rows), LOAD_TIME)
    assert reopened.snapshot().version == version


def test_upsert_handles_month_changes_and_out_of_order_corrections(spark, warehouse):
    december = datetime(2016, 12, 1)
    staging_rows = [
        make_line(id=1, date_=december),
        make_line(id=2),
        make_line(id=2),
        make_line(id=None),
    ]
    deliveries.init_current_lines(warehouse, create_lines_df(spark, staging_rows))
    later_rows = [
        make_line(delivered_at=SECOND, amount=amount) for amount in (8.0, 8.0, 9.0)
    ]
    earlier_rows = [
        make_line(delivered_at=FIRST, amount=7.0),
        make_line(delivered_at=FIRST, id=None),
    ]
    for batch in (later_rows, earlier_rows, earlier_rows + later_rows):
        current_df = deliveries.upsert_corrected_lines(
            warehouse, create_deliveries_df(spark, batch)
        )
    assert_same_rows(
        current_df.select("id", "delivered_at", "amount"),
        [
            (1, SECOND, 8.0),
            (1, SECOND, 9.0),
            (2, None, 2.0),
            (None, None, 2.0),
            (None, FIRST, 2.0),
        ],
    )


def test_nightly_load_completes_partial_delivery(spark, warehouse):
    rows = [make_line(delivered_at=FIRST, id=line_id) for line_id in (1, 2, 2, None, 3)]
    for row_count in (2, 5, 5):
        totals_df = deliveries.run_nightly_load(
            warehouse, create_deliveries_df(spark, rows[:row_count]), LOAD_TIME
        )
    deliveries.catch_up_snowflake(warehouse)
    assert_same_rows(totals_df, [(FIRST, 5, 5, 30.0)])
    assert warehouse.read(SALE_ITEMS).count() == 5

    with pytest.raises(ChangedDeliveryError):
        deliveries.run_nightly_load(
            warehouse,
            create_deliveries_df(spark, [make_line(delivered_at=FIRST, id=9)] * 5),
            LOAD_TIME,
        )


@pytest.mark.parametrize(
    "job",
    [
        deliveries.load_deliveries_atomically,
        deliveries.upsert_corrected_lines,
        lambda warehouse, deliveries_df: deliveries.upsert_daily_rollup(
            warehouse, deliveries_df, LOAD_TIME
        ),
    ],
    ids=["atomic", "corrections", "rollup"],
)
def test_non_nightly_jobs_reject_redelivery_with_extra_rows(spark, warehouse, job):
    job(warehouse, create_deliveries_df(spark, [make_line(delivered_at=FIRST)] * 2))
    version = warehouse.snapshot().version
    with pytest.raises(ChangedDeliveryError, match="2017-01-03"):
        job(warehouse, create_deliveries_df(spark, [make_line(delivered_at=FIRST)] * 5))
    assert warehouse.snapshot().version == version


def test_rejected_redelivery_with_extra_rows_is_quarantined_once(spark, warehouse):
    for row_count in (2, 5):
        deliveries_df = create_deliveries_df(
            spark, [make_line(delivered_at=FIRST, gender="Female")] * row_count
        )
        deliveries.load_deliveries_atomically(warehouse, deliveries_df)
    assert (
        collect_rows(warehouse.read(deliveries.REJECTED_LINES), "overlong_genders")
        == [(5,)] * 5
    )


def test_correction_does_not_rewrite_other_date_partitions(spark, warehouse):
    deliveries.init_current_lines(
        warehouse,
        create_lines_df(
            spark, [make_line(), make_line(id=2, date_=datetime(2017, 1, 1))]
        ),
    )
    original_files = warehouse.read(deliveries.CURRENT_LINES, [20170101]).inputFiles()
    current_df = deliveries.upsert_corrected_lines(
        warehouse, create_deliveries_df(spark, [make_line(delivered_at=FIRST)])
    )
    assert (
        original_files
        and warehouse.read(deliveries.CURRENT_LINES, [20170101]).inputFiles()
        == original_files
    )
    assert_same_rows(current_df.select("id", "delivered_at"), [(1, FIRST), (2, None)])

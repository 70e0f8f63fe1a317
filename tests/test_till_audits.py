"""Tests for the till and upload audits, with hand-computed expected results."""

from datetime import date, datetime

from tests.support import assert_same_rows, create_df, make_line, create_lines_df
from tillhouse.plans import tills
from tillhouse.tables import UPLOADS


def test_missing_days_extend_to_latest_date_when_store_stops_reporting(spark):
    open_days = {1: range(1, 31), 2: [1, 1, 1, 2, 6, 10], 3: [29, 30]}
    rows = [
        make_line(branchnr=store, date_=datetime(2023, 4, day, 9))
        for store, days in open_days.items()
        for day in days
    ]
    assert_same_rows(
        tills.missing_store_days(
            create_lines_df(
                spark, [*rows, make_line(date_=None), make_line(branchnr=None)]
            )
        ),
        [
            (2, date(2023, 4, 3), date(2023, 4, 5), 3, 4.5),
            (2, date(2023, 4, 7), date(2023, 4, 9), 3, 4.5),
            (2, date(2023, 4, 11), date(2023, 4, 30), 20, 30.0),
        ],
    )


def test_duplicate_upload_references_earliest_upload(spark):
    monday = datetime(2024, 3, 4)
    tuesday = datetime(2024, 3, 5)
    uploads = [
        ("a", tuesday, b"x"),
        ("c", monday, b"x"),
        ("b", monday, b"x"),
        ("d", monday, b"y"),
    ]
    duplicates_df = tills.repeated_workbooks(create_df(spark, UPLOADS, uploads))
    assert_same_rows(
        duplicates_df, [("a", tuesday, "b", monday), ("c", monday, "b", monday)]
    )


def test_receipt_conflict_check_ignores_nulls(spark):
    rows = [
        make_line(),
        make_line(clientcode=None),
        make_line(ficheno="F2"),
        make_line(ficheno="F2", salesman="Kim"),
        make_line(ficheno="F2"),
    ]
    conflicts_df = tills.conflicting_receipts(create_lines_df(spark, rows))
    assert_same_rows(
        conflicts_df, [("F2", make_line()["date_"], 3, False, True, False)]
    )


def test_line_total_check_tolerates_rounding_error(spark):
    rows = [make_line(linenettotal=total) for total in (6.005, 5.0, 8.0, 8.0, None)]
    assert_same_rows(
        tills.line_total_gaps(create_lines_df(spark, rows)),
        [(1, 4, 1, 2, 24.0, 27.005)],
    )

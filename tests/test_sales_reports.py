"""Test the sales reports against hand-calculated results for a warehouse with three receipts."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df
from tillhouse import tables
from tillhouse.plans import sales_reports

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def make_sale(sale_id, month, client_id, salesman_id, checkout_seconds):
    end_time = datetime(2023, month, 9, 10, 30)
    return (
        sale_id,
        f"F{sale_id}",
        end_time,
        client_id,
        salesman_id,
        end_time - timedelta(seconds=checkout_seconds),
        end_time,
    )


STORED = {
    tables.BRANCHES: [(1, 1, "North", "Riverton", "Central", None, None)],
    tables.SALESMEN: [(1, "Sam", 1), (2, "Kim", 1)],
    tables.CLIENTS: [(1, "100", "Alpha", "F"), (2, "200", "Beta", None)],
    tables.BRANDS: [(1, "B1", "Acme"), (2, "B2", "Zenith")],
    tables.CATEGORIES: [(1, "Food", "Dairy", "Fresh")],
    tables.ITEMS: [
        (n, f"I{n}", f"Item {n}", brand_id, 1, 1.0)
        for n, brand_id in [(1, 1), (2, 2), (3, 2), (4, 2)]
    ],
    tables.SALES: [
        make_sale(1, 1, 1, 1, 50),
        make_sale(2, 1, 2, 2, 30),
        make_sale(3, 2, 1, 1, 70),
    ],
    tables.SALE_ITEMS: [
        (1, 1, 1, 6.0, 60.0, 50.0),
        (2, 1, 2, 1.0, 20.0, 16.0),
        (3, 2, 1, 2.0, 20.0, 16.0),
        (4, 3, 3, 1.0, 5.0, 4.0),
        (5, 3, 2, -1.0, -5.0, -4.0),
        (6, 3, 2, None, None, None),
    ],
}

EXPECTED = {
    sales_reports.receipt_baskets: (
        ["sale_id", "line_count", "distinct_items", "return_lines", "gross", "net"],
        [(1, 2, 2, 0, 80.0, 66.0), (2, 1, 1, 0, 20.0, 16.0), (3, 3, 2, 1, 0.0, 0.0)],
    ),
    sales_reports.revenue_by_geography: (
        ["level", "revenue", "receipts", "client_count"],
        [(level, 100.0, 3, 2) for level in ("branch", "city", "region", "total")],
    ),
    sales_reports.revenue_by_category_and_gender: (
        ["depth", "revenue_f", "revenue_m", "revenue_other"],
        [(depth, 80.0, 0.0, 20.0) for depth in (1, 2, 3)],
    ),
    sales_reports.top_items_per_branch: (
        ["position", "item_id", "revenue"],
        [(1, 1, 80.0), (2, 2, 15.0), (3, 3, 5.0)],
    ),
    sales_reports.salesman_monthly_results: (
        ["month", "salesman_id", "revenue", "branch_rank"],
        [(JANUARY, 1, 80.0, 1), (JANUARY, 2, 20.0, 2), (FEBRUARY, 1, 0.0, 1)],
    ),
    sales_reports.brand_share_by_category: (
        ["month", "brand_name", "share", "previous_share"],
        [
            (JANUARY, "Acme", 0.8, None),
            (JANUARY, "Zenith", 0.2, None),
            (FEBRUARY, "Zenith", None, 0.2),
        ],
    ),
    sales_reports.item_abc_classes: (
        ["item_id", "cumulative_share", "abc_class"],
        [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C"), (4, None, "none")],
    ),
    sales_reports.checkout_times: (
        ["hour_of_day", "receipts", "median_seconds", "p90_seconds"],
        [(10, 3, 50.0, 70.0)],
    ),
    sales_reports.checkout_time_model: (
        ["base_seconds", "seconds_per_line", "r_squared"],
        [(10.0, 20.0, 1.0)],
    ),
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, report):
    columns, expected_rows = EXPECTED[report]
    assert_same_rows(
        report(lambda table: create_df(spark, table, STORED[table])).select(columns),
        expected_rows,
    )

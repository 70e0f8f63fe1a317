"""Test how load jobs affect stored tables: rejected loads, idempotency, surrogate keys and foreign keys."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    create_deliveries_df,
    create_df,
    make_line,
    create_lines_df,
    collect_rows,
)
from tillhouse import tables
from tillhouse.errors import ConstraintViolation
from tillhouse.jobs import dimensions
from tillhouse.jobs.repair import repair_warehouse
from tillhouse.jobs.snowflake import (
    OVERLONG_GENDER_LINES,
    incremental_load,
    normalize_staging,
)
from tillhouse.jobs.staging import import_tables, load_if_empty
from tillhouse.plans.audits import orphan_rows
from tillhouse.plans.sales_reports import sales_ledger
from tillhouse.sources.warehouse import Warehouse

SOLD_AT = make_line()["date_"]
STORED = {
    tables.BRANCHES: [(4, 1, "Old North", "Riverton", "Central", None, None)],
    tables.SALESMEN: [(3, "Sam", 4)],
    tables.CLIENTS: [(8, "100", "Stored twice", "F"), (5, "100", "Old name", "F")],
    tables.BRANDS: [(2, "B1", "Acme"), (3, None, "Uncoded")],
    tables.CATEGORIES: [(6, "Food", "Dairy", "Fresh")],
    tables.ITEMS: [(7, "I1", "Old milk", 2, 6, 1.0)],
    tables.SALES: [(9, "F1", SOLD_AT, 70, 3, None, None)],
    tables.SALE_ITEMS: [(1, 9, 7, 2.0, 6.0, 5.0), (2, 50, 7, 1.0, 1.0, 1.0)],
}
BATCH = [
    make_line(),
    make_line(ficheno="F2", date_=datetime(2017, 3, 1), itemcode="I2"),
    make_line(
        ficheno="F3",
        clientcode="200",
        branchnr=2,
        brandcode="",
        brand="Uncoded",
        category_name3="N/A",
    ),
    make_line(ficheno="F4", clientcode="300", gender="Female"),
    make_line(ficheno=None, brandcode="", brand="Another"),
]


@pytest.fixture
def filled(spark, warehouse):
    import_tables(
        warehouse,
        {table: create_df(spark, table, rows) for table, rows in STORED.items()},
    )
    return warehouse


@pytest.mark.parametrize(
    "fault, broken", [({"city": "Lakeside"}, "branches"), ({"gender": "XX"}, "clients")]
)
def test_constraint_violation_is_reported_and_blocks_commit(
    spark, warehouse, fault, broken
):
    report_df = normalize_staging(
        warehouse, create_lines_df(spark, [make_line(), make_line(**fault)])
    )
    expected_counts = {
        table.name: 2 if table == tables.SALE_ITEMS else 1
        for table in tables.SNOWFLAKE_SCHEMA_TABLES
    }
    assert_same_rows(
        report_df,
        [(name, count, int(name == broken)) for name, count in expected_counts.items()],
    )
    assert warehouse.snapshot().tables() == []


@pytest.mark.parametrize(
    "job, table, fault",
    [
        (dimensions.load_branches, tables.BRANCHES, {"latitude": 41.0}),
        (
            dimensions.load_clients,
            tables.CLIENTS,
            {"clientname": "Loses", "gender": " F"},
        ),
    ],
)
def test_dimension_is_committed_only_if_valid(spark, warehouse, job, table, fault):
    assert all(
        row[-1]
        for row in job(
            warehouse, create_lines_df(spark, [make_line(), make_line(**fault)])
        ).collect()
    )
    assert warehouse.snapshot().is_empty(table)
    assert not job(
        warehouse, create_lines_df(spark, [make_line(), make_line(gender="F ")])
    ).first()[-1]
    assert warehouse.read(table).count() == 1


def test_incremental_load_preserves_existing_rows_and_resolves_foreign_keys(
    spark, filled
):
    orphans = collect_rows(orphan_rows(filled.read))
    rows_added = dict(
        collect_rows(
            incremental_load(filled, create_lines_df(spark, BATCH)),
            "table_name",
            "rows_added",
        )
    )
    assert rows_added == {table.name: 1 for table in tables.SNOWFLAKE_SCHEMA_TABLES} | {
        "sales": 2,
        "sale_items": 3,
    }

    for table, rows in STORED.items():
        assert set(rows) <= set(collect_rows(filled.read(table)))
    assert_same_rows(orphan_rows(filled.read), orphans)
    assert (
        filled.read(tables.CLIENTS).filter("client_code = '200'").first().client_id > 70
    )
    assert_same_rows(
        sales_ledger(filled.read)
        .filter("sale_item_id > 2")
        .select("fisheno", "client_name", "item_name"),
        [
            ("F1", None, "Old milk"),
            ("F2", "Old name", "Milk"),
            ("F3", "Alpha", "Old milk"),
        ],
    )
    assert collect_rows(filled.read(OVERLONG_GENDER_LINES), "ficheno") == [("F4",)]

    version = filled.snapshot().version
    rerun_report_df = incremental_load(filled, create_lines_df(spark, BATCH[::-1]))
    assert (
        set(collect_rows(rerun_report_df, "rows_added")) == {(0,)}
        and filled.snapshot().version == version
    )


def test_normalize_staging_preserves_history_and_inserts_each_line_once(spark, filled):
    incremental_load(filled, create_lines_df(spark, BATCH))
    history = set(collect_rows(filled.read(tables.SALE_ITEMS)))
    for line_count in (2, 2, 3):
        report_df = normalize_staging(
            filled, create_lines_df(spark, [make_line()] * line_count)
        )
        assert_same_rows(
            report_df,
            [
                (table.name, line_count if table == tables.SALE_ITEMS else 1, 0)
                for table in STORED
            ],
        )
        sale_items = set(collect_rows(filled.read(tables.SALE_ITEMS)))
        assert history <= sale_items and len(sale_items) == 5 + line_count
        history = sale_items


def test_repair_deduplicates_and_fixes_foreign_keys_idempotently(
    spark, filled, tmp_path
):
    sales = [
        (9, "F1", SOLD_AT, 8, 77, None, None),
        (12, "F1", SOLD_AT, 5, 3, None, None),
    ]
    sales += [(sale_id, None, SOLD_AT, None, 3, None, None) for sale_id in (13, 14)]
    sale_items = [(1, 12, 7, 2.0, 6.0, 5.0), (2, 50, None, None, 1.0, 1.0)]
    import_tables(
        filled,
        {
            t: create_df(spark, t, rows)
            for t, rows in [(tables.SALES, sales), (tables.SALE_ITEMS, sale_items)]
        },
    )
    repaired_once, repaired_twice = (
        Warehouse(spark, str(tmp_path / name)) for name in ("once", "twice")
    )

    report_df = (
        repair_warehouse(filled.snapshot().read, repaired_once)
        .filter("table_name = 'sales'")
        .drop("table_name")
    )
    assert_same_rows(
        report_df,
        [(9, 9, 5, None), (12, 9, 5, None), (13, 13, None, 3), (14, 14, None, 3)],
    )
    assert_same_rows(repaired_once.read(tables.CLIENTS), [(5, "100", "Old name", "F")])
    assert_same_rows(
        repaired_once.read(tables.SALE_ITEMS),
        [(1, 9, 7, 2.0, 6.0, 5.0), (2, None, None, None, 1.0, 1.0)],
    )

    repair_warehouse(repaired_once.snapshot().read, repaired_twice)
    for table in STORED:
        assert_same_rows(
            repaired_twice.read(table), collect_rows(repaired_once.read(table))
        )


def test_repair_is_not_committed_if_it_would_duplicate_sale_items(
    spark, filled, tmp_path
):
    items = [(7, code, "Same id", 2, 6, 1.0) for code in ("I1", "I2")]
    import_tables(filled, {tables.ITEMS: create_df(spark, tables.ITEMS, items)})
    target = Warehouse(spark, str(tmp_path / "repaired"))
    with pytest.raises(ConstraintViolation, match="sale items"):
        repair_warehouse(filled.snapshot().read, target)
    assert target.snapshot().tables() == []


def test_merges_are_idempotent(spark, filled):
    deliveries_df = create_deliveries_df(
        spark, [row | {"delivered_at": datetime(2017, 3, 2)} for row in BATCH]
    )
    merge_jobs = {
        tables.BRANCHES: dimensions.merge_branches,
        tables.CLIENTS: dimensions.merge_clients,
        tables.BRANDS: dimensions.merge_brands,
        tables.CATEGORIES: dimensions.merge_categories,
        tables.ITEMS: dimensions.merge_items,
        tables.SALES: dimensions.merge_sales,
    }
    for table, merge in merge_jobs.items():
        merge(filled, deliveries_df)
        merged_rows = collect_rows(filled.read(table))
        assert len(merged_rows) > len(STORED[table])
        assert_same_rows(
            merge(filled, deliveries_df).select("stored_id", *table.columns[1:]),
            merged_rows,
        )
    assert filled.read(OVERLONG_GENDER_LINES).count() == 1


def test_load_if_empty_skips_load_when_stored_table_has_rows(spark, warehouse):
    batches = [[], [make_line(id=None)], [make_line(), make_line()]]
    was_loaded = [
        load_if_empty(
            Warehouse(spark, warehouse.folder.uri), create_lines_df(spark, rows)
        )
        for rows in batches
    ]
    assert was_loaded == [True, True, False]
    assert collect_rows(warehouse.read(tables.STAGING), "id") == [(None,)]

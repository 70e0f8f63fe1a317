from datetime import datetime

import pytest

from tests.support import LOAD_TIME, create_deliveries_df, make_line, collect_rows
from tillhouse.cli import main
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import PURCHASES, SALE_ITEMS, SALES, STAGING


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*args, "--warehouse", str(tmp_path / "warehouse")])


def test_nightly_run_loads_all_tables_incrementally(spark, run, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for day in (3, 4):
        create_deliveries_df(
            spark, [make_line(delivered_at=datetime(2017, 1, day))]
        ).write.mode("append").parquet(landing_dir)
        assert run("nightly-run", "--input", landing_dir) == 0
        stdout = capsys.readouterr().out
    assert "2017-01-04" in stdout and "2017-01-03" not in stdout
    assert [
        warehouse.read(table).count()
        for table in (STAGING, PURCHASES, SALES, SALE_ITEMS)
    ] == [2, 2, 1, 2]

    purchases = set(collect_rows(warehouse.read(PURCHASES)))
    assert run("sort-purchases") == 0
    assert set(collect_rows(warehouse.read(PURCHASES))) == purchases

    for report_name, expected in [
        ("top_items_per_branch", "Milk"),
        ("catalog_price_drift", "I1"),
    ]:
        assert run("report", report_name) == 0
        assert expected in capsys.readouterr().out


def test_rejected_load_exits_with_error(spark, run, tmp_path, capsys):
    staging_dir = str(tmp_path / "staging")
    create_deliveries_df(spark, [make_line(gender="Female")]).write.parquet(staging_dir)
    assert run("normalize", "--staging", staging_dir) == 1
    assert "1 in clients" in capsys.readouterr().err


def test_missing_warehouse_exits_with_error(run, capsys):
    assert run("revenue") == 1
    assert "no warehouse" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(spark, run, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    create_deliveries_df(spark, [make_line(delivered_at=LOAD_TIME)] * 2).write.parquet(
        landing_dir
    )
    assert run("watch-deliveries", "category-revenue", "--input", landing_dir) == 0
    assert run("sql", "SELECT category || ' ' || revenue FROM category_revenue") == 0
    assert "Unknown 12.0" in capsys.readouterr().out

"""Tests for reading and loading generated workbooks. The corrupt files are synthetic."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    create_df,
    make_line,
    collect_rows,
)
from tests.workbook_files import (
    HEADER,
    RawCell,
    build_workbook,
    build_workbook_from_lines,
    write_files,
)
from tillhouse.errors import ConstraintViolation, MissingColumnsError, NoValidRowsError
from tillhouse.jobs import workbooks
from tillhouse.jobs.staging import REJECTED_SHEET_ROWS
from tillhouse.plans import sheets
from tillhouse.queries import ingestion, streams
from tillhouse.session import run_concurrently
from tillhouse.sources.workbooks import (
    export_uploads,
    read_files,
    unpack_workbooks,
    decode_upload_name,
)
from tillhouse.sources.xlsx import Workbook
from tillhouse.tables import (
    CLIENTS,
    DATE_PURCHASES,
    MART_TABLES,
    SHEET_ROWS,
    SNOWFLAKE_SCHEMA_TABLES,
    STAGING,
    UPLOADS,
)

VALID_WORKBOOK = build_workbook_from_lines(
    [
        make_line(clientcode="007"),
        make_line(clientcode="X9"),
        make_line(price="1,5"),
        make_line(date_="soon"),
    ]
)
FILES = {
    "good.xlsx": VALID_WORKBOOK,
    "good (copy) 100%.xlsx": VALID_WORKBOOK,
    "renamed.xlsx": build_workbook_from_lines(
        [make_line()],
        [{"DATE_": "date_", "PRICE": "PRICE "}.get(name, name) for name in HEADER],
    ),
    "narrow.xlsx": build_workbook_from_lines([make_line()], HEADER[1:]),
    "wide.xlsx": build_workbook_from_lines([make_line()], [*HEADER, "NOTE"]),
    "no lines.xlsx": build_workbook_from_lines([]),
    "no header.xlsx": build_workbook({2: HEADER}),
    "cut off.xlsx": VALID_WORKBOOK[:-40],
    "broken sheet.xlsx": build_workbook({1: HEADER, 2: [1]}, sheet_end="</sheet"),
    "text.xlsx": b"ID,ITEMCODE\n",
    "empty file.xlsx": b"",
}
UNREADABLE = ["cut off.xlsx", "broken sheet.xlsx", "text.xlsx", "empty file.xlsx"]


@pytest.fixture
def uploads(tmp_path):
    return write_files(tmp_path / "uploads", FILES)


@pytest.mark.parametrize(
    "cell, text",
    [
        ("><v>1.2345678E7</v></c>", "12345678"),
        ("><v>12.0</v></c>", "12"),
        ("><v>9007199254740993</v></c>", "9007199254740993"),
        ("><f>A2/2</f><v>12.5</v></c>", "12.5"),
        ('s="1"><v>45352.999999</v></c>', "2024-03-02 00:00:00"),
        ('s="2"><v>45352.5</v></c>', "2024-03-01 12:00:00"),
        ('s="3"><v>45352</v></c>', "45352"),
        ('s="1"><v>1e30</v></c>', "1e30"),
        ('t="d"><v>2024-03-01T08:00:00.6Z</v></c>', "2024-03-01 08:00:01"),
        ('t="e"><v>#REF!</v></c>', "#REF!"),
        ('t="b"><v>1</v></c>', "TRUE"),
        (
            't="inlineStr"><is><r><t> a</t></r><r><t>&amp;b </t></r><rPh><t>hint</t></rPh></is></c>',
            " a&b ",
        ),
        ('t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
    ],
)
def test_cell_text(cell, text):
    assert list(
        Workbook(build_workbook({3: [None, RawCell(cell), RawCell('s="1"/>')]})).rows()
    ) == [(3, {1: text})]


def test_parses_1904_date_system():
    content = build_workbook(
        {1: [RawCell('s="1"><v>1</v></c>')]}, properties='<workbookPr date1904="1"/>'
    )
    assert list(Workbook(content).rows()) == [(1, {0: "1904-01-02 00:00:00"})]


def test_lines_round_trip_through_workbook(warehouse, tmp_path):
    lines_by_row = {
        2: make_line(itemname=' "Crème"\n<😀> '),
        5: make_line(id=2**62 + 1, city=None, amount=-0.25),
    }
    rows = {1: HEADER} | {
        row_number: list(line.values()) for row_number, line in lines_by_row.items()
    }
    rows[9] = ["N/A", 10043126, "", None, "2024-03-01", " 4. ", "free"]
    upload_dir = write_files(tmp_path / "uploads", {"a.xlsx": build_workbook(rows)})
    expected = [
        ("a.xlsx", row_number, *line.values())
        for row_number, line in lines_by_row.items()
    ]
    expected.append(
        (
            "a.xlsx",
            9,
            None,
            "10043126",
            None,
            None,
            datetime(2024, 3, 1),
            4.0,
            *[None] * 20,
        )
    )
    assert_same_rows(workbooks.read_workbooks(warehouse, upload_dir), expected)


def test_reads_all_rows_of_sheet_larger_than_one_batch(spark):
    content = build_workbook(
        {1: HEADER} | {row_number: [row_number] for row_number in range(2, 25_002)}
    )
    sheet_rows_df = sheets.extract_sheet_rows(
        unpack_workbooks(create_df(spark, UPLOADS, [("long.xlsx", LOAD_TIME, content)]))
    )
    assert (
        sheet_rows_df.filter(col("id") == col("row_nr")).select("id").distinct().count()
        == 25_000
    )


def test_check_workbooks_assigns_first_matching_status(spark, uploads):
    assert_same_rows(
        sheets.check_workbooks(unpack_workbooks(read_files(spark, uploads))),
        [
            ("good.xlsx", "accepted", None, 4, 2),
            ("good (copy) 100%.xlsx", "accepted", None, 4, 2),
            ("renamed.xlsx", "missing_columns", "PRICE,DATE_", None, None),
            (
                "no header.xlsx",
                "missing_columns",
                "CLIENTCODE,GENDER,PRICE,AMOUNT,DATE_",
                None,
                None,
            ),
            ("narrow.xlsx", "wrong_width", None, None, None),
            ("wide.xlsx", "wrong_width", None, None, None),
            ("no lines.xlsx", "no_valid_rows", None, 0, 0),
            *((name, "unreadable", None, None, None) for name in UNREADABLE),
        ],
    )


def test_export_uploads_prevents_path_traversal_and_preserves_names(spark, tmp_path):
    files = [
        (name, LOAD_TIME, name.encode())
        for name in ("plain.xlsx", "../up.xlsx", "_a b+c%41:é.xlsx", ".x")
    ]
    export_dir = tmp_path / "new folder"
    export_uploads(create_df(spark, UPLOADS, files), str(export_dir))
    exported_df = read_files(spark, str(export_dir)).select(
        decode_upload_name(col("file_name")), "file_bytes"
    )
    assert_same_rows(exported_df, [(name, content) for name, _, content in files])
    assert list(tmp_path.iterdir()) == [export_dir]


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="gender, price"):
        sheets.validate_lines(create_df(spark, SHEET_ROWS, []).drop("price", "gender"))


def test_initial_load_ingests_each_row_once(warehouse, uploads):
    report = collect_rows(workbooks.run_initial_load(warehouse, uploads))
    assert {
        ("temp_data", 9, 0),
        ("clients", 3, 0),
        ("sales", 1, 0),
        ("sale_items", 7, 0),
    } <= set(report)
    assert_same_rows(
        warehouse.read(CLIENTS).select("client_code"), [("007",), ("100",), ("X9",)]
    )

    skip_reasons = dict(collect_rows(warehouse.read(workbooks.SKIPPED_WORKBOOKS)))
    wrong_width_files = ["narrow.xlsx", "wide.xlsx", "no header.xlsx"]
    assert skip_reasons == dict.fromkeys(UNREADABLE, "unreadable") | dict.fromkeys(
        wrong_width_files, "wrong_width"
    )
    malformed_df = warehouse.read(workbooks.MALFORMED_CELLS).drop("file_name")
    assert_same_rows(malformed_df, [(4, "price", "1,5"), (5, "date_", "soon")] * 2)

    version = warehouse.snapshot().version
    assert_same_rows(workbooks.run_initial_load(warehouse, uploads), report)
    assert warehouse.snapshot().version == version


def test_constraint_violation_leaves_staging_and_snowflake_tables_empty(
    warehouse, tmp_path
):
    upload_dir = write_files(
        tmp_path / "uploads",
        {"a.xlsx": build_workbook_from_lines([make_line(), make_line(region="West")])},
    )
    assert {("temp_data", 2, 0), ("branches", 1, 1)} <= set(
        collect_rows(workbooks.run_initial_load(warehouse, upload_dir))
    )
    snapshot = warehouse.snapshot()
    assert all(
        snapshot.is_empty(table) for table in (STAGING, *SNOWFLAKE_SCHEMA_TABLES)
    )
    assert {table.name for table in (STAGING, *SNOWFLAKE_SCHEMA_TABLES)} <= {
        table.name for table in snapshot.tables()
    }


def test_daily_load_is_incremental_and_idempotent(warehouse, uploads, tmp_path):
    counts = dict(collect_rows(workbooks.run_daily_load(warehouse, uploads, LOAD_TIME)))
    assert len(counts) == 12 and (
        counts["temp_data"],
        counts["sale_items"],
        counts["purchases"],
    ) == (4, 2, 4)
    assert warehouse.read(workbooks.WORKBOOK_CHECKS).count() == len(FILES)
    rejected_df = warehouse.read(REJECTED_SHEET_ROWS).select(
        "row_nr", "bad_column", "bad_value", "itemname"
    )
    assert_same_rows(
        rejected_df, [(3, "clientcode", "X9", "Milk"), (4, "price", "1,5", "Milk")] * 2
    )
    initial_clients = collect_rows(warehouse.read(CLIENTS), "client_code", "client_id")
    assert {code for code, _ in initial_clients} == {"7", "100"}

    assert (
        dict(collect_rows(workbooks.run_daily_load(warehouse, uploads, LOAD_TIME)))
        == counts
    )

    next_day_dir = write_files(
        tmp_path / "next",
        {
            "late.xlsx": build_workbook_from_lines(
                [make_line(clientcode=1, ficheno="F2")]
            )
        },
    )
    counts = dict(
        collect_rows(workbooks.run_daily_load(warehouse, next_day_dir, LOAD_TIME))
    )
    assert (counts["temp_data"], counts["sales"], counts["sale_items"]) == (5, 2, 3)
    assert set(initial_clients) < set(
        collect_rows(warehouse.read(CLIENTS), "client_code", "client_id")
    )
    rollup_df = warehouse.read(DATE_PURCHASES).select("day", "date_amount")
    assert_same_rows(rollup_df, [(datetime(2017, 1, 2), 6.0), (LOAD_TIME, 4.0)])


def test_daily_load_ingests_each_file_once_as_new_files_arrive(warehouse, tmp_path):
    content = build_workbook_from_lines([make_line(), make_line(clientcode="X9")])

    def load_and_count(dir_name, files):
        workbooks.run_daily_load(
            warehouse, write_files(tmp_path / dir_name, files), LOAD_TIME
        )
        return [
            warehouse.read(table).count()
            for table in (STAGING, workbooks.WORKBOOK_CHECKS, REJECTED_SHEET_ROWS)
        ]

    assert load_and_count("monday", {"a.xlsx": content}) == [1, 1, 1]
    assert load_and_count("monday", {"late.xlsx": content}) == [2, 2, 2]
    version = warehouse.snapshot().version
    assert (
        load_and_count("monday", {}) == [2, 2, 2]
        and warehouse.snapshot().version == version
    )
    assert load_and_count("tuesday", {"renamed.xlsx": content}) == [3, 3, 3]

    conflicting_workbook = build_workbook_from_lines([make_line(city="Lakeside")])
    for _ in range(2):
        with pytest.raises(ConstraintViolation, match="1 store numbers"):
            load_and_count("wednesday", {"a.xlsx": conflicting_workbook})
    assert (
        warehouse.read(STAGING).count(),
        warehouse.read(workbooks.WORKBOOK_CHECKS).count(),
    ) == (3, 4)


def test_files_are_unpacked_on_all_cores_without_a_shuffle(spark, tmp_path, capsys):
    num_cores = spark.sparkContext.defaultParallelism
    unpacked_df = unpack_workbooks(
        read_files(
            spark,
            write_files(
                tmp_path / "many",
                {f"{n}.xlsx": VALID_WORKBOOK for n in range(3 * num_cores)},
            ),
        )
    )
    unpacked_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len(set(collect_rows(unpacked_df, spark_partition_id()))) >= num_cores


@pytest.mark.parametrize(
    "lines, error",
    [
        ([make_line(amount="two")], NoValidRowsError),
        ([make_line(), make_line(city="Lakeside")], ConstraintViolation),
        ([make_line(gender="Female")], ConstraintViolation),
    ],
)
def test_failed_daily_load_writes_only_validation_reports(
    warehouse, tmp_path, lines, error
):
    with pytest.raises(error):
        workbooks.run_daily_load(
            warehouse,
            write_files(
                tmp_path / "uploads", {"a.xlsx": build_workbook_from_lines(lines)}
            ),
            LOAD_TIME,
        )
    assert all(
        warehouse.snapshot().is_empty(table)
        for table in (STAGING, *SNOWFLAKE_SCHEMA_TABLES, *MART_TABLES)
    )
    assert warehouse.read(workbooks.WORKBOOK_CHECKS).count() == 1


def test_sample_workbook_totals_match_across_jobs(spark, data_root):
    jobs = [
        ingestion.daily_etl_run,
        streams.stream_ingest_workbooks,
        ingestion.read_workbooks,
        ingestion.initial_load,
    ]
    data_dir = f"{data_root}/sf0.01"
    by_gender_df, streamed_df, lines_df, counts_df = run_concurrently(
        spark, *(partial(job, spark, data_dir) for job in jobs)
    )

    by_day_df = by_gender_df.groupBy("day").agg(
        F.sum("date_amount"), F.sum("date_price")
    )
    assert not by_day_df.isEmpty()
    assert_same_rows(streamed_df.drop("average_price"), collect_rows(by_day_df))

    line_counts_by_file = dict(collect_rows(lines_df.groupBy("file_name").count()))
    checks_df = ingestion.check_workbooks(spark, data_dir).filter("data_rows > 0")
    assert (
        dict(collect_rows(checks_df, "file_name", "data_rows")).items()
        <= line_counts_by_file.items()
    )
    assert ("temp_data", sum(line_counts_by_file.values()), 0) in collect_rows(
        counts_df
    )

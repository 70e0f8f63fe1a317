import pytest

from tests.odd_tables import write_odd_tables
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    connect_duckdb,
    make_line,
    create_lines_df,
)
from tillhouse.plans import clients
from tillhouse.queries.clients import linked_client_codes
from tillhouse.queries.shared_sql import CLIENT_NUMBER


def test_links_codes_transitively_by_client_number_and_receipt(spark):
    receipts = {
        "F1": ["007", "X9"],
        "F2": ["+7", "", None],
        "F3": ["8", ""],
        None: ["8", "9", "7.0"],
    }
    rows = [
        make_line(ficheno=number, clientcode=code)
        for number, codes in receipts.items()
        for code in codes
    ]
    assert_same_rows(
        clients.linked_client_codes(create_lines_df(spark, rows)),
        [
            ("+7", "+7", 3),
            ("007", "+7", 3),
            ("X9", "+7", 3),
            ("8", "8", 1),
            ("9", "9", 1),
            ("7.0", "7.0", 1),
        ],
    )


@pytest.mark.parametrize("kind", ["sample", "odd"])
def test_client_groups_match_all_pairs_reference(spark, data_root, tmp_path, kind):
    write_odd_tables(tmp_path)
    data_dir = f"{data_root}/sf0.01" if kind == "sample" else str(tmp_path)
    edges = connect_duckdb(data_dir).sql(f"""
        WITH codes AS (
            SELECT DISTINCT clientcode, ficheno, date_, {CLIENT_NUMBER} AS number
            FROM temp_data WHERE clientcode <> '')
        SELECT a.clientcode, b.clientcode FROM codes a JOIN codes b USING (ficheno, date_)
        UNION SELECT a.clientcode, b.clientcode FROM codes a JOIN codes b USING (number)
        UNION SELECT clientcode, clientcode FROM codes""")
    expected = [
        (code, min(group), len(group))
        for group in reference_connected_components(edges.fetchall())
        for code in group
    ]
    assert_same_rows(linked_client_codes(spark, data_dir), expected)

"""Compare every query that has reference SQL with DuckDB on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import assert_same_rows, connect_duckdb
from tillhouse.errors import NoValidRowsError
from tillhouse.queries.catalog import named_queries, get_query_sql
from tillhouse.tables import SNOWFLAKE_SCHEMA_TABLES

QUERIES = {
    name: query for name, query in named_queries().items() if get_query_sql(query)
}
GENERATED_IDS = {"id", *(table.id_column for table in SNOWFLAKE_SCHEMA_TABLES)}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, strained, data_root, tmp_path_factory):
    """Yield the input kind, data directory and a future per selected query. Queries run concurrently for speed."""
    kind = request.param
    data_dir = (
        f"{data_root}/sf0.01"
        if kind == "sample"
        else str(tmp_path_factory.mktemp(kind))
    )
    if kind != "sample":
        (write_odd_tables if kind == "odd" else write_empty_tables)(data_dir)
    session = strained if kind == "odd" else spark
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [
        params["name"] for params in selected_params if params["runs"] == kind
    ]
    with ThreadPoolExecutor(8) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        yield kind, data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    kind, data_dir, futures = runs
    if (name, kind) == ("validate_lines", "empty"):
        assert isinstance(futures[name].exception(), NoValidRowsError)
        return
    actual = futures[name].result().to_pydict()
    expected = connect_duckdb(data_dir).sql(get_query_sql(QUERIES[name]))

    first_column = next(iter(actual))
    if first_column in GENERATED_IDS and first_column not in expected.columns:
        assert_valid_ids(actual.pop(first_column), actual.get("stored_id", []))
    assert list(actual) == list(expected.columns)
    assert_same_rows(list(zip(*actual.values())), expected.fetchall())


def assert_valid_ids(ids, stored_ids):
    assert len(set(ids)) == len(ids)
    assert all(
        len(value) == 36 if isinstance(value, str) else value > 0 for value in ids
    )
    max_stored_id = max(filter(None, stored_ids), default=0)
    assert all(
        value > max_stored_id if stored_id is None else value == stored_id
        for value, stored_id in zip(ids, stored_ids)
    )

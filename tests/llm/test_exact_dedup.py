"""Test Grace hash deduplication against in-memory and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lower

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tillhouse.llm import exact_dedup, queries


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def test_hash_table_resolves_collisions_by_content():
    assert exact_dedup.find_first_occurrences(
        [-1] * 5, [b"a", b"b", b"a", b"", b"b"]
    ) == [0, 1, 0, 3, 1]


@pytest.mark.parametrize(
    "bucket_bytes, fewest_levels", [(exact_dedup.BUCKET_BYTES, 1), (4000, 3)]
)
def test_bucket_overflow_does_not_affect_duplicate_groups(
    strained, monkeypatch, bucket_bytes, fewest_levels
):
    whitespace_variants = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0cb",
        "a  b",
        " a b",
        "\na b",
        "a b ",
        "a\u00a0b",
        "a\x1cb",
        "A b",
    ]
    duplicates = (
        [generate_text(50_000, 1)] * 6
        + [generate_text(20, 2)] * 400
        + [generate_text(20, n % 300) for n in range(700)]
    )
    texts = [*EDGE_CASE_TEXTS, *whitespace_variants, *duplicates]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (None, "no id"),
        (None, "no id"),
        *[(5000, "twice")] * 2,
        (5000, "once"),
    ]
    partition_calls = []
    original_fn = exact_dedup._partitioned
    monkeypatch.setattr(
        exact_dedup,
        "_partitioned",
        lambda *args: partition_calls.append(1) or original_fn(*args),
    )

    groups_df = exact_dedup.find_duplicate_groups(
        with_conflicting_columns(create_documents_df(strained, rows)),
        bucket_bytes=bucket_bytes,
    )
    assert_same_rows(groups_df.drop("text_hash"), reference_duplicate_groups(rows))
    assert len(partition_calls) >= fewest_levels


def test_keeps_one_complete_row_per_distinct_content(spark):
    rows = [(2, "Same", "b"), (2, "Same", "a"), (3, "same", "c"), (2, "other", None)]
    rows += [(None, None, "d"), (None, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert_same_rows(
        exact_dedup.drop_exact_duplicates(docs, lower("text")),
        [rows[1], rows[3], rows[4]],
    )
    assert (
        collect_rows(exact_dedup.find_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


def test_deduplication_shuffles_each_join_side_once(strained):
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        create_documents_df(strained, ["a", "a", "b"])
    )
    assert get_executed_plan(deduplicated_df).count("hashpartitioning") == 2
    assert_same_rows(deduplicated_df, [(0, "a"), (2, "b")])


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    expected = connect_duckdb(sf_dir).sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, sf_dir), expected)

"""Test data skew: a text or passage in a third of all rows is distributed across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    sha2,
    size,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows
from tillhouse.llm import documents, exact_dedup, repeats, simhash
from tillhouse.session import materialize

ROWS, TASKS = 12_000, 16


@pytest.fixture(scope="module")
def numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session.range(0, ROWS, numPartitions=4).withColumnRenamed("id", "doc_id")


def random_hex_text(seed, num_digests):
    """Build a text column of ``num_digests`` 128-character hex digests. Different seeds share no passage."""
    return concat_ws(
        " ",
        *(sha2(concat_ws(" ", seed, lit(index)), 512) for index in range(num_digests)),
    )


def skewed_seed():
    return when(col("doc_id") % 3 == 0, -1).otherwise(col("doc_id"))


def track_max_group_sizes(monkeypatch, module, function_name, group_column, size_expr):
    """Patch an operator's partitioning function to record the maximum group size at each level."""
    max_sizes = []
    original_fn = getattr(module, function_name)

    def partition_and_measure(*args):
        partitioned_df = original_fn(*args)
        max_sizes.append(
            partitioned_df.groupBy(group_column)
            .agg(size_expr.alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        return partitioned_df

    monkeypatch.setattr(module, function_name, partition_and_measure)
    return max_sizes


def test_skewed_duplicates_are_distributed_across_tasks(numbers, monkeypatch):
    max_rows_per_task = track_max_group_sizes(
        monkeypatch, exact_dedup, "_partitioned", "task", count("*")
    )
    groups_df = exact_dedup.find_duplicate_groups(
        numbers.withColumn("text", random_hex_text(skewed_seed(), 4))
    )
    assert_same_rows(
        groups_df.filter("kept").groupBy("group_size").count(),
        [(ROWS // 3, 1), (1, 2 * ROWS // 3)],
    )
    assert max(max_rows_per_task) < 1.5 * ROWS / TASKS


def test_shared_passage_is_distributed_across_sort_groups(numbers, monkeypatch):
    max_bytes_per_sort = track_max_group_sizes(
        monkeypatch, repeats, "_dealt", "sort", F.sum("length")
    )
    unique_seed = col("doc_id") + ROWS
    text = concat(
        random_hex_text(unique_seed, 2),
        random_hex_text(skewed_seed(), 5),
        random_hex_text(-unique_seed, 2),
    )
    cleaned_df = repeats.remove_repeats(materialize(numbers.withColumn("text", text)))
    removal_counts_df = cleaned_df.groupBy(
        col("doc_id") % 3 == 0, size("removed")
    ).count()
    assert_same_rows(
        removal_counts_df, [(True, 1, ROWS // 3), (False, 0, 2 * ROWS // 3)]
    )
    assert (
        len(max_bytes_per_sort) > 1
        and max(max_bytes_per_sort) < 4 * repeats._SORT_BYTES
    )


def test_dense_fingerprint_cluster_avoids_all_pairs_edges(numbers):
    fingerprints_df = numbers.selectExpr(
        "shiftleft(1L, int(doc_id % 64)) ^ shiftleft(1L, int(doc_id div 64)) AS fingerprint"
    )
    num_fingerprints = fingerprints_df.distinct().count()
    assert (
        num_fingerprints == 2017
        and simhash.find_similarity_edges(fingerprints_df, 2).distinct().count()
        < 65 * num_fingerprints
    )


@pytest.mark.parametrize("hot_id", [-1, None])
def test_join_findings_distributes_hot_key_across_tasks(spark, hot_id):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids_df = session.range(0, ROWS, numPartitions=4 * TASKS).toDF("doc_id")
    skewed_ids_df = ids_df.select(
        when(col("doc_id") % 3 == 0, hot_id).otherwise(col("doc_id")).alias("doc_id")
    )
    docs = skewed_ids_df.withColumns(
        {
            "text": random_hex_text("doc_id", 1),
            "tags": expr("map('a', 1)"),
            "_salt": lit("own"),
        }
    )
    findings_df = materialize(docs.select(*documents.doc_key_columns()).distinct())

    partition_counts_df = (
        documents.join_findings(docs, findings_df, "inner")
        .groupBy(spark_partition_id())
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == ROWS and max_partition_rows < ROWS / 5
    selected_df = documents.select_documents(docs, findings_df)
    remaining_df = documents.exclude_documents(docs, findings_df.filter("doc_id > 0"))
    assert selected_df.dtypes == remaining_df.dtypes == docs.dtypes
    assert (selected_df.count(), remaining_df.count()) == (2 * ROWS // 3 + 1, ROWS // 3)

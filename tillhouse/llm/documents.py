"""Shared helpers for document DataFrames, which have at least ``doc_id`` and ``text`` columns.

IDs should be unique, but this is not enforced. Operator results are therefore keyed by both ``doc_id`` and
``text_hash``, so a result is never applied to a different text with the same ID, even when that ID is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.session import fits_broadcast, materialize_for_join

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_DDL = "doc_id bigint, text_hash bigint"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def doc_key_columns() -> list[Column]:
    """Return the column expressions that compute a document's ``DOC_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join each document's ``doc_id`` and ``text`` to ``findings``, which must be unique on ``DOC_KEY``."""
    return _salted_join(docs, ["doc_id", "text"], findings, how).drop("_identity")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded_keys``, preserving all columns."""
    return _salted_join(
        docs,
        [_row_struct()],
        materialize_for_join(excluded_keys.select(*DOC_KEY).distinct()),
        "left_anti",
    ).select("row.*")


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per ``DOC_KEY`` in ``selected_keys``, preserving all columns.

    Ties between rows with the same ID and text are broken by the other columns, regardless of input order.
    """
    matched_df = _salted_join(
        docs,
        [_row_struct()],
        materialize_for_join(selected_keys.select(*DOC_KEY)),
        "left_semi",
    )
    # The window reuses a plain join's partitioning. After other joins, each task shuffles only its top row per key.
    tiebreaker = col("row").dropFields("text").cast("string")
    window_spec = Window.partitionBy("_identity").orderBy(
        tiebreaker, isnull("row.text")
    )
    return (
        matched_df.withColumn("rank", row_number().over(window_spec))
        .filter("rank = 1")
        .select("row.*")
    )


def _salted_join(
    docs: DataFrame, columns: list[Column | str], findings: DataFrame, how: str
) -> DataFrame:
    """Join the given document columns to ``findings``, salting hot keys to mitigate skew."""
    keyed_docs = docs.select(_join_key(*doc_key_columns()), *columns)
    keyed_findings = findings.select(
        _join_key(*DOC_KEY), *findings.drop(*DOC_KEY).columns
    )
    # A document key can only be hot if its doc_id is, which can be checked without reading the text column.
    if not fits_broadcast(keyed_findings) and HotKeys(docs, ["doc_id"]).hashes(
        ["doc_id"]
    ):
        return lookup_join(keyed_docs, keyed_findings, ["_identity"], how)
    return keyed_docs.join(keyed_findings, "_identity", how)


def _row_struct() -> Column:
    """Pack all columns into a struct to avoid column name collisions."""
    return struct("*").alias("row")


def _join_key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """Combine the document key columns into a single non-null join key."""
    return concat_ws(" ", doc_id, text_hash).alias("_identity")

"""Checks that return rows violating unique, foreign key or length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.cleaning import all_not_null, exceeds_max_length
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize_for_join


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's lowest id (``first_id``) and row count (``copies``).

    As in SQL, keys containing a null are exempt.
    """
    non_null = df.filter(all_not_null(*key_columns))
    key_counts = non_null.groupBy(*key_columns).agg(
        F.min(id_column).alias("first_id"), count("*").alias("copies")
    )
    return lookup_join(
        non_null,
        materialize_for_join(key_counts.filter(col("copies") > 1)),
        key_columns,
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, id_column: str) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null foreign keys are allowed."""
    return lookup_join(
        child.filter(all_not_null(id_column)),
        parent.select(id_column),
        [id_column],
        "left_anti",
    )


def find_overlong_values(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return rows where ``column`` exceeds ``max_length`` characters, ignoring trailing spaces."""
    return df.filter(exceeds_max_length(col(column), max_length))

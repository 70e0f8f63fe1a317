"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.errors import MissingColumnsError, NoValidRowsError


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def row_counts(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of each table, including empty ones, in a single aggregation."""
    tagged = union_all(
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(tables.values())
    )
    counts = tagged.selectExpr(
        [f"count_if(tag = {tag}) AS `{name}`" for tag, name in enumerate(tables)]
    )
    return counts.unpivot([], list(tables), "table_name", count_column)


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing the missing columns. Names are case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise ``NoValidRowsError`` if no rows remain after validation."""
    if df.isEmpty():
        raise NoValidRowsError("the input holds no valid row")
    return df

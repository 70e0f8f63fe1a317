"""Skew-aware lookup joins that prevent a hot key from overloading a single task."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.session import fits_broadcast, shuffle_partitions

# Keys below either threshold (share of rows or row count) are left to AQE skew-join handling.
_MIN_HOT_KEY_SHARE = 0.001
_MIN_HOT_KEY_ROWS = 100

_SKETCH_ENTRIES = 3000
# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b")


def sketch_merge_group() -> Column:
    """Return a ``group`` column that assigns each partition to a sketch merge group."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("group")


class HotKeys:
    """Detects join key values that are frequent enough to skew a shuffle partition.

    Detection runs on first use and covers all keys in one pass over their columns, using frequent-items sketches.
    At most 2,000 hashes per key and merge group are collected to the driver.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = [tuple(key) for key in keys]

    def hashes(self, key: Sequence[str]) -> list[int]:
        """Return the hashes of the hot values of ``key``. The argument is ignored if only one key is tracked."""
        return self._hashes[tuple(key) if len(self._keys) > 1 else self._keys[0]]

    @cached_property
    def _hashes(self) -> dict[tuple[str, ...], list[int]]:
        min_share = max(
            0.5 / shuffle_partitions(self._rows.sparkSession), _MIN_HOT_KEY_SHARE
        )
        keys = {f"key{index}": key for index, key in enumerate(self._keys)}
        hashed = self._rows.select(
            sketch_merge_group(),
            *(xxhash64(*key).alias(name) for name, key in keys.items()),
        )
        top_k_exprs = (
            expr(f"approx_top_k({name}, {round(2 / min_share)}, {_SKETCH_ENTRIES})")
            for name in keys
        )
        groups = (
            hashed.groupBy("group")
            .agg(F.count("*"), *map(map_from_entries, top_k_exprs))
            .collect()
        )

        total_rows = 0
        counts = {key: Counter() for key in self._keys}
        for _, row_count, *top_counts in groups:
            total_rows += row_count
            for key, values in zip(self._keys, top_counts):
                counts[key].update(values)
        min_rows = max(min_share * total_rows, _MIN_HOT_KEY_ROWS)
        return {
            key: [value for value, count in values.items() if count >= min_rows]
            for key, values in counts.items()
        }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if its inputs are within Spark's broadcast threshold. Otherwise both sides
    are shuffled: rows with a hot key are salted across all partitions and the matching lookup rows are
    replicated for each salt. Without hot keys, this is a regular join.

    Args:
        on: join key columns, with the same names on both sides. The result keeps those from ``df``.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        null_safe: the key columns to compare with null-safe equality.
        hot: the hot key detector. Pass one built on a base table if ``df`` is expensive to compute twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = list(on)
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif hot_hashes := (hot or HotKeys(df, on)).hashes(on):
        df, lookup_df = _salt_hot_keys(df, lookup_df, on, hot_hashes)
        join_keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if key in null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def join_parents(
    child: DataFrame,
    *parents: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each parent on its first column, which is its id. Hot keys are detected on the child before any join."""
    hot = hot or HotKeys(child, *(parent.columns[:1] for parent in parents))
    for parent in parents:
        child = lookup_join(child, parent, parent.columns[:1], how, hot=hot)
    return child


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    num_salts = shuffle_partitions(df.sparkSession)
    hashable_columns = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE.search(dtype)
    )
    # Unlike a random salt, this is stable across task retries. The partition id spreads out duplicate rows.
    salt = pmod(F.hash(*hashable_columns, spark_partition_id()), lit(num_salts))
    row_is_hot = xxhash64(*on).isin(hot_hashes)
    # Cast the keys first, because equal numbers of different types hash differently.
    lookup_is_hot = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in on)
    ).isin(hot_hashes)
    max_salt = when(lookup_is_hot, num_salts - 1).otherwise(0)
    return (
        df.withColumn("_salt", when(row_is_hot, salt).otherwise(0)),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt))),
    )

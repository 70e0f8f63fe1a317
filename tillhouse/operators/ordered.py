"""Running totals, quantiles, as-of joins and top-k selection within groups of any size.

A regular window processes an entire group in one task. Here rows are range-partitioned by group and sort
key instead, so a large group spans several partitions. One window runs within each partition, and a second
window over the per-partition aggregates propagates results to the following partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, materialize_for_join


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add each value column's exclusive running sum (``<column>_before``) and group total (``<column>_total``).

    Rows must be unique on the combination of ``group_by`` and ``order_by``.
    """
    scanned = _prefix_scan(df, group_by, order_by, value_columns, F.sum)
    prefix_sums = [
        (zeroifnull(f"_near_{name}") + zeroifnull(f"_far_{name}")).alias(
            f"{name}_before"
        )
        for name in value_columns
    ]
    group_totals = [
        col(f"_whole_{name}").alias(f"{name}_total") for name in value_columns
    ]
    return scanned.select(*df.columns, *prefix_sums, *group_totals)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return, for each group and named probability q, the value at rank ceil(q * n) of its n non-null values.

    Values are first aggregated into a histogram, so the remaining work scales with the number of distinct values.
    """
    histogram = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("n"))
    )
    cumulative_count = col("n_before") + col("n")
    group_size = col("n_total")
    quantiles = [
        F.min(
            when(
                cumulative_count * q.denominator >= group_size * q.numerator,
                col(value_column),
            )
        ).alias(name)
        for name, q in probabilities.items()
    ]
    return (
        running_totals(histogram, group_by, [value_column], ["n"])
        .groupBy(*group_by)
        .agg(*quantiles)
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Join each row of ``df`` to the latest strictly earlier event with the same key.

    The event's time and value are added as the struct ``match``, which is null if there is no such event. Ties
    on time resolve to the lowest value. Keys and times must not be null. To avoid join fan-out, both inputs
    are merged into one timeline per key and the latest event is forward-filled.
    """
    timeline_key = [*by, time_column]
    relevant_events = lookup_join(
        events.select(*timeline_key, value_column),
        materialize_for_join(df.select(*by).distinct()),
        by,
        "left_semi",
    )
    timeline = (
        relevant_events.select(
            *timeline_key, struct(time_column, value_column).alias("event")
        )
        .unionByName(
            df.select(*timeline_key, lit(True).alias("probed")),
            allowMissingColumns=True,
        )
        .groupBy(*timeline_key)
        .agg(F.min("event").alias("event"), F.max("probed").alias("probed"))
    )
    scanned = _prefix_scan(timeline, by, [time_column], ["event"], F.max).filter(
        "probed"
    )
    matches = scanned.select(
        *timeline_key, coalesce("_near_event", "_far_event").alias("match")
    )
    return lookup_join(df, matches, timeline_key)


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    Spark also applies the limit in each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled to one task in full.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def _prefix_scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Apply an associative aggregate to each value column over three ranges of a row's group.

    ``_near_<column>`` covers the preceding rows in the same partition, ``_far_<column>`` the preceding
    partitions, and ``_whole_<column>`` the entire group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", struct(*group_by))

    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs = partitioned.groupBy("_group", "_slice").agg(
        *(agg_func(name).alias(name) for name in value_columns)
    )
    global_scan = partition_aggs.select(
        "_group",
        "_slice",
        *(
            agg_func(name).over(preceding_partitions).alias(f"_far_{name}")
            for name in value_columns
        ),
        *(
            agg_func(name).over(group_window).alias(f"_whole_{name}")
            for name in value_columns
        ),
    )

    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    local_scan = partitioned.withColumns(
        {f"_near_{name}": agg_func(name).over(preceding_rows) for name in value_columns}
    )
    return local_scan.join(global_scan, ["_group", "_slice"])

"""Deterministic sampling that depends only on the row values and the seed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.session import shuffle_partitions

COPIES_PER_BLOCK = 65_536


def repeatable_sample(
    df: DataFrame, fraction: float, seed: int, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Sample each row with probability ``fraction``, treating duplicate rows independently.

    ``DataFrame.sample`` returns different rows when the input splits change, such as on a cluster of another
    size. This instead hashes the seed, the row and its index among its duplicates. Duplicates are counted
    and then indexed in blocks, and all blocks after the first are repartitioned across the cluster.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    block_size = lit(copies_per_block).cast("bigint")
    overflow_blocks = (
        counts.filter(col("_copies") > block_size)
        .withColumn(
            "_first", explode(sequence(block_size + 1, col("_copies"), block_size))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    blocks = counts.withColumn("_first", lit(1)).unionByName(overflow_blocks)
    block_end = least(col("_copies"), col("_first") + block_size - 1)
    exploded = blocks.withColumn("_copy", explode(sequence(col("_first"), block_end)))
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *df.columns, "_copy"), 11) / 2.0**53
    )
    return exploded.filter(uniform_hash < fraction).select(*df.columns)

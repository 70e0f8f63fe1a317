"""Exact deduplication by Grace hashing.

Records are partitioned by content hash, and each bucket is loaded into an open-addressing hash table that
compares full content. An oversized bucket is split across several tables instead. Their entries are spilled
to files in shared scratch space and repartitioned with a new hash until every bucket fits. Heavily skewed
content, even a third of the corpus, is therefore reduced at each level and never lands in a single task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    doc_key_columns,
    select_documents,
    text_or_empty,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, shuffle_partitions

BUCKET_BYTES = 32 << 20

_SMALLEST_SHARE_BYTES = 256 << 10
# Per-record overhead in a hash table, excluding content.
_RECORD_BYTES = 256
# A hash table accepts this many records regardless of size, so every recursion level makes progress.
_FEWEST_RECORDS = 4
# Tables are sized to be 25% full, so only frequent or very long content overflows a bucket.
_HEADROOM = 4

_GROUP = ("keep_id", "group_size", "kept", "sha256")
_PROBED_DDL = (
    f"{DOC_KEY_DDL}, origin string, keep_id bigint, group_size bigint, kept boolean, sha256 string, "
    "entry string, content binary"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, which is much faster."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def find_duplicate_groups(
    docs: DataFrame, content: Column | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and content ``sha256``.

    Among rows with equal content, exactly one is marked ``kept``: the one with the lowest ID, nulls last.
    Identical rows each count toward the group size but are kept only once. Null content is treated as empty,
    long content is compared in full, empty input gives empty output, and other columns are ignored.

    Args:
        content: Expression to deduplicate on. Defaults to the text after ``normalize_whitespace``.
        bucket_bytes: Capacity of one hash table. Does not affect the result.
    """
    content = normalize_whitespace(text_or_empty()) if content is None else content
    records = docs.select(
        *doc_key_columns(),
        lit(None).cast("string").alias("origin"),
        lit(1).cast("long").alias("copies"),
        coalesce(content.cast("binary"), lit(b"")).alias("content"),
    )
    return _assign_groups(records, bucket_bytes, level=0).drop("origin")


def drop_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Return the documents that ``find_duplicate_groups`` marks as ``kept``, preserving all columns."""
    return select_documents(docs, find_duplicate_groups(docs, content).filter("kept"))


def find_first_occurrences(
    hashes: Sequence[int], contents: Sequence[bytes]
) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor below 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    table: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, (content_hash, content) in enumerate(zip(hashes, contents)):
        # Use the high bits: the low bits determined the bucket, so they are correlated within it.
        slot = (content_hash >> 32) & mask
        while table[slot] is not None and contents[table[slot]] != content:
            slot = (slot + 1) & mask
        if table[slot] is None:
            table[slot] = index
        first_indices.append(table[slot])
    return first_indices


def _assign_groups(records: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Assign records to duplicate groups. A spilled record represents the ``copies`` rows of entry ``origin``."""
    hashed_df = records.withColumn("hash", xxhash64(lit(level), "content"))
    grouped = _partitioned(hashed_df, bucket_bytes).groupBy(
        "task", "bucket", "part", "parts"
    )
    probed_df = materialize(grouped.applyInArrow(_probe_bucket, _PROBED_DDL))
    complete_df = probed_df.filter("entry IS NULL").select(*DOC_KEY, "origin", *_GROUP)
    pending_df = probed_df.filter("entry IS NOT NULL")
    if pending_df.isEmpty():
        return complete_df

    spilled_df = pending_df.filter("kept").selectExpr(
        *DOC_KEY, "entry AS origin", "group_size AS copies", "content"
    )
    merged_groups = _assign_groups(spilled_df, bucket_bytes, level + 1)
    merged_groups = merged_groups.selectExpr(
        "origin AS entry", "keep_id", "group_size", "kept AS entry_won"
    )
    resolved_df = lookup_join(
        pending_df.drop("keep_id", "group_size", "content"), merged_groups, ["entry"]
    )
    return complete_df.unionByName(
        resolved_df.withColumn("kept", expr("kept AND entry_won")).select(
            complete_df.columns
        )
    )


def _partitioned(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """Repartition records by ``bucket`` and ``part``, splitting oversized buckets into several ``parts``."""
    record_sizes = materialize(
        records.select("hash", (octet_length("content") + _RECORD_BYTES).alias("bytes"))
    )
    total_bytes = record_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_tasks = shuffle_partitions(records.sparkSession)
    capacity = min(
        bucket_bytes, max(total_bytes // num_tasks, _SMALLEST_SHARE_BYTES) + 1
    )
    bucket = pmod("hash", lit(_HEADROOM * total_bytes // capacity + 1)).alias("bucket")

    bucket_sizes = record_sizes.groupBy(bucket).agg(
        F.sum("bytes").alias("bytes"), count("*").alias("records")
    )
    num_parts = ceil(
        least(col("bytes") * _HEADROOM / capacity, col("records") / _FEWEST_RECORDS)
    )
    oversized_df = materialize(
        bucket_sizes.filter(col("bytes") > capacity).select(
            "bucket", num_parts.alias("parts")
        )
    )
    bucketed_df = lookup_join(
        records.select("*", bucket), oversized_df, ["bucket"], "left"
    ).fillna({"parts": 1})
    bucketed_df = bucketed_df.withColumn(
        "part", pmod(xxhash64("doc_id", "origin", spark_partition_id()), "parts")
    )
    # Assign buckets round-robin. With only a few per task, hash partitioning would be unbalanced.
    return bucketed_df.withColumn(
        "task", expr(f"int((bucket + part) % {num_tasks})")
    ).repartitionById(num_tasks, "task")


def _probe_bucket(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
    """Group duplicates in one hash table. For a split bucket, also emit entry IDs and the content to spill."""
    _, bucket, part, num_parts = (value.as_py() for value in key)
    records = records.sort_by([(name, "ascending") for name in DOC_KEY])
    contents = records["content"].to_pylist()
    first_indices = find_first_occurrences(records["hash"].to_pylist(), contents)

    group_sizes = Counter()
    for first, copies in zip(first_indices, records["copies"].to_pylist()):
        group_sizes[first] += copies
    digests = {
        first: hashlib.sha256(contents[first]).hexdigest() for first in group_sizes
    }
    keep_mask = [first == index for index, first in enumerate(first_indices)]
    result_columns = {
        "keep_id": records["doc_id"].take(first_indices),
        "group_size": [group_sizes[first] for first in first_indices],
        "kept": keep_mask,
        "sha256": [digests[first] for first in first_indices],
        "entry": pa.array(
            [
                f"{bucket}/{part}/{first}" if num_parts > 1 else None
                for first in first_indices
            ],
            pa.string(),
        ),
        "content": pa.array(
            [
                text if keep and num_parts > 1 else None
                for text, keep in zip(contents, keep_mask)
            ],
            pa.binary(),
        ),
    }
    return pa.table(
        {name: records[name] for name in (*DOC_KEY, "origin")} | result_columns
    )

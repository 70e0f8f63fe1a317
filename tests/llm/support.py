"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    "_identity identity row rank text_hash content hash bucket kept fingerprint key root spans runs anchor "
    "score lang_pred ids starts bytes item_id edits _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "x",
    "12 34",
    "?!",
    "naïve café",
    "日本語のテキスト",
    "🙂🙃",
    "a\x00b",
    "\u00a0\u2003",
]


def generate_text(
    num_words,
    seed,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "on",
        "bri",
        "del",
        "pa",
        "zu",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or from plain texts, which are numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_rows(data_root, table, *columns):
    rows = pq.read_table(
        f"{data_root}/sf0.01/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))

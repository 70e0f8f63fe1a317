"""Generate small synthetic extracts by sampling each column from a pool of edge-case values.

The pools are small, so nulls, duplicates, conflicts, ties and orphaned foreign keys occur in every combination.
The first value of each pool is oversampled to create a hot key.
"""

import math
import random
from datetime import datetime

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillhouse.tables import (
    DELIVERIES,
    SHEET_ROWS,
    SNOWFLAKE_SCHEMA_TABLES,
    STAGING,
    UPLOADS,
)

_EPOCH = datetime(1970, 1, 1)
_NAMES = ["Acme", "acme", "Acme ", "", "É", "￿", "😀"]
_LEVELS = ["Food", "Home", "Toys", "", "N/A", "n/a"]
_MONEY_VALUES = [2.5, 1.0, 1.25, 3.0, 12.0, 40.0, 0.25, 0.0, -0.0, -1.0, -2.5, math.nan]
_IDS = [1, 2, 3, 4, 5, 6, 8, 9, 11, 14, 999]
_TIMES = [
    datetime(2023, 3, 25, 23, 45),
    datetime(2023, 3, 26, 0, 15),
    datetime(2023, 3, 26, 0, 45, 0, 1),
    datetime(2023, 3, 26, 2, 30, 1, 750_000),
    datetime(2023, 4, 1),
    datetime(2023, 4, 2, 12),
    datetime(2023, 6, 30, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1582, 10, 10, 1),
    datetime(9999, 12, 20),
]
_VALUE_POOLS = {
    ("id",): [*range(150), -1, 2**63 - 1],
    ("itemcode", "item_code"): ["1", "01", "2", "3", "4", "5", "6", "7", "8", "", "é"],
    ("ficheno", "fisheno"): ["A", "B", "a", "C", "D", ""],
    ("date_", "sale_date"): _TIMES,
    ("startdate", "enddate", "start_date", "end_date"): [*_TIMES[:4], _EPOCH],
    ("amount", "price", "linenet", "line_net"): _MONEY_VALUES,
    ("linenettotal", "line_net_total"): [*_MONEY_VALUES, math.inf, -math.inf],
    ("branchnr", "branch_nr"): [1, 2, 3, 4, 5, 6, 7, -1, 2**40],
    ("latitude", "longitude"): [1.5, 0.0, math.nan],
    ("city", "region"): ["Riverton", "riverton"],
    ("clientcode", "client_code"): (
        [
            "7",
            "007",
            "+7",
            " 8\t",
            "-9",
            "10",
            "11",
            "12",
            "12.0",
            "X9",
            "",
            "٧",
            "8\x1f",
            " 8",
        ]
        + [str(2**63 - 1), str(2**63), str(-(2**63))]
    ),
    ("brandcode", "brand_code"): ["B1", "B2", "b1", "B3", "B4", "B5", ""],
    ("category_name1", "category_name2", "category_name3"): _LEVELS,
    ("gender",): ["F", "M", "", " ", "  ", "f", "F ", " F", "Female", "😀", "None"],
    (
        "branch_id",
        "brand_id",
        "category_id",
        "client_id",
        "salesman_id",
        "item_id",
    ): _IDS,
    ("sale_id",): list(range(1, 70)),
}
_VALUE_POOL_BY_COLUMN = {
    column: pool for columns, pool in _VALUE_POOLS.items() for column in columns
}
_CELLS = [
    "7",
    " +7\n",
    "007",
    "12.0",
    ".5",
    "4.",
    "1.2E+1",
    "1,5",
    "1d",
    "0x1F",
    "inf",
    " ",
    "",
    "N/A",
    "nan",
]
_CELLS += [
    "2024-02-29",
    "2023-02-29",
    " 2023-03-26 02:30:00 ",
    "2024-01-01T00:00:00",
    "2024",
    str(2**63),
]
_STORED_ROW_COUNTS = {
    "branches": 8,
    "brands": 8,
    "categories": 40,
    "sales": 50,
    "sale_items": 300,
}


def write_odd_tables(folder, seed=1):
    rng = random.Random(seed)

    def sample_value(column):
        pool = _VALUE_POOL_BY_COLUMN.get(column, _NAMES)
        return rng.choices([None, pool[0], rng.choice(pool)], [8, 30, 62])[0]

    def generate_lines(count):
        rows = [
            {column: sample_value(column) for column in STAGING.columns}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    staging_rows = generate_lines(400)
    staging_rows[0] |= {
        "clientcode": "7",
        "amount": 1.0,
        "price": math.inf,
        "date_": datetime(2023, 8, 1),
        "gender": "M",
    }
    staging_rows[1] |= {"itemcode": "never named", "itemname": None}
    delivery_times = [
        datetime(2023, 3, 27, 2),
        datetime(2023, 4, 3, 2),
        datetime(2023, 7, 1, 2),
    ]
    delivery_rows = [
        row | {"delivered_at": rng.choice(delivery_times)}
        for row in generate_lines(200) + staging_rows[2:30]
    ]
    delivery_rows.append(
        staging_rows[2] | {"delivered_at": datetime(2023, 7, 2, 2), "gender": "F "}
    )
    sheet_rows = [
        ("a.xlsx", row_number, *rng.choices([None, *_CELLS], k=26))
        for row_number in range(2, 300)
    ]
    file_contents = [b"", b"same", b"same", b"other"]
    upload_rows = [
        (f"{i}.xlsx", rng.choice(delivery_times), rng.choice(file_contents))
        for i in range(20)
    ]

    _write(folder, UPLOADS, upload_rows)
    _write(folder, STAGING, staging_rows)
    _write(folder, DELIVERIES, delivery_rows)
    _write(folder, SHEET_ROWS, sheet_rows)
    for table in SNOWFLAKE_SCHEMA_TABLES:
        row_count = _STORED_ROW_COUNTS.get(table.name, 12)
        ids = rng.sample(range(1, row_count + 4), row_count)
        _write(
            folder,
            table,
            [(id_, *map(sample_value, table.columns[1:])) for id_ in ids],
            "stored_",
        )


def write_empty_tables(folder):
    for table in (STAGING, DELIVERIES, SHEET_ROWS, UPLOADS):
        _write(folder, table, [])
    for table in SNOWFLAKE_SCHEMA_TABLES:
        _write(folder, table, [], "stored_")


def _write(folder, table, rows, prefix=""):
    pq.write_table(
        create_arrow_table(table, rows), f"{folder}/{prefix}{table.name}.parquet"
    )

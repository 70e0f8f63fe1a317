"""Schemas, keys and storage layouts for the staging table, the snowflake schema and the data marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        ddl: Schema as comma-separated ``name type`` pairs.
        key: Business key columns.
        order: Sort columns. Rows are stored sorted, in files with non-overlapping ranges.
        month_of: Time column for monthly partitioning. Each partition is read and overwritten independently.
        day_of: Time column for daily partitioning, for tables where rewriting a month for a few rows is too costly.
        uuid_column: Column filled with a random UUID when a row is written without one.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    month_of: str | None = None
    day_of: str | None = None
    uuid_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        """The surrogate key of a normalized table, which is its first column."""
        return self.columns[0]

    @property
    def period_column(self) -> str | None:
        """The time column used for daily or monthly partitioning, if any."""
        return self.day_of or self.month_of

    def widened(self, extra_ddl: str) -> Table:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, ddl=f"{self.ddl}, {extra_ddl}")


# A callable that reads a table into a DataFrame, such as ``Warehouse.read``.
TableReader = Callable[[Table], DataFrame]

LINE_DDL = (
    "id bigint, itemcode string, itemname string, ficheno string, date_ timestamp_ntz, "
    "amount double, price double, linenettotal double, linenet double, "
    "branchnr bigint, branch string, salesman string, city string, region string, "
    "latitude double, longitude double, clientcode string, clientname string, "
    "brandcode string, brand string, category_name1 string, category_name2 string, category_name3 string, "
    "startdate timestamp_ntz, enddate timestamp_ntz, gender string"
)

STAGING = Table("temp_data", LINE_DDL)
LINE_COLUMNS = STAGING.columns
RECEIPT_KEY = ["ficheno", "date_"]
CATEGORY_COLUMNS = ["category_name1", "category_name2", "category_name3"]

# Source data from the stores.
DELIVERIES = Table("daily_lines", f"delivered_at timestamp_ntz, {LINE_DDL}")
SHEET_ROWS = Table(
    "sheet_rows",
    "file_name string, row_nr bigint, "
    + ", ".join(f"{name} string" for name in LINE_COLUMNS),
)
UPLOADS = Table(
    "workbooks", "file_name string, arrived_at timestamp_ntz, file_bytes binary"
)

# Workbook headers required by the daily run. Names must match exactly.
REQUIRED_HEADERS = ("CLIENTCODE", "GENDER", "PRICE", "AMOUNT", "DATE_")

# Snowflake schema tables.
BRANCHES = Table(
    "branches",
    "branch_id bigint, branch_nr bigint, branch_name string, city string, region string, "
    "latitude double, longitude double",
    key=("branch_nr",),
)
SALESMEN = Table(
    "salesmen",
    "salesman_id bigint, salesman_name string, branch_id bigint",
    key=("salesman_name", "branch_id"),
)
CLIENTS = Table(
    "clients",
    "client_id bigint, client_code string, client_name string, gender string",
    key=("client_code",),
)
BRANDS = Table(
    "brands",
    "brand_id bigint, brand_code string, brand_name string",
    key=("brand_code",),
)
CATEGORIES = Table(
    "categories",
    "category_id bigint, category_name1 string, category_name2 string, category_name3 string",
    key=tuple(CATEGORY_COLUMNS),
)
ITEMS = Table(
    "items",
    "item_id bigint, item_code string, item_name string, brand_id bigint, category_id bigint, price double",
    key=("item_code",),
)
SALES = Table(
    "sales",
    "sale_id bigint, fisheno string, sale_date timestamp_ntz, client_id bigint, salesman_id bigint, "
    "start_date timestamp_ntz, end_date timestamp_ntz",
    key=("fisheno", "sale_date"),
    month_of="sale_date",
)
SALE_ITEMS = Table(
    "sale_items",
    "sale_item_id bigint, sale_id bigint, item_id bigint, "
    "amount double, line_net_total double, line_net double",
)

# In dependency order: parent tables precede their children.
SNOWFLAKE_SCHEMA_TABLES = (
    BRANCHES,
    SALESMEN,
    CLIENTS,
    BRANDS,
    CATEGORIES,
    ITEMS,
    SALES,
    SALE_ITEMS,
)

# Tables whose business key must be unique. Keys containing nulls are exempt.
UNIQUE_KEY_TABLES = (BRANCHES, CLIENTS, BRANDS, ITEMS, SALES)

# (child, parent) pairs. The child's foreign key has the same name as the parent's surrogate key.
FOREIGN_KEYS = (
    (SALESMEN, BRANCHES),
    (ITEMS, BRANDS),
    (ITEMS, CATEGORIES),
    (SALES, CLIENTS),
    (SALES, SALESMEN),
    (SALE_ITEMS, SALES),
    (SALE_ITEMS, ITEMS),
)

# Maximum length of a gender value in the clients table, in characters.
GENDER_LENGTH = 1

# Data mart tables.
ROLLUP_MEASURES_DDL = "date_amount double, date_price double, average_price double"
PURCHASES = Table(
    "purchases",
    "id string, clientcode bigint, gender string, price double, amount double, timestamp timestamp_ntz",
    uuid_column="id",
)
DATE_PURCHASES = Table(
    "date_purchases",
    f"id string, day timestamp_ntz, {ROLLUP_MEASURES_DDL}",
    key=("day",),
    order=("day",),
    uuid_column="id",
)
DATE_PURCHASES_BY_GENDER = Table(
    "date_purchases_by_gender",
    f"id string, gender string, day timestamp_ntz, {ROLLUP_MEASURES_DDL}",
    key=("day", "gender"),
    order=("day", "gender"),
    month_of="day",
    uuid_column="id",
)
MART_TABLES = (PURCHASES, DATE_PURCHASES, DATE_PURCHASES_BY_GENDER)

# Purchases are written unsorted to avoid a shuffle. This variant of the same table is sorted by timestamp.
PURCHASES_BY_TIME = replace(PURCHASES, order=("timestamp",))

# Lines loaded from a delivery retain the delivery timestamp in staging and in the purchases fact table.
STAGING_WITH_DELIVERED_AT = STAGING.widened("delivered_at timestamp_ntz")
PURCHASES_WITH_DELIVERED_AT = PURCHASES.widened("delivered_at timestamp_ntz")

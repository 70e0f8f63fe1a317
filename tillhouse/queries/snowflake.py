"""Queries that load staged lines into an empty snowflake schema. Results resolve foreign keys to business keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import dimensions
from tillhouse.jobs import snowflake as loading
from tillhouse.jobs.snowflake import SnowflakeLoader
from tillhouse.operators.joins import join_parents
from tillhouse.plans import snowflake
from tillhouse.queries import inputs
from tillhouse.queries.shared_sql import WITH_SNOWFLAKE
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORIES,
    CATEGORY_COLUMNS,
    CLIENTS,
    ITEMS,
    SALE_ITEMS,
    SALES,
    SALESMEN,
    TableReader,
)


def normalize_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the staged lines into the eight tables, and count rows and constraint violations."""
    return loading.normalize_staging(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir)
    )


NORMALIZE_STAGING_SQL = f"""{WITH_SNOWFLAKE}
SELECT 'branches' AS table_name, count(*) AS row_count, count(*) FILTER (variants > 1) AS violations
FROM (SELECT count(*) AS variants FROM branches GROUP BY branch_nr)
UNION ALL SELECT 'salesmen', count(*), 0 FROM salesmen
UNION ALL SELECT 'clients', count(*), count(*) FILTER (overlong) FROM clients
UNION ALL SELECT 'brands', count(*), 0 FROM brands
UNION ALL SELECT 'categories', count(*), 0 FROM categories
UNION ALL SELECT 'items', count(*), 0 FROM items
UNION ALL SELECT 'sales', count(*), 0 FROM sales
UNION ALL SELECT 'sale_items', count(*), 0 FROM sale_items
"""


def build_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branches, rejecting branch numbers with conflicting attributes."""
    return dimensions.load_branches(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir)
    )


BUILD_BRANCHES_SQL = f"""{WITH_SNOWFLAKE}
SELECT *, count(*) OVER (PARTITION BY branch_nr) > 1 AS conflict FROM branches
"""


def build_salesmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per salesman name and known branch."""
    read_table = _run_load_step(spark, data_dir, SnowflakeLoader.salesmen)
    salesmen_df = join_parents(
        read_table(SALESMEN), read_table(BRANCHES).select("branch_id", "branch_nr")
    )
    return salesmen_df.drop("branch_id")


BUILD_SALESMEN_SQL = f"{WITH_SNOWFLAKE} FROM salesmen"


def build_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per client code, rejecting gender values that are too long."""
    return dimensions.load_clients(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir)
    )


BUILD_CLIENTS_SQL = f"{WITH_SNOWFLAKE} FROM clients"


def build_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the brands. Brand codes are unique, and null codes never conflict."""
    brands_df = dimensions.merge_brands(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir)
    )
    return brands_df.select(BRANDS.columns)


BUILD_BRANDS_SQL = f"{WITH_SNOWFLAKE} FROM brands"


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned three-level category paths."""
    categories_df = dimensions.merge_categories(
        inputs.create_empty_warehouse(spark), inputs.staged_lines(spark, data_dir)
    )
    return categories_df.select(CATEGORIES.columns)


BUILD_CATEGORIES_SQL = f"{WITH_SNOWFLAKE} FROM categories"


def build_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per item code, with its name, brand, category and price."""
    read_table = _run_load_step(spark, data_dir, SnowflakeLoader.items)
    items_df = join_parents(
        read_table(ITEMS), read_table(BRANDS), read_table(CATEGORIES)
    )
    return items_df.select(
        "item_id", "item_code", "item_name", "brand_code", *CATEGORY_COLUMNS, "price"
    )


BUILD_ITEMS_SQL = f"{WITH_SNOWFLAKE} FROM items"


def build_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one header row per receipt, with its client, salesman and checkout times."""
    read_table = _run_load_step(spark, data_dir, SnowflakeLoader.sales)
    sales_df = join_parents(
        read_table(SALES),
        read_table(CLIENTS),
        join_parents(read_table(SALESMEN), read_table(BRANCHES)),
    )
    salesman_cols = "salesman_name", col("branch_nr").alias("salesman_branch_nr")
    return sales_df.select(
        "sale_id", *SALES.key, "client_code", *salesman_cols, "start_date", "end_date"
    )


BUILD_SALES_SQL = f"{WITH_SNOWFLAKE} FROM sales"


def build_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line-level fact table, joining each valid line to its receipt and item."""
    read_table = _run_load_step(spark, data_dir, SnowflakeLoader.all_tables)
    sale_items_df = join_parents(
        read_table(SALE_ITEMS), read_table(SALES), read_table(ITEMS)
    )
    return sale_items_df.select(
        "sale_item_id", *SALES.key, "item_code", "amount", "line_net_total", "line_net"
    )


BUILD_SALE_ITEMS_SQL = f"{WITH_SNOWFLAKE} FROM sale_items"


def assign_receipt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to receipts, like a database sequence."""
    return snowflake.build_receipt_keys(inputs.staged_lines(spark, data_dir))


ASSIGN_RECEIPT_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY ficheno, date_) AS sale_id, ficheno, date_, count(*) AS line_count
FROM temp_data WHERE ficheno IS NOT NULL AND date_ IS NOT NULL GROUP BY ficheno, date_
"""


def _run_load_step(
    spark: SparkSession, data_dir: str, step: Callable[[SnowflakeLoader], object]
) -> TableReader:
    warehouse = inputs.create_empty_warehouse(spark)
    with warehouse.load() as load:
        step(SnowflakeLoader(load, inputs.staged_lines(spark, data_dir)))
    return warehouse.snapshot().read

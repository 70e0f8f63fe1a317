"""Queries that merge new lines into an already populated snowflake schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tillhouse.jobs import dimensions, repair
from tillhouse.jobs.snowflake import incremental_load
from tillhouse.queries import inputs
from tillhouse.queries import shared_sql as sql
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORIES,
    CLIENTS,
    FOREIGN_KEYS,
    ITEMS,
    SALES,
    SALESMEN,
    SNOWFLAKE_SCHEMA_TABLES,
    UNIQUE_KEY_TABLES,
    Table,
)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged and delivered lines into all eight stored tables, and count the rows added to each."""
    delivered_df = inputs.read_delivered_lines(spark, data_dir).drop("delivered_at")
    batch_df = inputs.staged_lines(spark, data_dir).unionByName(delivered_df)
    return incremental_load(
        inputs.create_seeded_warehouse(spark, data_dir, *SNOWFLAKE_SCHEMA_TABLES),
        batch_df,
    )


_GROWTH = "\nUNION ALL ".join(
    f"SELECT '{table.name}', (SELECT count(*) FROM stored_{table.name}), count(*) FROM new_{table.name}"
    for table in SNOWFLAKE_SCHEMA_TABLES
)

INCREMENTAL_WAREHOUSE_LOAD_SQL = f"""
WITH batch AS (
    FROM (FROM temp_data UNION ALL SELECT * EXCLUDE (delivered_at) FROM daily_lines) WHERE NOT {sql.HAS_OVERLONG_GENDER}),
new_branches AS (
    SELECT branchnr FROM batch WHERE {sql.HAS_BRANCH_FIELDS} EXCEPT SELECT branch_nr FROM stored_branches),
branch_ids AS (
    SELECT branch_nr AS branchnr, min(branch_id)::VARCHAR AS branch_id FROM stored_branches GROUP BY 1
    UNION ALL SELECT branchnr, 'new ' || branchnr FROM new_branches),
new_salesmen AS (
    SELECT salesman, branch_id FROM batch JOIN branch_ids USING (branchnr) WHERE salesman IS NOT NULL
    EXCEPT SELECT salesman_name, branch_id::VARCHAR FROM stored_salesmen),
new_clients AS (
    SELECT clientcode FROM batch WHERE {sql.HAS_CLIENT_FIELDS} EXCEPT SELECT client_code FROM stored_clients),
new_brands AS (
    SELECT brand_code, CASE WHEN brand_code IS NULL THEN brand_name END FROM ({sql.brands_sql("batch")})
    EXCEPT SELECT brand_code, CASE WHEN brand_code IS NULL THEN brand_name END FROM stored_brands),
new_categories AS (
    SELECT {sql.CLEANED_CATEGORY_PATH} FROM batch b WHERE b.category_name1 IS NOT NULL
    EXCEPT SELECT * EXCLUDE (category_id) FROM stored_categories),
new_items AS (
    SELECT itemcode FROM batch
    WHERE itemcode IS NOT NULL AND itemname IS NOT NULL AND NOT isnan(price) AND {sql.HAS_CLEAN_CATEGORY}
      AND nullif(brandcode, '') IN (SELECT brand_code FROM stored_brands UNION SELECT brand_code FROM new_brands)
    EXCEPT SELECT item_code FROM stored_items),
new_sales AS (
    SELECT ficheno, date_ FROM batch
    WHERE ficheno IS NOT NULL AND date_ IS NOT NULL
      AND clientcode IN (SELECT client_code FROM stored_clients UNION FROM new_clients)
      AND salesman IN (SELECT salesman_name FROM stored_salesmen UNION SELECT salesman FROM new_salesmen)
    EXCEPT SELECT fisheno, sale_date FROM stored_sales),
new_sale_items AS (
    FROM batch JOIN (FROM new_sales UNION SELECT fisheno, sale_date FROM stored_sales) USING (ficheno, date_)
    WHERE {sql.HAS_MEASURES} AND itemcode IN (SELECT item_code FROM stored_items UNION FROM new_items)),
growth (table_name, rows_before, rows_added) AS ({_GROWTH})
SELECT *, rows_before + rows_added AS rows_after FROM growth
"""


def merge_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered branches, and count the lines with conflicting attributes for each row."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, BRANCHES)
    return dimensions.merge_branches(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


MERGE_BRANCHES_SQL = f"""
WITH candidates AS (SELECT {sql.BRANCH_ATTRIBUTES} FROM daily_lines WHERE {sql.HAS_BRANCH_FIELDS}),
merged AS (
    SELECT * RENAME (branch_id AS stored_id) FROM stored_branches
    UNION ALL (
        SELECT DISTINCT ON (branch_nr) NULL, * FROM candidates ANTI JOIN stored_branches USING (branch_nr)
        ORDER BY branch_name, city, region, latitude NULLS LAST, longitude NULLS LAST))
SELECT *, (
    SELECT count(*) FROM candidates c
    WHERE c.branch_nr = m.branch_nr AND (c.branch_name, c.city, c.region, c.latitude, c.longitude)
        IS DISTINCT FROM (m.branch_name, m.city, m.region, m.latitude, m.longitude)) AS differing_lines
FROM merged m
"""


def merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered clients. An existing client keeps its id and name even if a delivery renames it."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, CLIENTS)
    return dimensions.merge_clients(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


MERGE_CLIENTS_SQL = f"""
WITH candidates AS (
    SELECT clientcode AS client_code, clientname, nullif(left(gender, 1), '') AS initial, delivered_at
    FROM daily_lines WHERE {sql.HAS_CLIENT_FIELDS} AND NOT {sql.HAS_OVERLONG_GENDER})
SELECT * RENAME (client_id AS stored_id) FROM stored_clients
UNION ALL (
    SELECT DISTINCT ON (client_code) NULL, client_code, clientname, initial
    FROM candidates ANTI JOIN stored_clients USING (client_code)
    ORDER BY delivered_at, clientname, initial NULLS LAST)
"""


def merge_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered brands, without duplicating those that have no brand code."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, BRANDS)
    return dimensions.merge_brands(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


MERGE_BRANDS_SQL = f"""
SELECT * RENAME (brand_id AS stored_id) FROM stored_brands
UNION ALL
SELECT NULL, * FROM ({sql.brands_sql("daily_lines")}) n
WHERE NOT EXISTS (
    FROM stored_brands s
    WHERE s.brand_code = n.brand_code
       OR (s.brand_code IS NULL AND n.brand_code IS NULL AND s.brand_name IS NOT DISTINCT FROM n.brand_name))
"""


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered category paths, comparing levels with null-safe equality."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, CATEGORIES)
    return dimensions.merge_categories(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


MERGE_CATEGORIES_SQL = f"""
SELECT * RENAME (category_id AS stored_id) FROM stored_categories
UNION ALL
SELECT NULL, * FROM (
    SELECT {sql.CLEANED_CATEGORY_PATH} FROM daily_lines d WHERE d.category_name1 IS NOT NULL
    EXCEPT SELECT * EXCLUDE (category_id) FROM stored_categories)
"""


def merge_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered items whose brand and category already exist."""
    warehouse = inputs.create_seeded_warehouse(
        spark, data_dir, ITEMS, BRANDS, CATEGORIES
    )
    return dimensions.merge_items(
        warehouse, inputs.read_delivered_lines(spark, data_dir)
    )


MERGE_ITEMS_SQL = """
SELECT * RENAME (item_id AS stored_id) FROM stored_items
UNION ALL (
    SELECT DISTINCT ON (itemcode) NULL, itemcode, itemname, brand_id, category_id, price
    FROM daily_lines d
    JOIN stored_brands ON brandcode = brand_code
    JOIN stored_categories c ON c.category_name1 = d.category_name1
        AND c.category_name2 IS NOT DISTINCT FROM d.category_name2
        AND c.category_name3 IS NOT DISTINCT FROM d.category_name3
    ANTI JOIN stored_items ON itemcode = item_code
    WHERE itemcode IS NOT NULL AND itemname IS NOT NULL AND NOT isnan(price)
    ORDER BY itemname, brand_id, category_id, price)
"""


def merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged receipts whose client and salesman already exist."""
    warehouse = inputs.create_seeded_warehouse(
        spark, data_dir, SALES, CLIENTS, SALESMEN
    )
    return dimensions.merge_sales(warehouse, inputs.staged_lines(spark, data_dir))


MERGE_SALES_SQL = f"""
SELECT * RENAME (sale_id AS stored_id) FROM stored_sales
UNION ALL (
    SELECT DISTINCT ON (ficheno, date_) NULL, ficheno, date_, client_id, salesman_id, {sql.CHECKOUT_TIMES}
    FROM temp_data
    JOIN stored_clients ON clientcode = client_code
    JOIN stored_salesmen ON salesman = salesman_name
    ANTI JOIN stored_sales ON ficheno = fisheno AND date_ = sale_date
    WHERE ficheno IS NOT NULL AND date_ IS NOT NULL
    ORDER BY client_id, salesman_id, start_date NULLS LAST, end_date NULLS LAST)
"""


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored tables and repair their foreign keys. Return the outcome for each row."""
    outcomes_df = repair.repair_warehouse(
        inputs.get_stored_table_reader(spark, data_dir),
        inputs.create_empty_warehouse(spark),
    )
    return outcomes_df.withColumn(
        "table_name", concat(lit(inputs.STORED_PREFIX), "table_name")
    )


def _survivors_sql(table: Table) -> str:
    id_col = table.id_column
    key_cols = table.key if table in UNIQUE_KEY_TABLES else [id_col]
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    survivor_id_expr = f"if({has_key}, min({id_col}) OVER (PARTITION BY {', '.join(key_cols)}), {id_col})"
    return f"(SELECT {id_col} AS row_id, {survivor_id_expr} AS kept_id FROM stored_{table.name})"


def _repaired_sql(table: Table) -> str:
    parents = [parent for child, parent in FOREIGN_KEYS if child == table]
    remapped_fks = [
        f"(SELECT p.kept_id FROM {_survivors_sql(parent)} p WHERE p.row_id = t.{parent.id_column})"
        for parent in parents
    ]
    first_fk, second_fk, *_ = *remapped_fks, "NULL::BIGINT", "NULL::BIGINT"
    return f"""
SELECT 'stored_{table.name}' AS table_name, s.row_id, s.kept_id, {first_fk} AS first_ref, {second_fk} AS second_ref
FROM {_survivors_sql(table)} s JOIN stored_{table.name} t ON t.{table.id_column} = s.kept_id"""


REPAIR_WAREHOUSE_SQL = "\nUNION ALL".join(map(_repaired_sql, SNOWFLAKE_SCHEMA_TABLES))

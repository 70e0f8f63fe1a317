"""Audits of the stored tables and of the data that normalizing the staged lines would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tillhouse.plans import audits, losses
from tillhouse.queries import inputs
from tillhouse.queries import shared_sql as sql
from tillhouse.tables import (
    BRANCHES,
    FOREIGN_KEYS,
    SALESMEN,
    STAGING,
    UNIQUE_KEY_TABLES,
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored rows that violate one of the five unique key constraints."""
    return _prefix_table_names(
        audits.duplicate_keys(inputs.get_stored_table_reader(spark, data_dir))
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'stored_{table.name}' AS table_name, {table.id_column} AS row_id,
           min({table.id_column}) OVER same_key AS first_id, count(*) OVER same_key AS copies
    FROM stored_{table.name} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in table.key)}
    WINDOW same_key AS (PARTITION BY {", ".join(table.key)}) QUALIFY copies > 1"""
    for table in UNIQUE_KEY_TABLES
)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored foreign keys that have no matching parent row."""
    return _prefix_table_names(
        audits.orphan_rows(inputs.get_stored_table_reader(spark, data_dir))
    )


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'stored_{child.name}' AS table_name, '{parent.id_column}' AS column_name,
           {child.id_column} AS row_id, {parent.id_column} AS missing_id
    FROM stored_{child.name} ANTI JOIN stored_{parent.name} USING ({parent.id_column})
    WHERE missing_id IS NOT NULL""" for child, parent in FOREIGN_KEYS
)


def _prefix_table_names(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "table_name", concat(lit(inputs.STORED_PREFIX), "table_name")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and missing-value sentinels in each staging column."""
    return audits.missing_value_profile(inputs.staged_lines(spark, data_dir))


_CELLS = "\nUNION ALL ".join(
    f"SELECT '{name}', '{dtype}', {name}::VARCHAR FROM temp_data"
    for name, dtype in STAGING.types.items()
)

MISSING_VALUE_PROFILE_SQL = f"""
WITH cells (column_name, kind, text) AS ({_CELLS}),
sorted AS (
    SELECT column_name, CASE
        WHEN text IS NULL THEN 'null'
        WHEN kind = 'double' AND text IN ('nan', '-nan') THEN 'nan'
        WHEN kind = 'double' AND text IN ('0.0', '-0.0') THEN 'zero'
        WHEN kind = 'string' AND text = '' THEN 'empty'
        WHEN kind = 'string' AND text = 'N/A' THEN 'placeholder'
        WHEN kind = 'timestamp_ntz' AND text = '1970-01-01 00:00:00' THEN 'epoch'
        ELSE 'value' END AS held
    FROM cells)
SELECT column_name, count(*) FILTER (held = 'null') AS null_count, count(*) FILTER (held = 'nan') AS nan_count,
       count(*) FILTER (held = 'zero') AS zero_count, count(*) FILTER (held = 'empty') AS empty_count,
       count(*) FILTER (held = 'placeholder') AS placeholder_count,
       count(*) FILTER (held = 'epoch') AS epoch_count, count(*) FILTER (held = 'value') AS value_count
FROM (SELECT unnest({STAGING.columns}) AS column_name) LEFT JOIN sorted USING (column_name) GROUP BY 1
"""


def conflicting_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes for which deduplication by key discards conflicting attribute values."""
    return audits.conflicting_variants(inputs.staged_lines(spark, data_dir))


CONFLICTING_VARIANTS_SQL = """
SELECT entity, code, count(*) AS variants, sum(lines)::BIGINT AS line_count, max(lines) AS commonest_lines
FROM (
    SELECT 'client' AS entity, clientcode AS code, count(*) AS lines FROM temp_data
    WHERE clientname IS NOT NULL GROUP BY clientcode, clientname, nullif(gender, '')
    UNION ALL SELECT 'brand', brandcode, count(*) FROM temp_data
    WHERE brand IS NOT NULL AND brandcode <> '' GROUP BY brandcode, brand
    UNION ALL SELECT 'item', itemcode, count(*) FROM temp_data
    WHERE itemname IS NOT NULL AND NOT isnan(price) GROUP BY itemcode, itemname, price)
WHERE code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def lost_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged lines excluded from the sale items table, with the reason for each."""
    return losses.lost_sale_lines(inputs.staged_lines(spark, data_dir))


_LINES_WITH_REASON = f"""(
    SELECT t.*, CASE
        WHEN ficheno IS NULL OR date_ IS NULL THEN 'no_receipt_key'
        WHEN fisheno IS NULL THEN 'receipt_not_loaded'
        WHEN item_code IS NULL THEN 'item_not_loaded'
        WHEN NOT {sql.HAS_MEASURES} THEN 'null_measure' END AS reason
    FROM temp_data t
    LEFT JOIN sales ON ficheno = fisheno AND date_ = sale_date LEFT JOIN items ON itemcode = item_code)"""

LOST_SALE_LINES_SQL = f"""{sql.WITH_SNOWFLAKE}
SELECT id, ficheno, date_, itemcode, reason FROM {_LINES_WITH_REASON} WHERE reason IS NOT NULL
"""


def lost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sold products excluded from the items table, with line counts by reason."""
    return losses.lost_items(inputs.staged_lines(spark, data_dir))


LOST_ITEMS_SQL = f"""{sql.WITH_SNOWFLAKE}
SELECT itemcode, count(*) AS line_count, count(*) FILTER (itemname IS NULL) AS no_name,
       count(*) FILTER (price IS NULL OR isnan(price)) AS no_price,
       count(*) FILTER (brand_code IS NULL) AS no_brand, count(*) FILTER (NOT {sql.HAS_CLEAN_CATEGORY}) AS no_category
FROM temp_data ANTI JOIN items ON itemcode = item_code LEFT JOIN brands ON brandcode = brands.brand_code
WHERE itemcode IS NOT NULL GROUP BY 1
"""


def reconcile_marts_with_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the discrepancies between the marts and the sale items by day."""
    return losses.reconcile_marts_with_sale_items(
        inputs.staged_lines(spark, data_dir), inputs.LOAD_TIME
    )


RECONCILE_MARTS_WITH_SALE_ITEMS_SQL = f"""{sql.WITH_SNOWFLAKE}
SELECT coalesce(date_::DATE, DATE '2030-01-01') AS day, {sql.IS_PURCHASE} AS in_purchases,
       reason IS NULL AS in_sale_items, count(*) AS line_count,
       coalesce(sum(amount * price) FILTER (NOT isnan(amount) AND NOT isnan(price)), 0) AS revenue
FROM {_LINES_WITH_REASON} GROUP BY 1, 2, 3
"""


def ambiguous_salesmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out and misattribution caused by joining on non-unique salesman names."""
    read_table = inputs.get_stored_table_reader(spark, data_dir)
    return audits.ambiguous_salesmen(
        inputs.staged_lines(spark, data_dir), read_table(SALESMEN), read_table(BRANCHES)
    )


AMBIGUOUS_SALESMEN_SQL = """
WITH shared AS (
    SELECT salesman_name, count(*) AS seller_rows, min(salesman_id) AS chosen_id
    FROM stored_salesmen WHERE salesman_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT n.*, branch_nr AS chosen_branch_nr, count(salesman) AS line_count,
       count(salesman) * seller_rows AS joined_rows, count(*) FILTER (branchnr <> branch_nr) AS misplaced_lines
FROM shared n
JOIN stored_salesmen ON salesman_id = chosen_id
LEFT JOIN stored_branches USING (branch_id)
LEFT JOIN temp_data ON salesman = n.salesman_name
GROUP BY n.salesman_name, seller_rows, chosen_id, branch_nr
"""

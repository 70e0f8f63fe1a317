"""DuckDB SQL fragments shared by multiple queries."""

from tillhouse.functions.parsing import MISSING_MARKERS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string to BIGINT, DOUBLE or TIMESTAMP, yielding null if it is malformed."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_TYPE_PATTERNS[sql_type]}') THEN try_cast({trimmed} AS {sql_type}) END"


def null_if_missing_sql(expr: str) -> str:
    """Build SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN ({_MISSING_MARKERS_SQL}) THEN {expr} END"


def finite_sum_sql(expr: str) -> str:
    """Build SQL that sums the finite values, yielding 0 if there are none."""
    return f"coalesce(sum({expr}) FILTER (isfinite({expr})), 0)"


CLIENT_NUMBER = try_cast_sql("clientcode", "BIGINT")
IS_PURCHASE = f"coalesce({CLIENT_NUMBER} IS NOT NULL AND NOT isnan(price) AND NOT isnan(amount), false)"


def purchases_sql(source_table: str, extra_cols: str = "") -> str:
    """Build a subquery that selects the purchases from ``source_table``."""
    return f"""(
        SELECT {CLIENT_NUMBER} AS clientcode, coalesce(gender, 'None') AS gender, price, amount,
               date_trunc('second', coalesce(date_, TIMESTAMP '2030-01-01')) AS "timestamp", {extra_cols}
        FROM {source_table} WHERE {IS_PURCHASE})"""


PURCHASES = purchases_sql("temp_data")
FINITE_PURCHASES = f"""(
    SELECT *, date_::DATE AS day FROM {purchases_sql("temp_data", "date_")}
    WHERE date_ IS NOT NULL AND isfinite(price) AND isfinite(amount))"""

DAY = '"timestamp"::DATE::TIMESTAMP'
ROLLUP_MEASURES = "sum(amount) AS date_amount, sum(price) AS date_price, sum(price) / sum(amount) AS average_price"

HAS_OVERLONG_GENDER = "coalesce(length(rtrim(gender, ' ')) > 1, false)"
CLIENT_GENDER = (
    f"CASE WHEN {HAS_OVERLONG_GENDER} THEN gender ELSE nullif(left(gender, 1), '') END"
)
HAS_BRANCH_FIELDS = "branchnr IS NOT NULL AND branch IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL"
HAS_CLIENT_FIELDS = "clientcode IS NOT NULL AND clientname IS NOT NULL"
BRANCH_ATTRIBUTES = """branchnr AS branch_nr, branch AS branch_name, city, region,
    if(isnan(latitude), NULL, nullif(latitude, 0)) AS latitude,
    if(isnan(longitude), NULL, nullif(longitude, 0)) AS longitude"""
CLEANED_CATEGORY_PATH = """nullif(category_name1, '') AS category_name1,
    nullif(nullif(category_name2, ''), 'N/A') AS category_name2,
    nullif(nullif(category_name3, ''), 'N/A') AS category_name3"""
HAS_CLEAN_CATEGORY = """(coalesce(category_name1, '') <> ''
    AND coalesce(category_name2 NOT IN ('', 'N/A'), true) AND coalesce(category_name3 NOT IN ('', 'N/A'), true))"""
CHECKOUT_TIMES = """nullif(startdate, TIMESTAMP '1970-01-01') AS start_date,
    nullif(enddate, TIMESTAMP '1970-01-01') AS end_date"""
HAS_MEASURES = (
    "coalesce(NOT (isnan(amount) OR isnan(linenettotal) OR isnan(linenet)), false)"
)


def brands_sql(source_table: str) -> str:
    """Build a query that selects the distinct brands from ``source_table``."""
    return f"""
        SELECT brandcode AS brand_code, min(nullif(brand, '')) AS brand_name
        FROM {source_table} WHERE brandcode <> '' AND brand IS NOT NULL GROUP BY 1
        UNION SELECT NULL, nullif(brand, '') FROM {source_table} WHERE brandcode = '' AND brand IS NOT NULL"""


# CTEs that normalize the staged lines into the snowflake schema, using business keys instead of surrogate keys.
WITH_SNOWFLAKE = f"""
WITH branches AS (SELECT DISTINCT {BRANCH_ATTRIBUTES} FROM temp_data WHERE {HAS_BRANCH_FIELDS}),
salesmen AS (
    SELECT DISTINCT salesman AS salesman_name, branchnr AS branch_nr FROM temp_data
    WHERE salesman IS NOT NULL AND branchnr IN (SELECT branch_nr FROM branches)),
clients AS (
    SELECT DISTINCT ON (client_code) * FROM (
        SELECT clientcode AS client_code, clientname AS client_name, {CLIENT_GENDER} AS gender,
               bool_or({HAS_OVERLONG_GENDER}) OVER (PARTITION BY clientcode) AS overlong
        FROM temp_data WHERE {HAS_CLIENT_FIELDS})
    ORDER BY client_name, gender NULLS LAST),
brands AS ({brands_sql("temp_data")}),
categories AS (SELECT DISTINCT {CLEANED_CATEGORY_PATH} FROM temp_data t WHERE t.category_name1 IS NOT NULL),
items AS (
    SELECT DISTINCT ON (itemcode) itemcode AS item_code, itemname AS item_name, brandcode AS brand_code,
           category_name1, category_name2, category_name3, price
    FROM temp_data
    WHERE itemcode IS NOT NULL AND itemname IS NOT NULL AND NOT isnan(price) AND {HAS_CLEAN_CATEGORY}
      AND brandcode IN (SELECT brand_code FROM brands)
    ORDER BY itemname, brandcode, category_name1, category_name2 NULLS LAST, category_name3 NULLS LAST, price),
sales AS (
    SELECT DISTINCT ON (ficheno, date_) ficheno AS fisheno, date_ AS sale_date, client_code, salesman_name,
           branch_nr AS salesman_branch_nr, {CHECKOUT_TIMES}
    FROM temp_data JOIN clients ON clientcode = client_code JOIN salesmen ON salesman = salesman_name
    WHERE ficheno IS NOT NULL AND date_ IS NOT NULL
    ORDER BY client_code, salesman_name, branch_nr, start_date NULLS LAST, end_date NULLS LAST),
sale_items AS (
    SELECT fisheno, sale_date, item_code, nullif(amount, 0) AS amount,
           nullif(linenettotal, 0) AS line_net_total, nullif(linenet, 0) AS line_net
    FROM (FROM temp_data WHERE {HAS_MEASURES})
    JOIN sales ON ficheno = fisheno AND date_ = sale_date JOIN items ON itemcode = item_code)
"""

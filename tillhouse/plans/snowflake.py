"""Build the rows of each snowflake schema table from receipt lines, before surrogate keys are assigned.

Filters and lookups use raw values, while output rows hold cleaned values. The order matters: a line with
'N/A' as its second category level creates a path with a null at that level, then fails to join to it.

Stores, clients and products repeat across many lines, so the lines are first deduplicated into
*variants*, the distinct attribute combinations of each entity. The six dimensions are built from these.
When variants conflict for a key, the first in ascending order of the table's columns is kept as a whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnotnull, isnull, struct, when

from tillhouse.functions.cleaning import (
    all_not_null,
    trim_excess_padding,
    exceeds_max_length,
    nan_to_null,
    null_if_empty,
    null_if_epoch,
    null_if_placeholder,
    null_if_zero,
)
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.keys import assign_sequential_ids, deduplicate_by_key
from tillhouse.tables import (
    BRANCHES,
    BRANDS,
    CATEGORY_COLUMNS,
    CLIENTS,
    GENDER_LENGTH,
    ITEMS,
    RECEIPT_KEY,
    SALES,
    Table,
)

# Maps each source measure column to its name in the sale items table.
_MEASURES = {
    "amount": "amount",
    "linenettotal": "line_net_total",
    "linenet": "line_net",
}


def has_branch_fields() -> Column:
    return all_not_null("branchnr", "branch", "city", "region")


def has_client_fields() -> Column:
    return all_not_null("clientcode", "clientname")


def has_brand_fields() -> Column:
    return all_not_null("brandcode", "brand")


def has_item_fields() -> Column:
    return all_not_null("itemcode", "itemname", "price") & ~isnan("price")


def has_overlong_gender() -> Column:
    return exceeds_max_length(col("gender"), GENDER_LENGTH)


def has_clean_category() -> Column:
    """Check that the category path has a top level and is unchanged by cleaning, so its lookup will match."""
    level1, level2, level3 = _cleaned_category_path()
    return (
        level1.isNotNull()
        & level2.eqNullSafe(col("category_name2"))
        & level3.eqNullSafe(col("category_name3"))
    )


def has_measures() -> Column:
    return (
        all_not_null(*_MEASURES)
        & ~isnan("amount")
        & ~isnan("linenettotal")
        & ~isnan("linenet")
    )


def store_variants(lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of store attributes and salesman name."""
    attributes = lines.select(
        "branchnr", "branch", "city", "region", "latitude", "longitude", "salesman"
    )
    return attributes.filter(isnotnull("branchnr")).distinct()


def client_variants(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distinct combinations of client code, name, gender and the ``keep`` columns."""
    return (
        lines.filter(has_client_fields())
        .select("clientcode", "clientname", "gender", *keep)
        .distinct()
    )


def product_variants(lines: DataFrame) -> DataFrame:
    """Return each combination of item, brand and category path with its minimum price."""
    products = lines.groupBy(
        "itemcode", "itemname", "brandcode", "brand", *CATEGORY_COLUMNS
    )
    return products.agg(F.min("price").alias("price"))


def extract_branch_attributes(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the branch attributes of each line or variant. A coordinate of 0 is treated as unknown."""
    coordinates = [
        null_if_zero(nan_to_null(col(name))).alias(name)
        for name in ("latitude", "longitude")
    ]
    branch_cols = (
        col("branchnr").alias("branch_nr"),
        col("branch").alias("branch_name"),
        "city",
        "region",
    )
    return lines.filter(has_branch_fields()).select(*keep, *branch_cols, *coordinates)


def find_conflicting_branches(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each ``branch_nr`` with conflicting attributes, overall or within each ``group_cols`` group."""
    variant_counts = (
        extract_branch_attributes(lines, group_cols)
        .distinct()
        .groupBy(*group_cols, "branch_nr")
        .count()
    )
    return variant_counts.filter(col("count") > 1).drop("count")


def get_stored_branch_attributes(branches: DataFrame) -> DataFrame:
    """Return the first stored row per branch number, in the schema of ``extract_branch_attributes``."""
    coordinates = {
        name: null_if_zero(nan_to_null(col(name))) for name in ("latitude", "longitude")
    }
    return (
        deduplicate_by_key(branches, BRANCHES.key)
        .withColumns(coordinates)
        .drop(BRANCHES.id_column)
    )


def find_branch_merge_conflicts(variants: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each ``branch_nr`` with conflicting attributes in the union of store variants and ``branches``."""
    attributes = (
        extract_branch_attributes(variants)
        .unionByName(get_stored_branch_attributes(branches))
        .distinct()
    )
    return (
        attributes.groupBy("branch_nr").count().filter(col("count") > 1).drop("count")
    )


def find_clients_with_overlong_gender(variants: DataFrame) -> DataFrame:
    """Return each ``client_code`` with a variant whose gender is too long for the clients table."""
    return (
        variants.filter(has_overlong_gender())
        .select(col("clientcode").alias("client_code"))
        .distinct()
    )


def build_branches(variants: DataFrame) -> DataFrame:
    """Deduplicate store variants to one row per branch number."""
    return deduplicate_by_key(extract_branch_attributes(variants), BRANCHES.key)


def build_salesmen(variants: DataFrame, branch_ids: DataFrame) -> DataFrame:
    """Build one row per salesman name and known branch from store variants."""
    assignments = (
        variants.filter(isnotnull("salesman")).select("salesman", "branchnr").distinct()
    )
    with_branch_id = assignments.join(
        branch_ids.toDF("branch_id", "branchnr"), "branchnr"
    )
    return with_branch_id.select(col("salesman").alias("salesman_name"), "branch_id")


def build_clients(variants: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate client variants by code, ordering by the ``first_by`` columns, then name and gender."""
    candidates = variants.select(
        col("clientcode").alias("client_code"),
        *first_by,
        col("clientname").alias("client_name"),
        null_if_empty(trim_excess_padding(col("gender"), GENDER_LENGTH)).alias(
            "gender"
        ),
    )
    return deduplicate_by_key(candidates, CLIENTS.key).drop(*first_by)


def build_brands(products: DataFrame) -> DataFrame:
    """Build one row per brand code from lines or product variants.

    An empty code is stored as null, with one row per distinct brand name.
    """
    candidates = products.filter(has_brand_fields()).select(
        null_if_empty(col("brandcode")).alias("brand_code"),
        null_if_empty(col("brand")).alias("brand_name"),
    )
    keyed = candidates.withColumn("_identity", struct(*natural_key(BRANDS)))
    return deduplicate_by_key(keyed, ["_identity"], mostly_repeats=True).drop(
        "_identity"
    )


def build_categories(products: DataFrame) -> DataFrame:
    """Return the distinct cleaned three-level category paths from lines or product variants."""
    path_cols = [
        level.alias(name)
        for name, level in zip(CATEGORY_COLUMNS, _cleaned_category_path())
    ]
    return products.filter(isnotnull("category_name1")).select(path_cols).distinct()


def build_items(
    variants: DataFrame, brand_ids: DataFrame, category_ids: DataFrame
) -> DataFrame:
    """Build one row per item code from product variants that have a name, brand, category and price."""
    hot_keys = HotKeys(variants, ["brandcode"], CATEGORY_COLUMNS)
    with_brand_id = _resolve_foreign_key(
        variants.filter(has_item_fields()), brand_ids, ["brandcode"], hot_keys
    )
    resolved = _resolve_foreign_key(
        with_brand_id,
        category_ids,
        CATEGORY_COLUMNS,
        hot_keys,
        null_safe=CATEGORY_COLUMNS[1:],
    )
    item_cols = col("itemcode").alias("item_code"), col("itemname").alias("item_name")
    return deduplicate_by_key(
        resolved.select(*item_cols, "brand_id", "category_id", "price"), ITEMS.key
    )


def find_hot_keys(lines: DataFrame) -> HotKeys:
    """Detect skew once for all the join keys that sales and sale items use to look up parent rows."""
    return HotKeys(lines, ["salesman"], ["clientcode"], ["itemcode"], RECEIPT_KEY)


def build_sales(
    lines: DataFrame, client_ids: DataFrame, salesmen: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build one header row per receipt that has a line with a known client and a known salesman.

    Salesmen are joined by name only, so a name used at several stores may resolve to the wrong one;
    ``plans.audits.ambiguous_salesmen`` measures how often.
    """
    header_cols = [*RECEIPT_KEY, "clientcode", "salesman"]
    variants = (
        lines.filter(all_not_null(*header_cols))
        .select(*header_cols, "startdate", "enddate")
        .distinct()
    )
    variants = _resolve_foreign_key(
        variants, build_id_lookup(salesmen, ["salesman_name"]), ["salesman"], hot_keys
    )
    variants = _resolve_foreign_key(variants, client_ids, ["clientcode"], hot_keys)
    candidates = variants.select(
        col("ficheno").alias("fisheno"),
        col("date_").alias("sale_date"),
        "client_id",
        "salesman_id",
        null_if_epoch(col("startdate")).alias("start_date"),
        null_if_epoch(col("enddate")).alias("end_date"),
    )
    return deduplicate_by_key(candidates, SALES.key)


def build_sale_items(
    lines: DataFrame, sale_ids: DataFrame, item_ids: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build a fact row for each line with all three measures and a known receipt and item.

    Duplicates are kept, and zero measures become null.
    """
    measures = [
        null_if_zero(col(source)).alias(target) for source, target in _MEASURES.items()
    ]
    facts = lines.filter(
        has_measures() & all_not_null(*RECEIPT_KEY, "itemcode")
    ).select(*RECEIPT_KEY, "itemcode", *measures)
    # Join on the receipt key last, so each receipt's lines are written together even after a shuffle.
    facts = _resolve_foreign_key(facts, item_ids, ["itemcode"], hot_keys)
    facts = _resolve_foreign_key(facts, sale_ids, RECEIPT_KEY, hot_keys)
    return facts.select("sale_id", "item_id", *_MEASURES.values())


def build_receipt_keys(lines: DataFrame) -> DataFrame:
    """Return each receipt with its ``line_count`` and a 1-based sequential id, ordered by number and time."""
    receipts = (
        lines.filter(all_not_null(*RECEIPT_KEY))
        .groupBy(*RECEIPT_KEY)
        .agg(count("*").alias("line_count"))
    )
    return assign_sequential_ids(receipts, "sale_id", RECEIPT_KEY)


def natural_key(table: Table) -> list[str | Column]:
    """Return the key used to match incoming rows to stored rows. Brands without a code match on name."""
    if table == BRANDS:
        return [
            "brand_code",
            when(isnull("brand_code"), col("brand_name")).alias("brand_name"),
        ]
    return list(table.key)


def build_id_lookup(stored: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a foreign key lookup from a stored table: the id and key columns, one row per key.

    A duplicate key resolves to its lowest id, so lookup joins never fan out.
    """
    id_column = stored.columns[0]
    return (
        stored.groupBy(*key_cols)
        .agg(F.min(id_column).alias(id_column))
        .select(id_column, *key_cols)
    )


def _resolve_foreign_key(
    df: DataFrame,
    ids: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Replace the join key columns ``on`` with the matching surrogate key, dropping unmatched rows."""
    return lookup_join(
        df, ids.toDF(ids.columns[0], *on), on, null_safe=null_safe, hot=hot_keys
    ).drop(*on)


def _cleaned_category_path() -> list[Column]:
    top_level, *lower_levels = map(col, CATEGORY_COLUMNS)
    return [null_if_empty(top_level), *map(null_if_placeholder, lower_levels)]

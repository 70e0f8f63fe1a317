"""Key integrity audits for the warehouse and data quality profiles for staged lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.cleaning import PLACEHOLDER, null_if_empty
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.times import EPOCH, timestamp_ntz_lit
from tillhouse.operators import constraints
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.plans import snowflake
from tillhouse.session import materialize_for_join
from tillhouse.tables import BRANCHES, FOREIGN_KEYS, UNIQUE_KEY_TABLES, TableReader

# Missing-value sentinels: maps each metric to the data type it applies to and the predicate that detects it.
_MISSING_VALUE_CHECKS = {
    "nan_count": ("double", isnan),
    "zero_count": ("double", lambda value: value == 0),
    "empty_count": ("string", lambda value: value == ""),
    "placeholder_count": ("string", lambda value: value == PLACEHOLDER),
    "epoch_count": ("timestamp_ntz", lambda value: value == timestamp_ntz_lit(EPOCH)),
}


def duplicate_keys(read: TableReader) -> DataFrame:
    """Report every row that violates one of the five unique keys."""
    return union_all(
        constraints.find_duplicate_keys(
            read(table).select(table.id_column, *table.key), table.key, table.id_column
        )
        .withColumns({"table_name": lit(table.name), "row_id": col(table.id_column)})
        .select("table_name", "row_id", "first_id", "copies")
        for table in UNIQUE_KEY_TABLES
    )


def orphan_rows(read: TableReader) -> DataFrame:
    """Report every value of the seven foreign keys that has no matching parent row."""
    reports = []
    for child, parent in FOREIGN_KEYS:
        fk_column = parent.id_column
        orphans = constraints.find_orphan_rows(
            read(child).select(child.id_column, fk_column), read(parent), fk_column
        )
        report = orphans.select(
            lit(child.name), lit(fk_column), child.id_column, fk_column
        )
        reports.append(report.toDF("table_name", "column_name", "row_id", "missing_id"))
    return union_all(reports)


def missing_value_profile(lines: DataFrame) -> DataFrame:
    """Count the nulls, each kind of sentinel and the non-missing values in every column, in one pass."""

    def profile_column(name: str, dtype: str) -> Column:
        sentinel_counts = [
            (
                count_if(predicate(col(name)))
                if dtype == sentinel_dtype
                else lit(0).cast("bigint")
            ).alias(metric)
            for metric, (sentinel_dtype, predicate) in _MISSING_VALUE_CHECKS.items()
        ]
        null_count = (count("*") - count(name)).alias("null_count")
        return struct(
            lit(name).alias("column_name"),
            null_count,
            *sentinel_counts,
            count(name).alias("present"),
        )

    profile = lines.agg(
        array(*(profile_column(*column) for column in lines.dtypes)).alias("columns")
    )
    value_count = col("present") - sum(map(col, _MISSING_VALUE_CHECKS))
    return (
        profile.select(inline("columns"))
        .withColumn("value_count", value_count)
        .drop("present")
    )


def conflicting_variants(lines: DataFrame) -> DataFrame:
    """Report client, brand and item codes with conflicting attributes. A load keeps only one variant per code."""
    entities = {
        "client": (
            snowflake.has_client_fields(),
            "clientcode",
            ["clientname", null_if_empty(col("gender"))],
        ),
        "brand": (
            snowflake.has_brand_fields() & (col("brandcode") != ""),
            "brandcode",
            ["brand"],
        ),
        "item": (snowflake.has_item_fields(), "itemcode", ["itemname", "price"]),
    }
    variant_counts = union_all(
        lines.filter(condition)
        .groupBy(col(code_column).alias("code"), *attributes)
        .count()
        .groupBy(lit(entity).alias("entity"), "code")
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("line_count"),
            F.max("count").alias("commonest_lines"),
        )
        for entity, (condition, code_column, attributes) in entities.items()
    )
    return variant_counts.filter(col("variants") > 1)


def ambiguous_salesmen(
    lines: DataFrame, salesmen: DataFrame, branches: DataFrame
) -> DataFrame:
    """Report the impact of matching salesmen by name alone, for each name shared by multiple salesmen.

    ``joined_rows`` is the row count a plain join on the name would produce, computed without running that join.
    ``misplaced_lines`` counts the lines sold at a branch other than that of the salesman they are attributed to.
    """
    by_name = salesmen.filter(isnotnull("salesman_name")).groupBy("salesman_name")
    name_stats = by_name.agg(
        count("*").alias("seller_rows"),
        F.min("salesman_id").alias("chosen_id"),
        min_by("branch_id", "salesman_id").alias("branch_id"),
    )
    branch_numbers = branches.select(
        "branch_id", col("branch_nr").alias("chosen_branch_nr")
    )
    ambiguous = lookup_join(
        name_stats.filter(col("seller_rows") > 1), branch_numbers, ["branch_id"], "left"
    ).drop("branch_id")

    line_counts = lines.groupBy(
        col("salesman").alias("salesman_name"), "branchnr"
    ).count()
    other_branch_count = when(col("branchnr") != col("chosen_branch_nr"), col("count"))
    return (
        ambiguous.join(line_counts, "salesman_name", "left")
        .groupBy(*ambiguous.columns)
        .agg(
            sum_or_zero("count").alias("line_count"),
            (sum_or_zero("count") * col("seller_rows")).alias("joined_rows"),
            sum_or_zero(other_branch_count).alias("misplaced_lines"),
        )
    )


def count_branch_mismatches(branches: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``differing_lines`` to each branch: the count of lines with its branch number but different attributes."""
    attributes = BRANCHES.columns[1:]
    variants = snowflake.extract_branch_attributes(lines).groupBy(*attributes)
    variants = materialize_for_join(variants.agg(count("*").alias("agreeing")))
    totals = variants.groupBy("branch_nr").agg(F.sum("agreeing").alias("offered"))
    with_counts = lookup_join(
        branches, variants, attributes, "left", null_safe=attributes
    )
    with_counts = lookup_join(
        with_counts, totals, ["branch_nr"], "left", hot=HotKeys(branches, ["branch_nr"])
    )
    mismatch_count = zeroifnull("offered") - zeroifnull("agreeing")
    return with_counts.select(
        *branches.columns, mismatch_count.alias("differing_lines")
    )

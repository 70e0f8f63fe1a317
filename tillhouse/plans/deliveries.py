"""Data quality checks for deliveries. A delivery is the batch of all lines with the same ``delivered_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.constraints import find_overlong_values
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.keys import drop_exact_duplicates
from tillhouse.plans import snowflake
from tillhouse.session import materialize_for_join
from tillhouse.tables import GENDER_LENGTH

# A nightly delivery contains the previous day's data, so only lines older than this many days are late.
_EXPECTED_AGE = 1


def overlong_genders(deliveries: DataFrame) -> DataFrame:
    """Find each client's gender values that are too long for the clients table, with their first delivery time."""
    overlong_lines = find_overlong_values(
        deliveries.filter(snowflake.has_client_fields()), "gender", GENDER_LENGTH
    )
    return overlong_lines.groupBy("clientcode", "gender").agg(
        count("*").alias("line_count"),
        F.min("delivered_at").alias("first_delivered_at"),
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the constraint violations within each delivery and derive its ``status``."""
    is_overlong = snowflake.has_client_fields() & snowflake.has_overlong_gender()
    counts = deliveries.groupBy("delivered_at").agg(
        count("*").alias("line_count"), count_if(is_overlong).alias("overlong_genders")
    )
    conflicts = (
        snowflake.find_conflicting_branches(deliveries, ["delivered_at"])
        .groupBy("delivered_at")
        .count()
    )
    is_valid = isnull("count") & (col("overlong_genders") == 0)
    return counts.join(conflicts, "delivered_at", "left").select(
        "delivered_at",
        "line_count",
        zeroifnull("count").alias("branch_conflicts"),
        "overlong_genders",
        when(is_valid, "committed").otherwise("refused").alias("status"),
    )


def late_and_resent_lines(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each delivery's late-arriving lines, the past days they restate, and its resent lines.

    A line counts as resent if its id appears in ``staged`` or in an earlier delivery.
    """
    age_counts = deliveries.groupBy(
        "delivered_at", datediff("delivered_at", "date_").alias("age")
    ).count()
    is_late = col("age") > _EXPECTED_AGE
    timeliness = age_counts.groupBy("delivered_at").agg(
        F.sum("count").alias("line_count"),
        sum_or_zero(when(isnull("age"), col("count"))).alias("undated_lines"),
        sum_or_zero(when(is_late, col("count"))).alias("late_lines"),
        count_if(is_late).alias("restated_days"),
        F.max(when(is_late, col("age"))).alias("max_age"),
    )

    # An id is new only in its earliest delivery, and staged ids are treated as predating all deliveries.
    id_counts = deliveries.filter(isnotnull("id")).groupBy("id", "delivered_at").count()
    occurrences = id_counts.unionByName(
        staged.filter(isnotnull("id")).select("id"), allowMissingColumns=True
    )
    first_occurrences = occurrences.groupBy("id").agg(
        F.min("delivered_at").alias("delivered_at"),
        (-min_by("count", "delivered_at")).alias("count"),
        bool_or(isnull("delivered_at")).alias("staged"),
    )
    signed_counts = id_counts.unionByName(
        first_occurrences.filter(~col("staged")).drop("staged")
    )
    resent_counts = signed_counts.groupBy("delivered_at").agg(
        F.sum("count").alias("resent_lines")
    )
    return timeliness.join(resent_counts, "delivered_at", "left").fillna(
        {"resent_lines": 0}
    )


def resolve_latest_versions(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing and incoming lines, keeping only the latest delivery of each incoming id.

    Exact duplicates in that delivery are removed. A null ``delivered_at`` is treated as older than any
    delivery, and lines without an id never conflict. The latest delivery per id is computed from just two
    columns and then used to filter the full rows.
    """
    version_key = ["id", "delivered_at"]
    incoming_versions = incoming.select(*version_key, lit(True).alias("new"))
    versions = incoming_versions.unionByName(
        existing.select(version_key), allowMissingColumns=True
    )
    by_id = versions.filter(all_not_null(*version_key)).groupBy("id")
    latest_versions = by_id.agg(
        F.max("delivered_at").alias("latest"), bool_or("new").alias("new")
    )
    latest_versions = materialize_for_join(latest_versions.filter("new").drop("new"))

    hot_keys = HotKeys(existing.unionByName(incoming), ["id"])

    def filter_to_latest(lines: DataFrame) -> DataFrame:
        joined = lookup_join(lines, latest_versions, ["id"], "left", hot=hot_keys)
        return joined.filter(
            isnull("latest") | (col("delivered_at") == col("latest"))
        ).drop("latest")

    return filter_to_latest(existing), filter_to_latest(
        drop_exact_duplicates(incoming, version_key)
    )

"""Client analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, months_between, unix_date

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.measures import line_revenue, round_money
from tillhouse.functions.parsing import to_long
from tillhouse.functions.times import start_of_month
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import exact_quantiles
from tillhouse.plans.marts import finite_purchases
from tillhouse.session import materialize, materialize_for_join
from tillhouse.tables import RECEIPT_KEY

_SCORE_LEVELS = 5


def client_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value. Ties get the same score.

    A score is 1 plus the number of quintile thresholds that the client strictly exceeds. The thresholds are
    exact, and since there are only twelve, scores can be assigned without sorting or joining the clients.
    """
    daily_spend = (
        finite_purchases(lines)
        .groupBy("clientcode", "day")
        .agg(F.sum(line_revenue()).alias("spent"))
    )
    clients = daily_spend.groupBy("clientcode").agg(
        unix_date(F.max("day")).alias("last_day"),
        count("*").alias("frequency"),
        round_money(F.sum("spent")).alias("monetary"),
    )
    clients = materialize(clients)

    score_measures = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    values = clients.unpivot([], list(score_measures.values()), "measure", "value")
    fractions = {
        f"q{level}": Fraction(level, _SCORE_LEVELS)
        for level in range(1, _SCORE_LEVELS + 1)
    }
    thresholds = dict.fromkeys(score_measures.values(), [0] * _SCORE_LEVELS)
    thresholds |= {
        row[0]: row[1:]
        for row in exact_quantiles(values, ["measure"], "value", fractions).collect()
    }

    scores = [
        (
            1
            + sum(
                (col(measure) > threshold).cast("int")
                for threshold in thresholds[measure][:-1]
            )
        ).alias(score)
        for score, measure in score_measures.items()
    ]
    recency = int(thresholds["last_day"][-1]) - col("last_day")
    return clients.select(
        "clientcode", recency.alias("recency_days"), "frequency", "monetary", *scores
    )


def client_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active clients and retention for each cohort, defined by month of first purchase."""
    client_months = finite_purchases(lines).select(
        "clientcode", start_of_month(col("day")).alias("month")
    )
    activity = client_months.distinct().withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("clientcode"))
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohorts = activity.groupBy("cohort_month", month_offset).agg(
        count("*").alias("active_clients")
    )
    # Every client is active in the cohort's first month, so the maximum active count is the cohort size.
    cohorts = cohorts.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn("retention", col("active_clients") / col("cohort_size"))


def linked_client_codes(lines: DataFrame) -> DataFrame:
    """Group client codes into connected components, linked by a shared receipt or the same numeric value.

    Each code gets an edge only to the minimum code for its receipt or numeric value. This produces the same
    components as linking all pairs, with one edge per code.
    """
    receipt_clients = materialize(
        lines.filter(col("clientcode") != "")
        .select(*RECEIPT_KEY, "clientcode")
        .distinct()
    )
    codes = materialize_for_join(receipt_clients.select("clientcode").distinct())
    parsed_codes = codes.withColumn("number", to_long(col("clientcode")))
    edges = _link_to_min_code(receipt_clients, RECEIPT_KEY).union(
        _link_to_min_code(parsed_codes, ["number"])
    )
    members = connected_components(edges).toDF("clientcode", "group_code")

    group_sizes = members.groupBy("group_code").agg(
        (count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("clientcode", col("group_code"))
    linked_codes = lookup_join(members, group_sizes, ["group_code"]).unionByName(roots)
    grouped_codes = codes.join(linked_codes, "clientcode", "left")
    return grouped_codes.withColumn(
        "group_code", coalesce("group_code", "clientcode")
    ).fillna({"group_size": 1})


def _link_to_min_code(codes: DataFrame, keys: list[str]) -> DataFrame:
    """Link each code to the minimum code in its ``keys`` group, skipping singletons. Rows must be distinct."""
    valid_codes = codes.filter(all_not_null(*keys))
    groups = valid_codes.groupBy(*keys).agg(
        F.min("clientcode").alias("smallest"), count("*").alias("codes")
    )
    return lookup_join(
        valid_codes, materialize_for_join(groups.filter(col("codes") > 1)), keys
    ).select("clientcode", "smallest")

"""Anomaly scores for reviewing receipts, to catch point-of-sale errors and return abuse.

The model is the empirical distribution of a few features over all receipts, following Li et al., "ECOD:
Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions" (2022). It needs no labels
or tuning, is fitted in one pass, and reports which feature contributed most to a receipt's score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log10,
    log2,
    struct,
    when,
)

from tillhouse.functions.cleaning import all_not_null, null_if_epoch
from tillhouse.functions.measures import (
    finite_or_zero,
    is_positive,
    line_revenue,
    round_money,
)
from tillhouse.functions.times import seconds_between
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.prices import median_prices
from tillhouse.session import materialize
from tillhouse.tables import RECEIPT_KEY

# Features are binned on a log scale with this many bins per doubling, so a double has at most 8,193 bins.
_BINS_PER_DOUBLING = 8


def score_unusual_receipts(lines: DataFrame) -> DataFrame:
    """Return each receipt's features, its anomaly ``score``, and the top contributing feature as ``main_reason``.

    Each feature contributes log10(1 / p), where p is the fraction of receipts with a value at least as large.
    A value that only one receipt in a thousand reaches adds 3, and a typical value adds almost nothing.
    """
    receipts = materialize(_build_receipt_features(lines))
    feature_cols = [name for name in receipts.columns if name not in RECEIPT_KEY]
    binned = receipts.select(
        [_log_bin(name).alias(name) for name in feature_cols]
    ).unpivot([], feature_cols, "trait", "bin")
    feature_window = Window.partitionBy("trait")
    rarity = log10(
        F.sum("count").over(feature_window)
        / F.sum("count").over(feature_window.orderBy(desc("bin")))
    )
    model = materialize(
        binned.groupBy("trait", "bin")
        .count()
        .select("trait", "bin", rarity.alias("rarity"))
    )

    scored = receipts
    for name in feature_cols:
        bins = (
            model.filter(col("trait") == name)
            .drop("trait")
            .toDF(f"{name}_bin", f"{name}_rarity")
        )
        scored = scored.join(broadcast(bins), _log_bin(name) == col(f"{name}_bin"))
    feature_scores = {name: col(f"{name}_rarity") for name in feature_cols}
    reasons = (
        struct(value.alias("rarity"), lit(name).alias("trait"))
        for name, value in feature_scores.items()
    )
    score = sum(feature_scores.values()).alias("score")
    return scored.select(
        *receipts.columns, score, greatest(*reasons)["trait"].alias("main_reason")
    )


def _build_receipt_features(lines: DataFrame) -> DataFrame:
    """Compute non-negative features per receipt, where larger values are more suspicious."""
    required_cols = [
        *RECEIPT_KEY,
        "itemcode",
        "amount",
        "price",
        "linenettotal",
        "startdate",
        "enddate",
    ]
    with_median = lookup_join(
        lines.filter(all_not_null(*RECEIPT_KEY)).select(required_cols),
        median_prices(lines),
        ["itemcode"],
        "left",
    )
    revenue = finite_or_zero(line_revenue())
    log_price_deviation = when(
        is_positive(col("price")), F.abs(log2("price") - log2("median_price"))
    )
    seconds = seconds_between(
        null_if_epoch(col("startdate")), null_if_epoch(col("enddate"))
    )
    features = {
        "sold_value": F.sum(greatest(revenue, lit(0.0))),
        "returned_value": F.sum(greatest(-revenue, lit(0.0))),
        "largest_amount": F.max(finite_or_zero(F.abs("amount"))),
        "price_doublings": F.max(log_price_deviation),
        "total_mismatch": F.sum(
            finite_or_zero(F.round(F.abs(col("linenettotal") - line_revenue()), 1))
        ),
        "free_lines": count_if((col("price") <= 0) & is_positive(F.abs("amount"))),
        "seconds_per_line": F.max(greatest(seconds, lit(0.0))) / count("*"),
        "seconds_backward": F.max(greatest(-seconds, lit(0.0))),
    }
    agg_exprs = (
        round_money(finite_or_zero(feature)).alias(name)
        for name, feature in features.items()
    )
    return with_median.groupBy(*RECEIPT_KEY).agg(
        count("*").alias("line_count"), *agg_exprs
    )


def _log_bin(feature_col: str) -> Column:
    return ceil(log2(col(feature_col) + 1) * _BINS_PER_DOUBLING)

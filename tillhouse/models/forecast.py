"""A forecast of the quantity sold per day: an exponentially weighted level times a day-of-week factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tillhouse.functions.measures import finite_or_zero
from tillhouse.plans.marts import finite_purchases
from tillhouse.session import materialize

# Half-life, in days, of the exponential weights used to estimate the level.
_LEVEL_HALF_LIFE = 28


def forecast_daily_amount(lines: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days from the days before them.

    Returns each ``day`` with its ``actual`` quantity, the ``forecast``, and a ``baseline`` equal to the mean
    of all earlier selling days. Lines are summed per day first; all later steps run on the daily totals.
    """
    daily = materialize(
        finite_purchases(lines).groupBy("day").agg(F.sum("amount").alias("actual"))
    )
    latest = daily.agg(F.max("day").alias("latest"))
    with_age = daily.withColumns(
        {"age": datediff(latest.scalar(), "day"), "weekday": weekday("day")}
    )
    history = materialize(with_age.filter(col("age") >= horizon))

    # Exclude days when the stores were closed, as they carry no information about demand.
    open_days = history.filter(col("actual") > 0)
    weight = F.pow(
        0.5, (col("age") - open_days.agg(F.min("age")).scalar()) / _LEVEL_HALF_LIFE
    )
    weekday_stats = open_days.withColumn("weight", weight).groupBy("weekday")
    weekday_stats = weekday_stats.agg(
        avg("actual").alias("usual"),
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("actual")).alias("recent"),
    )
    level = weekday_stats.agg(
        try_divide(F.sum("recent"), F.sum(col("weight") * col("usual")))
    ).scalar()
    baseline = zeroifnull(history.agg(avg("actual")).scalar())

    days = latest.select(
        explode(sequence(date_sub("latest", horizon - 1), "latest")).alias("day")
    )
    days = days.join(daily, "day", "left").withColumns(
        {"weekday": weekday("day"), "baseline": baseline}
    )
    forecast = finite_or_zero(coalesce(col("usual") * level, "baseline"))
    return days.join(weekday_stats, "weekday", "left").select(
        "day",
        zeroifnull("actual").alias("actual"),
        "baseline",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )

"""Compact summary tables for approximate purchase queries: daily client HLL sketches and a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg

from tillhouse.operators.sampling import repeatable_sample
from tillhouse.plans import estimates
from tillhouse.plans.marts import dated_purchases
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

DAILY_CLIENT_SKETCHES = Table(
    "daily_client_sketches", "day date, clients binary", key=("day",)
)
PURCHASE_SAMPLE = Table(
    "purchase_sample",
    "clientcode bigint, gender string, price double, amount double, day date",
)


def add_to_client_sketches(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge the clients in ``lines`` into the stored sketches. Reprocessing lines does not change the estimates."""
    with warehouse.load() as load:
        sketches = load.read(DAILY_CLIENT_SKETCHES).unionByName(
            estimates.daily_client_sketches(lines)
        )
        load.replace(
            DAILY_CLIENT_SKETCHES,
            sketches.groupBy("day").agg(hll_union_agg("clients").alias("clients")),
        )


def sample_purchases(
    warehouse: Warehouse, lines: DataFrame, seed: int, fraction: float = 0.1
) -> DataFrame:
    """Store a repeatable sample of the dated purchases. Return the monthly revenue estimated from it."""
    purchases = dated_purchases(lines)
    with warehouse.load() as load:
        sample = load.replace(
            PURCHASE_SAMPLE, repeatable_sample(purchases, fraction, seed)
        )
    return estimates.sampled_revenue_estimate(purchases, sample, fraction)

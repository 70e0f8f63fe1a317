"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    audits,
    baskets,
    clients,
    deliveries,
    estimates,
    ingestion,
    marts,
    merges,
    models,
    prices,
    sales_reports,
    snowflake,
    streams,
    tills,
)

Query = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (ingestion, snowflake, merges, marts, deliveries, streams)
_ANALYSIS_MODULES = (
    audits,
    tills,
    sales_reports,
    prices,
    clients,
    baskets,
    estimates,
    models,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_LOAD_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

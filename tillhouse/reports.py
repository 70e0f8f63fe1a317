"""The audits, reports and models that can be run on a warehouse, by name. None of them changes a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.models import anomalies, classifiers, forecast, recommendations, segments
from tillhouse.plans import (
    audits,
    baskets,
    clients,
    estimates,
    losses,
    marts,
    prices,
    sales_reports,
    tills,
)
from tillhouse.tables import (
    BRANCHES,
    ITEMS,
    PURCHASES,
    SALESMEN,
    STAGING,
    Table,
    TableReader,
)

Report = Callable[[TableReader], DataFrame]


def _make_reports(
    tables: list[Table], *plans: Callable[..., DataFrame]
) -> dict[str, Report]:
    """Reports from plans that take the rows of the given tables as their arguments."""

    def as_report(plan: Callable[..., DataFrame]) -> Report:
        return lambda read: plan(*map(read, tables))

    return {plan.__name__: as_report(plan) for plan in plans}


# These plans choose their tables themselves.
_WAREHOUSE_PLANS = (
    audits.duplicate_keys,
    audits.orphan_rows,
    marts.mart_totals,
    sales_reports.sales_ledger,
    sales_reports.receipt_baskets,
    sales_reports.revenue_by_geography,
    sales_reports.revenue_by_category_and_gender,
    sales_reports.top_items_per_branch,
    sales_reports.salesman_monthly_results,
    sales_reports.brand_share_by_category,
    sales_reports.item_abc_classes,
    sales_reports.checkout_times,
    sales_reports.checkout_time_model,
)

_STAGING_PLANS = (
    audits.missing_value_profile,
    audits.conflicting_variants,
    losses.lost_sale_lines,
    losses.lost_items,
    tills.conflicting_receipts,
    tills.missing_store_days,
    tills.line_total_gaps,
    marts.amount_price_gender,
    marts.rolling_revenue_by_gender,
    prices.price_outliers,
    prices.item_price_history,
    prices.match_returns,
    clients.client_rfm_scores,
    clients.client_cohort_retention,
    clients.linked_client_codes,
    baskets.item_pair_lift,
    baskets.item_copurchase_rank,
    baskets.frequent_item_sets,
    estimates.approx_receipt_quantiles,
    estimates.approx_heavy_keys,
    classifiers.predict_client_gender,
    classifiers.predict_item_category,
    segments.segment_clients,
    recommendations.recommend_items,
    forecast.forecast_daily_amount,
    anomalies.score_unusual_receipts,
)

REPORTS: dict[str, Report] = {
    **{plan.__name__: plan for plan in _WAREHOUSE_PLANS},
    **_make_reports([STAGING], *_STAGING_PLANS),
    **_make_reports([STAGING, ITEMS], prices.catalog_price_drift),
    **_make_reports([STAGING, SALESMEN, BRANCHES], audits.ambiguous_salesmen),
    **_make_reports(
        [PURCHASES], marts.monthly_purchases, estimates.approx_clients_by_day_and_gender
    ),
}

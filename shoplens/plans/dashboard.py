"""The tables behind the dashboard's pages, rebuilt from the saved marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, funnel, reports
from shoplens.plans.marts import refresh_all_marts
from shoplens.session import shop_path
from shoplens.sources.marts import MART_NAMES, mart_exists, mart_target, read_mart, write_report

#: key columns of every report
REPORT_KEYS = {
    "overview_kpis": [],
    "segment_summary": ["user_segment"],
    "churn_group_profile": ["churn_group"],
    "headline_insights": [],
    "top_countrys_plus_other": ["country"],
    "top_categorys_plus_other": ["category"],
    "funnel_stages": ["stage_order"],
    "top_funnel_channels": ["traffic_source", "browser"],
    "top_rules": ["antecedents", "consequents"],
    "monthly_active_users": ["month"],
    "cohort_retention": ["cohort_month", "months_since_signup"],
}


def _top_rules(order_baskets: DataFrame, min_support: float, min_lift: float) -> DataFrame:
    matrix = baskets.basket_matrix(order_baskets)
    n = matrix.count()
    itemsets = baskets.frequent_itemsets(matrix, min_support, n_baskets=n)
    return baskets.top_rules(baskets.association_rules(itemsets, n, min_lift))


def refresh_dashboard_tables(
    spark: SparkSession,
    location: str,
    marts: str | None = None,
    output: str | None = None,
    min_support: float = 0.002,
    min_lift: float = 1.0,
) -> DataFrame:
    """Write every report of the dashboard as its own table below ``output``.

    All come from the marts saved under ``marts``; those not saved yet are built first, and the
    raw tables are read for nothing else. Returns the numbers of all reports in long form:
    ``report``, ``item`` (the row's key), ``measure`` and ``value``.
    """
    marts = marts or shop_path(spark, location, "marts")
    output = output or shop_path(spark, location, "dashboard")
    missing = [m for m in MART_NAMES if not mart_exists(spark, mart_target(marts, m))]
    if missing:
        refresh_all_marts(spark, location, marts, missing)
    saved = {m: read_mart(spark, mart_target(marts, m)) for m in MART_NAMES}
    rfm, features = saved["rfm_user_features"], saved["ml_churn_clv_features"]
    channels = saved["purchase_funnel"]
    tables = {
        "overview_kpis": reports.overview_kpis(rfm),
        "segment_summary": reports.segment_summary(rfm),
        "churn_group_profile": reports.churn_group_profile(features),
        "headline_insights": reports.headline_insights(rfm, features, saved["country_distribution"]),
        "top_countrys_plus_other": reports.top_n_plus_other(saved["country_distribution"], "country"),
        "top_categorys_plus_other": reports.top_n_plus_other(saved["category_distribution"], "category"),
        "funnel_stages": funnel.funnel_stages(funnel.funnel_by_source(channels)),
        "top_funnel_channels": funnel.top_funnel_channels(channels),
        "top_rules": _top_rules(saved["order_category_baskets"], min_support, min_lift),
        "monthly_active_users": saved["monthly_active_users"],
        "cohort_retention": saved["cohort_retention"],
    }
    numbers = []
    for name, table in tables.items():
        target = mart_target(output, name)
        write_report(table, target)
        numbers.append(reports.long_form(read_mart(spark, target), name, REPORT_KEYS[name]))
    return reduce(DataFrame.unionByName, numbers)

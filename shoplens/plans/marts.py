"""The refresh job: rebuild the nine marts from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import baskets, cohorts, features, funnel, reports, rfm, staging
from shoplens.plans import inputs
from shoplens.session import shop_path
from shoplens.sources.marts import (
    MART_NAMES,
    latest_snapshot,
    mart_target,
    new_snapshot,
    read_mart,
    show_snapshot,
    write_mart,
    write_report,
)
from shoplens.sources.tables import read_source
from shoplens.functions.literals import literal_frame

log = logging.getLogger(__name__)


def _builders(
    spark: SparkSession, location: str, sales: DataFrame, users: DataFrame, bounds: DataFrame
):
    order_baskets = baskets.order_category_baskets(staging.registered(sales, users))
    months = staging.buyer_months(sales, users)
    return {
        "rfm_user_features": lambda: rfm.rfm_user_features(sales, bounds, users),
        "cohort_retention": lambda: cohorts.cohort_retention(months),
        "purchase_funnel": lambda: funnel.purchase_funnel(
            funnel.session_flags(read_source(spark, location, "web_events"))
        ),
        "category_pairs": lambda: baskets.category_pairs(order_baskets),
        "order_category_baskets": lambda: order_baskets,
        "ml_churn_clv_features": lambda: features.churn_clv_features(sales, users, bounds),
        "country_distribution": lambda: reports.country_distribution(
            staging.buyer_spend(sales, users)
        ),
        "category_distribution": lambda: reports.category_distribution(
            staging.buyer_spend(sales, users, "category")
        ),
        "monthly_active_users": lambda: reports.monthly_active_users(months),
    }


def refresh_all_marts(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    marts: Iterable[str] | None = None,
    parallelism: int = 3,
) -> DataFrame:
    """Rebuild the marts (all nine, or only those named in ``marts``), each replaced whole.

    ``target`` is a root folder or a catalog namespace (created when missing). The sales
    (seven columns) are computed once and kept in memory while the marts are built; up to
    ``parallelism`` marts are built at the same time (Spark runs their jobs side by side).
    Every mart is a deterministic function of the raw tables, so a run stopped part way and
    started again ends with the same marts. Returns one ``(mart, row_count)`` row per mart.
    """
    target = target or shop_path(spark, location, "marts")
    counts = _build(spark, location, target, marts, parallelism, write_mart)
    return literal_frame(spark, counts, "mart string, row_count bigint")


def _build(
    spark: SparkSession,
    location: str,
    target: str,
    marts: Iterable[str] | None,
    parallelism: int,
    write: Callable[[DataFrame, str], None],
) -> list[tuple[str, int]]:
    """Builds the marts below ``target`` with ``write`` and returns their names and row counts."""
    wanted = list(MART_NAMES) if marts is None else list(marts)
    unknown = sorted(set(wanted) - set(MART_NAMES))
    if unknown:
        raise ValueError(f"unknown marts: {unknown}")
    sales = inputs.sales(spark, location).persist()
    users = inputs.users(spark, location)
    bounds = staging.latest_sale_bounds(sales, users).persist()
    try:
        builders = _builders(spark, location, sales, users, bounds)

        def rebuild(name: str) -> tuple[str, int]:
            destination = mart_target(target, name)
            write(builders[name](), destination)
            rows = read_mart(spark, destination).count()
            log.info("rebuilt %s: %d rows", name, rows)
            return name, rows

        chosen = [name for name in MART_NAMES if name in wanted]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(rebuild, chosen))
    finally:
        bounds.unpersist()
        sales.unpersist()


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """Totals on which two marts must agree: ``check_name``, both values and whether they do.

    ``marts`` holds the nine marts by name. An empty total is 0; values agree within one part in 1e9.
    """
    rfm_rows, retention = marts["rfm_user_features"], marts["cohort_retention"]
    sizes = marts["order_category_baskets"].groupBy("order_id").agg(F.count("category").alias("n"))
    buyers = rfm_rows.select(F.lit(1).alias("v"))
    spent = rfm_rows.select(F.col("monetary").alias("v"))
    pairs = {
        "cohort_buyers": (buyers, retention.where("months_since_signup = 0").select("active_users")),
        "country_buyers": (buyers, marts["country_distribution"].select("users")),
        "monthly_activity": (marts["monthly_active_users"].select("active_users"), retention.select("active_users")),
        "country_gmv": (spent, marts["country_distribution"].select("gmv")),
        "category_gmv": (spent, marts["category_distribution"].select("gmv")),
        "category_pairs": (sizes.select(F.expr("n * (n - 1) / 2")), marts["category_pairs"].select("co_purchase_orders")),
    }
    sides = [
        values.toDF("v").select(F.lit(name).alias("check_name"), F.lit(side).alias("side"), F.col("v").cast("double"))
        for name, both in pairs.items()
        for side, values in enumerate(both)
    ]
    names = literal_frame(rfm_rows.sparkSession, [(n,) for n in pairs], "check_name string")

    def total(side: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("v"))), F.lit(0.0))

    totals = reduce(DataFrame.unionByName, sides).groupBy("check_name").agg(
        total(0).alias("left_value"), total(1).alias("right_value")
    )
    left, right = (F.coalesce(f"{side}_value", F.lit(0.0)) for side in ("left", "right"))
    agree = F.abs(left - right) <= 1e-9 * F.greatest(F.abs(left), F.abs(right))
    return names.join(totals, "check_name", "left").select(
        "check_name", left.alias("left_value"), right.alias("right_value"), agree.alias("passed")
    )


def publish_marts(
    spark: SparkSession, location: str, target: str | None = None, parallelism: int = 3
) -> DataFrame:
    """Rebuild the nine marts together and show them to readers in one step if they agree.

    The marts are built in a folder of their own below the path ``target`` and compared by
    :func:`mart_checks`, whose rows are returned. Only if all checks pass does the folder become the one that
    :func:`published_marts` names. A failed check or a stopped run leaves readers with the old nine.
    """
    target = target or shop_path(spark, location, "published")
    snapshot = new_snapshot(spark, target)
    _build(spark, location, snapshot, None, parallelism, write_report)
    marts = {name: read_mart(spark, mart_target(snapshot, name)) for name in MART_NAMES}
    checks = mart_checks(marts).collect()
    if all(row["passed"] for row in checks):
        show_snapshot(spark, snapshot)
    else:
        log.error("not published, as the marts disagree: %s", [row for row in checks if not row["passed"]])
    schema = "check_name string, left_value double, right_value double, passed boolean"
    return literal_frame(spark, [tuple(row) for row in checks], schema)


def published_marts(spark: SparkSession, target: str) -> str:
    """The folder of the nine marts last published below ``target``, for jobs that read saved marts."""
    found = latest_snapshot(spark, target)
    if found is None:
        raise FileNotFoundError(f"no marts were published at {target}")
    return found

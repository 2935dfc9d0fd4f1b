"""Overview marts (buyers and GMV per country, per category, per month) and their reports.

The top lists take ``mart``, where the saved distribution lies; without it they build it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reports, staging
from shoplens.plans.inputs import buyer_months, sales, users
from shoplens.session import shop_path
from shoplens.sources.files import export_csv, read_csv
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import read_source


def country_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Buyers and GMV per raw country (not written)."""
    return reports.country_distribution(
        staging.buyer_spend(sales(spark, location), users(spark, location))
    )


def build_country_distribution_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write buyers and GMV per raw country as ``country_distribution``."""
    target = target or shop_path(spark, location, "marts", "country_distribution")
    write_mart(country_distribution(spark, location), target)
    return read_mart(spark, target)


def category_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Buyers and GMV per raw category (not written)."""
    return reports.category_distribution(
        staging.buyer_spend(sales(spark, location), users(spark, location), "category")
    )


def build_category_distribution_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write buyers and GMV per raw category as ``category_distribution``."""
    target = target or shop_path(spark, location, "marts", "category_distribution")
    write_mart(category_distribution(spark, location), target)
    return read_mart(spark, target)


def monthly_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Distinct buyers per calendar month (not written)."""
    return reports.monthly_active_users(buyer_months(spark, location))


def build_monthly_active_users_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write distinct buyers per calendar month as ``monthly_active_users``."""
    target = target or shop_path(spark, location, "marts", "monthly_active_users")
    write_mart(monthly_active_users(spark, location), target)
    return read_mart(spark, target)


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Buyers, orders and revenue per calendar month."""
    return reports.revenue_by_month(sales(spark, location), users(spark, location))


def canonical_countries(spark: SparkSession, location: str) -> DataFrame:
    """Canonical country name per registered user."""
    return reports.canonical_countries(read_source(spark, location, "shop_users"))


def export_country_gmv_map(
    spark: SparkSession, location: str, path: str | None = None
) -> DataFrame:
    """Write buyers and GMV per canonical country (by buyers descending) as one CSV file."""
    path = path or shop_path(spark, location, "exports", "country_gmv_map")
    rows = reports.country_gmv_map(country_distribution(spark, location))
    export_csv(rows, path, single_file=True)
    return read_csv(spark, path, rows.schema)


def top_countrys_plus_other(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Top nine countries by buyers, the rest summed into one "other" row."""
    rows = read_mart(spark, mart) if mart else country_distribution(spark, location)
    return reports.top_n_plus_other(rows, "country")


def top_categorys_plus_other(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Top nine categories by buyers, the rest summed into one "other" row."""
    rows = read_mart(spark, mart) if mart else category_distribution(spark, location)
    return reports.top_n_plus_other(rows, "category")

"""Shared inputs of the jobs: raw tables from a location, sales, valid lines, bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import staging
from shoplens.sources.tables import read_source


def users(spark: SparkSession, location: str) -> DataFrame:
    """Registered users of the shop stored at ``location``."""
    return read_source(spark, location, "shop_users")


def sales(spark: SparkSession, location: str, remove_repeats: bool = True) -> DataFrame:
    """Lines that count as sales, not yet matched with users: the start of results per buyer."""
    return staging.sale_lines(
        read_source(spark, location, "order_items"),
        read_source(spark, location, "products"),
        remove_repeats,
    )


def buyer_months(spark: SparkSession, location: str) -> DataFrame:
    """First sale of every buyer in each month; repeated lines cannot change it."""
    return staging.buyer_months(
        sales(spark, location, remove_repeats=False), users(spark, location)
    )


def valid_lines(spark: SparkSession, location: str) -> DataFrame:
    """Valid enriched order lines of the shop stored at ``location``."""
    return staging.valid_order_lines(
        read_source(spark, location, "order_items"),
        read_source(spark, location, "products"),
        read_source(spark, location, "shop_users"),
    )


def valid_lines_with_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Valid enriched order lines with exact repeats kept, for set-based results only."""
    return staging.valid_order_lines(
        read_source(spark, location, "order_items"),
        read_source(spark, location, "products"),
        read_source(spark, location, "shop_users"),
        remove_repeats=False,
    )


def enriched_lines(spark: SparkSession, location: str) -> DataFrame:
    """All enriched order lines (cancelled ones included)."""
    return staging.enrich_order_lines(
        read_source(spark, location, "order_items"),
        read_source(spark, location, "products"),
        read_source(spark, location, "shop_users"),
    )


def cutoff_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Latest valid sale and churn cutoff, in one pass over the raw lines."""
    return staging.latest_sale_bounds(
        sales(spark, location, remove_repeats=False), users(spark, location)
    )

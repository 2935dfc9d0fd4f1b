"""Approximate report jobs for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approx
from shoplens.plans.inputs import valid_lines, valid_lines_with_repeats
from shoplens.plans.rfm import rfm_metrics
from shoplens.sources.tables import read_source


def approx_monthly_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buyers per month (repeated lines cannot change a distinct count)."""
    return approx.approx_monthly_active_users(valid_lines_with_repeats(spark, location))


def approx_country_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buyers with exact revenue per raw country."""
    return approx.approx_country_distribution(valid_lines(spark, location))


def approx_distinct_sessions_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct sessions and visitors per traffic source and browser."""
    return approx.approx_distinct_sessions_by_channel(read_source(spark, location, "web_events"))


def approx_rfm_score_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quintile boundaries of recency, frequency and monetary value."""
    return approx.approx_score_bounds(rfm_metrics(spark, location))

"""Funnel jobs over the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import funnel
from shoplens.session import shop_path
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import read_source


def _events(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "web_events")


def session_flags(spark: SparkSession, location: str) -> DataFrame:
    """Per visit (session, source, browser): viewed a product, added to cart, purchased."""
    return funnel.session_flags(_events(spark, location))


def purchase_funnel(spark: SparkSession, location: str, mart: str | None = None) -> DataFrame:
    """Funnel rows per traffic source and browser: those saved at ``mart`` when given, else
    built from the raw events."""
    if mart is not None:
        return read_mart(spark, mart)
    return funnel.purchase_funnel(funnel.session_flags(_events(spark, location)))


def build_purchase_funnel_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the purchase funnel mart and write it as ``purchase_funnel``, replacing it."""
    target = target or shop_path(spark, location, "marts", "purchase_funnel")
    write_mart(purchase_funnel(spark, location), target)
    return read_mart(spark, target)


def funnel_by_source(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Funnel counts summed per traffic source."""
    return funnel.funnel_by_source(purchase_funnel(spark, location, mart))


def funnel_stages(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """The overall funnel as four ordered stages."""
    return funnel.funnel_stages(funnel.funnel_by_source(purchase_funnel(spark, location, mart)))


def top_funnel_channels(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """The twenty source and browser combinations with most sessions."""
    return funnel.top_funnel_channels(purchase_funnel(spark, location, mart))

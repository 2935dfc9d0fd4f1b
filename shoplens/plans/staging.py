"""Staging jobs: load checks, enriched and valid lines, quarantine, order rollup, bounds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import staging
from shoplens.plans.inputs import cutoff_bounds, enriched_lines, sales, users, valid_lines
from shoplens.session import shop_path
from shoplens.sources.marts import read_mart, write_report
from shoplens.sources.tables import read_source, source_table_report

log = logging.getLogger(__name__)


def load_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read the four raw tables with declared schemas (failing on a missing or mistyped
    column) and report stored and distinct row counts per table."""
    return source_table_report(spark, location)


def enrich_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """The staging view: every distinct order line with product and buyer attributes."""
    return enriched_lines(spark, location)


def valid_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Enriched lines that count as sales (status present and not cancelled)."""
    return valid_lines(spark, location)


def quarantine_order_items(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Split distinct raw lines into passing and quarantined outputs; return the quarantine.

    Writes ``<output>/order_items_passing``, ``<output>/order_items_quarantine`` and the
    quarantined line count per reason as ``<output>/quarantine_reasons``.
    """
    output = output or shop_path(spark, location, "quarantine")
    checked = staging.line_checks(
        read_source(spark, location, "order_items"),
        read_source(spark, location, "products"),
        read_source(spark, location, "shop_users"),
    )
    write_report(
        checked.where(F.col("reason").isNull()).drop("reason"), f"{output}/order_items_passing"
    )
    write_report(
        checked.where(F.col("reason").isNotNull()).select(
            "order_item_id", "order_id", "user_id", "reason"
        ),
        f"{output}/order_items_quarantine",
    )
    quarantined = read_mart(spark, f"{output}/order_items_quarantine")
    write_report(
        quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")),
        f"{output}/quarantine_reasons",
    )
    for row in read_mart(spark, f"{output}/quarantine_reasons").collect():
        log.info("quarantined %s lines: %s", row["lines"], row["reason"])
    return quarantined


def order_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Valid lines rolled up to one row per (user, order)."""
    return staging.registered(
        staging.order_rollup(sales(spark, location)), users(spark, location)
    )


def observation_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Latest valid sale and the churn cutoff 90 days before its date."""
    return cutoff_bounds(spark, location)


def dedupe_web_events(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the clickstream without collector retries and return it."""
    target = output or shop_path(spark, location, "web_events_deduped")
    write_report(staging.dedupe_web_events(read_source(spark, location, "web_events")), target)
    return read_mart(spark, target)

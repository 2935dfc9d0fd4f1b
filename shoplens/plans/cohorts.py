"""Cohort jobs: acquisition cohorts, monthly activity and the retention mart.

Cohorts and activity are sets of (buyer, month), so repeated lines cannot change them and the
jobs read the valid lines without removing repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cohorts
from shoplens.plans.inputs import buyer_months, sales, users
from shoplens.session import shop_path
from shoplens.sources.files import export_csv, read_csv
from shoplens.sources.marts import read_mart, write_mart


def first_order_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Each buyer's acquisition cohort: the month of the first valid purchase."""
    return cohorts.first_order_cohorts(buyer_months(spark, location))


def monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Which buyers were active in which calendar months."""
    return cohorts.monthly_activity(buyer_months(spark, location))


def cohort_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Buyers acquired per cohort month."""
    return cohorts.cohort_sizes(cohorts.first_order_cohorts(buyer_months(spark, location)))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Cohort retention rows (not written)."""
    return cohorts.cohort_retention(buyer_months(spark, location))


def build_cohort_retention_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the cohort retention mart and write it as ``cohort_retention``, replacing it."""
    target = target or shop_path(spark, location, "marts", "cohort_retention")
    write_mart(cohort_retention(spark, location), target)
    return read_mart(spark, target)


def cohort_retention_by_traffic_source(spark: SparkSession, location: str) -> DataFrame:
    """Cohort retention split by the buyer's acquisition traffic source."""
    return cohorts.cohort_retention(buyer_months(spark, location), by=["traffic_source"])


def export_cohort_retention_csv(
    spark: SparkSession, location: str, path: str | None = None
) -> DataFrame:
    """Write the retention rows as one CSV file ordered by cohort and offset; return them."""
    path = path or shop_path(spark, location, "exports", "cohort_retention")
    rows = cohort_retention(spark, location).orderBy("cohort_month", "months_since_signup")
    export_csv(rows, path, single_file=True)
    return read_csv(spark, path, rows.schema)


def cohort_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Retention as a table: one row per cohort month, one column per month offset."""
    return cohorts.cohort_matrix(cohort_retention(spark, location))


def first_order_conversion(spark: SparkSession, location: str) -> DataFrame:
    """How many sign-ups of each month and traffic source became buyers, and how fast."""
    lines = sales(spark, location, remove_repeats=False)
    return cohorts.first_order_conversion(lines, users(spark, location))

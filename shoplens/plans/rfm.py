"""RFM jobs: metrics, scores, the segment mart and the reports built on it.

Reports take ``mart``, where a saved RFM mart lies (a path or table name); without it they build
the mart from the raw tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reports, rfm
from shoplens.plans.inputs import cutoff_bounds, sales, users
from shoplens.session import shop_path
from shoplens.sources.files import export_csv, read_csv
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import read_source


def _metrics(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_metrics(
        sales(spark, location), cutoff_bounds(spark, location), users(spark, location)
    )


def rfm_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Per-buyer recency, frequency, monetary value, tenure and return rate."""
    return _metrics(spark, location)


def rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quintile scores of recency, frequency and monetary value, 5 being best."""
    scored = rfm.rfm_scores(_metrics(spark, location))
    return scored.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
    )


def rfm_mart(spark: SparkSession, location: str, mart: str | None = None) -> DataFrame:
    """The RFM mart rows: those saved at ``mart`` when given, else built from the raw tables."""
    if mart is not None:
        return read_mart(spark, mart)
    return rfm.rfm_user_features(
        sales(spark, location), cutoff_bounds(spark, location), users(spark, location)
    )


def build_rfm_mart(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Build the RFM mart and write it as ``rfm_user_features``, replacing it whole."""
    target = target or shop_path(spark, location, "marts", "rfm_user_features")
    write_mart(rfm_mart(spark, location), target)
    return read_mart(spark, target)


def segment_summary(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Users, share, revenue and mean return rate for all five segments in display order."""
    return reports.segment_summary(rfm_mart(spark, location, mart))


def overview_kpis(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Headline buyers, revenue, order value and return rate."""
    return reports.overview_kpis(rfm_mart(spark, location, mart))


def rfm_quadrants(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Buyers split at the median frequency and median monetary value."""
    return reports.rfm_quadrants(rfm_mart(spark, location, mart))


def _rfm_detail(
    spark: SparkSession, location: str, country: str | None, mart: str | None
) -> DataFrame:
    return reports.rfm_user_detail(
        rfm_mart(spark, location, mart), read_source(spark, location, "shop_users"), country
    )


def export_rfm_user_detail(
    spark: SparkSession,
    location: str,
    path: str | None = None,
    country: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Per-buyer RFM rows with canonical country, optionally one country, written as CSV."""
    path = path or shop_path(spark, location, "exports", "rfm_user_detail")
    detail = _rfm_detail(spark, location, country, mart)
    export_csv(detail, path)
    return read_csv(spark, path, detail.schema)


def segment_revenue_by_country(
    spark: SparkSession, location: str, mart: str | None = None
) -> DataFrame:
    """Buyers and revenue per canonical country and RFM segment."""
    return reports.segment_revenue_by_country(_rfm_detail(spark, location, None, mart))


def rfm_segment_migration(spark: SparkSession, location: str) -> DataFrame:
    """How buyers moved between segments since the churn cutoff, new buyers included."""
    return rfm.segment_migration(
        sales(spark, location), cutoff_bounds(spark, location), users(spark, location)
    )

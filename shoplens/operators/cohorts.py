"""Cohort retention: buyers grouped by the month of their first valid purchase.

``months_since_signup`` counts whole calendar months from the first order (not signup).
Months without activity have no row, and buyers may come back after gaps. The cohort of each
buyer comes from a window over that buyer's distinct active months (at most one row per month,
so even the busiest buyer is a small partition), which avoids a separate join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import days_between, utc_date, utc_month


def first_order_cohorts(lines: DataFrame) -> DataFrame:
    """Per buyer, the first day of the UTC month of the earliest valid line."""
    return lines.groupBy("user_id").agg(
        utc_month(F.min("order_created_at")).alias("cohort_month")
    )


def monthly_activity(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(user_id, activity_month)`` pairs (plus per-buyer ``extra`` columns)."""
    return lines.select(
        "user_id", *extra, utc_month("order_created_at").alias("activity_month")
    ).distinct()


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Buyers per cohort month."""
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))


def cohort_retention(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Active buyers per (``by``..., cohort month, month offset) over the cohort size.

    ``by`` names per-buyer attributes of the lines (such as ``traffic_source``) that split the
    cohorts further. Offset 0 holds every buyer of the cohort, so it gives the cohort size.
    """
    by = list(by)
    activity = monthly_activity(lines, by)
    per_buyer = Window.partitionBy("user_id", *by)
    with_cohort = activity.withColumn("cohort_month", F.min("activity_month").over(per_buyer))
    offsets = with_cohort.select(
        *by,
        "cohort_month",
        F.months_between("activity_month", "cohort_month").cast("bigint").alias(
            "months_since_signup"
        ),
    )
    counts = offsets.groupBy(*by, "cohort_month", "months_since_signup").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    per_cohort = Window.partitionBy(*by, "cohort_month")
    sized = counts.withColumn(
        "cohort_users",
        F.max(
            F.when(F.col("months_since_signup") == 0, F.col("active_users"))
        ).over(per_cohort),
    )
    return sized.select(
        *by,
        "cohort_month",
        "months_since_signup",
        "active_users",
        F.col("cohort_users").cast("bigint"),
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention_rate"),
    )


def cohort_matrix(retention: DataFrame, offsets: Sequence[int] | None = None) -> DataFrame:
    """One row per cohort month, one column per month offset holding the retention rate.

    Columns run from offset 0 to the largest offset (or ``offsets`` when given); cells without
    active buyers are null.
    """
    if offsets is None:
        largest = retention.agg(F.max("months_since_signup")).first()[0]
        offsets = range(0, (largest or 0) + 1)
    return (
        retention.groupBy("cohort_month")
        .pivot("months_since_signup", list(offsets))
        .agg(F.max("retention_rate"))
        .orderBy("cohort_month")
    )


def first_order_conversion(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per traffic source and UTC month of sign-up: users, how many of them ever bought, and the
    mean number of days from sign-up to their first order (negative if they ordered before)."""
    first = sales.groupBy("user_id").agg(F.min("order_created_at").alias("first_order"))
    signups = users.select(
        F.col("id").alias("user_id"),
        "traffic_source",
        utc_month("created_at").alias("signup_month"),
        utc_date("created_at").alias("signup_day"),
    )
    waited = days_between(utc_date("first_order"), F.col("signup_day"))
    return (
        signups.join(first, "user_id", "left")
        .groupBy("traffic_source", "signup_month")
        .agg(
            F.count(F.lit(1)).alias("signups"),
            F.count("first_order").alias("buyers"),
            (F.count("first_order") / F.count(F.lit(1))).alias("conversion_rate"),
            F.avg(waited).alias("avg_days_to_first_order"),
        )
    )

"""Purchase funnel over clickstream sessions.

Steps are independent flags (a purchase without a cart still counts), so a step rate can
exceed 1. A session seen with two browsers or sources counts once per combination. Flags are
``bool_or`` aggregates, which are idempotent, so collector retries need no removal and the
crawler session that holds a tenth of all events is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Event types marking the three funnel steps (compared exactly: case and spaces matter).
FUNNEL_STEPS = (("viewed_product", "product"), ("added_to_cart", "cart"), ("purchased", "purchase"))

FUNNEL_COLUMNS = (
    "traffic_source",
    "browser",
    "sessions",
    "sessions_viewed_product",
    "sessions_added_to_cart",
    "sessions_purchased",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "overall_conversion_rate",
)


def session_flags(
    events: DataFrame, steps: tuple[tuple[str, str], ...] = FUNNEL_STEPS
) -> DataFrame:
    """One row per ``(session_id, traffic_source, browser)`` with a flag per funnel step.

    ``steps`` pairs each flag column with the event type that sets it.
    """
    return events.groupBy("session_id", "traffic_source", "browser").agg(
        *[
            F.coalesce(F.bool_or(F.col("event_type") == F.lit(event)), F.lit(False)).alias(flag)
            for flag, event in steps
        ]
    )


def purchase_funnel(flags: DataFrame, by: Sequence[str] = ("traffic_source", "browser")) -> DataFrame:
    """Sessions and step counts per ``by`` group, with step rates (null on a zero base)."""
    counts = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed_product").alias("sessions_viewed_product"),
        F.count_if("added_to_cart").alias("sessions_added_to_cart"),
        F.count_if("purchased").alias("sessions_purchased"),
    )
    return with_funnel_rates(counts, by)


def with_funnel_rates(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the three step rates to funnel counts."""

    def rate(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return counts.select(
        *by,
        F.col("sessions").cast("bigint"),
        F.col("sessions_viewed_product").cast("bigint"),
        F.col("sessions_added_to_cart").cast("bigint"),
        F.col("sessions_purchased").cast("bigint"),
        rate("sessions_added_to_cart", "sessions_viewed_product").alias("view_to_cart_rate"),
        rate("sessions_purchased", "sessions_added_to_cart").alias("cart_to_purchase_rate"),
        rate("sessions_purchased", "sessions").alias("overall_conversion_rate"),
    )


def funnel_by_source(funnel: DataFrame) -> DataFrame:
    """The four counts summed per (non-null) traffic source."""
    return (
        funnel.where(F.col("traffic_source").isNotNull())
        .groupBy("traffic_source")
        .agg(
            *[
                F.sum(c).cast("bigint").alias(c)
                for c in ("sessions", "sessions_viewed_product", "sessions_added_to_cart",
                          "sessions_purchased")
            ]
        )
    )


def funnel_stages(by_source: DataFrame) -> DataFrame:
    """Grand totals as four ordered ``(stage_order, stage, sessions)`` rows."""
    totals = by_source.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("sessions", "sessions_viewed_product", "sessions_added_to_cart",
                      "sessions_purchased")
        ]
    )
    def stage(order: int, name: str, col: str):
        return F.struct(
            F.lit(order).cast("bigint").alias("stage_order"),
            F.lit(name).alias("stage"),
            F.col(col).alias("sessions"),
        )

    stages = F.array(
        stage(1, "sessions", "sessions"),
        stage(2, "viewed_product", "sessions_viewed_product"),
        stage(3, "added_to_cart", "sessions_added_to_cart"),
        stage(4, "purchased", "sessions_purchased"),
    )
    return totals.select(F.inline(stages)).orderBy("stage_order")


def top_funnel_channels(funnel: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` groups with most sessions; ties by source then browser, nulls last."""
    return funnel.orderBy(
        F.col("sessions").desc(),
        F.col("traffic_source").asc_nulls_last(),
        F.col("browser").asc_nulls_last(),
    ).limit(k)

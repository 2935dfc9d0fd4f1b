"""RFM segmentation: per-buyer recency, frequency and monetary value, quintile scores, segments.

Pre-aggregation runs line -> order -> buyer, so the buyer holding a tenth of all lines becomes
one row early (partial aggregation happens before each shuffle). The three quintile scores
need exact global ranks; they come from range-sorted positions (see
:mod:`shoplens.functions.ranking`), never from an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import days_between, utc_date
from shoplens.functions.ranking import ntile_of_position, stacked_positions
from shoplens.operators.staging import observation_bounds, order_rollup, registered

#: Segment labels with their display rank on the dashboard (1 = shown first):
#: high value active, new or promising, general, dormant or low value, high value at risk.
SEGMENT_DISPLAY_ORDER = (
    ("高价值活跃用户", 1),
    ("新用户/潜力用户", 2),
    ("一般用户", 3),
    ("沉睡/低价值用户", 4),
    ("高价值流失预警", 5),
)

HIGH_VALUE_ACTIVE = "高价值活跃用户"
HIGH_VALUE_AT_RISK = "高价值流失预警"
NEW_OR_PROMISING = "新用户/潜力用户"
DORMANT = "沉睡/低价值用户"
GENERAL = "一般用户"


def rfm_metrics(
    lines: DataFrame, bounds: DataFrame | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Per buyer over all valid history: frequency (orders), monetary (spend), recency_days
    (latest order date to the date of ``max_date``), tenure_days (first to latest order date)
    and return_rate (orders with a return / orders).

    ``bounds`` is the one-row frame of :func:`shoplens.operators.staging.observation_bounds`
    (computed from ``lines`` when not given). ``users`` names the registered users when
    ``lines`` may hold others; the check runs on the finished row of each buyer.
    """
    if bounds is None:
        bounds = observation_bounds(lines)
    orders = order_rollup(lines).select(
        "user_id",
        utc_date("order_date").alias("order_day"),
        "order_value",
        "order_has_return",
    )
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").alias("monetary"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
        F.count_if("order_has_return").alias("returning_orders"),
    )
    if users is not None:
        per_user = registered(per_user, users)
    anchored = per_user.crossJoin(F.broadcast(bounds.select(utc_date("max_date").alias("max_day"))))
    return anchored.select(
        "user_id",
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
        days_between(F.col("max_day"), F.col("last_day")).alias("recency_days"),
        days_between(F.col("last_day"), F.col("first_day")).alias("tenure_days"),
        (F.col("returning_orders") / F.col("frequency")).cast("double").alias("return_rate"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` (1..tiles, higher is better) and ``rfm_total``.

    Users are cut into equal tiles (the first ``N mod tiles`` one larger) after sorting by
    recency descending, frequency ascending and monetary (rounded to 6 decimals) ascending;
    ties break by ``user_id`` so scores are reproducible.
    """
    ranked, n_rows = stacked_positions(
        metrics,
        "user_id",
        {
            "_r_pos": -F.col("recency_days"),
            "_f_pos": F.col("frequency"),
            "_m_pos": F.round(F.col("monetary"), 6),
        },
    )
    n = F.lit(n_rows)
    scored = ranked.select(
        "*",
        ntile_of_position(F.col("_r_pos"), n, tiles).alias("r_score"),
        ntile_of_position(F.col("_f_pos"), n, tiles).alias("f_score"),
        ntile_of_position(F.col("_m_pos"), n, tiles).alias("m_score"),
    )
    return scored.select(
        *[c for c in metrics.columns],
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
    )


def rfm_segment(r: str = "r_score", f: str = "f_score", m: str = "m_score"):
    """The first matching segment rule for scores ``r``, ``f``, ``m``."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(HIGH_VALUE_ACTIVE))
        .when((r <= 2) & (f >= 4) & (m >= 4), F.lit(HIGH_VALUE_AT_RISK))
        .when((r >= 4) & (f <= 2), F.lit(NEW_OR_PROMISING))
        .when((r <= 2) & (f <= 2), F.lit(DORMANT))
        .otherwise(F.lit(GENERAL))
    )


def rfm_user_features(
    lines: DataFrame, bounds: DataFrame | None = None, users: DataFrame | None = None
) -> DataFrame:
    """The RFM mart: metrics, scores and segment per buyer (see :func:`rfm_metrics`)."""
    scored = rfm_scores(rfm_metrics(lines, bounds, users))
    return scored.select(
        "user_id",
        "frequency",
        "monetary",
        "recency_days",
        "tenure_days",
        "return_rate",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
        rfm_segment().alias("user_segment"),
    )


def segment_migration(sales: DataFrame, bounds: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers by their segment at the cutoff and their segment now, with the share of the former.

    The earlier segments are those of a shop that knew only the sales before the cutoff; buyers
    without such sales have a null ``previous_segment``, which is a group of its own.
    """
    cutoff = F.broadcast(bounds.select("cutoff"))
    history = sales.crossJoin(cutoff).where(utc_date("order_created_at") < F.col("cutoff"))
    midnight = F.timestamp_seconds(F.unix_date("cutoff").cast("bigint") * 86_400)
    before = rfm_user_features(history, bounds.select(midnight.alias("max_date")), users)
    before = before.select("user_id", F.col("user_segment").alias("previous_segment"))
    now = rfm_user_features(sales, bounds, users)
    now = now.select("user_id", F.col("user_segment").alias("current_segment"))
    moves = (
        now.join(before, "user_id", "left")
        .groupBy("previous_segment", "current_segment")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    started = F.sum("users").over(Window.partitionBy("previous_segment"))
    return moves.withColumn("share", F.col("users") / started)

"""Approximate counterparts of the exact reports, for histories too large to count exactly.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) with 2^14 buckets,
a relative standard error of about 0.8%, so large counts stay well within 5% while only
compact, mergeable sketches are shuffled instead of keys. (Spark's older HLL++ aggregate
carries its 16k registers through every row update and is far slower at the same accuracy.)
Quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``, which always returns an observed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_month

#: log2 of the number of HLL buckets of the distinct-count sketches (about 0.8% error).
SKETCH_LG_K = 14
#: Accuracy parameter of the quantile sketch: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
#: Quintile boundaries reported for each RFM measure.
QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)


def approx_distinct_by(
    df: DataFrame,
    keys: list[str],
    counted: dict[str, str],
    extra: dict | None = None,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Per group of ``keys``: for each ``{output: column}`` in ``counted`` the number of
    distinct non-null values, estimated by sketch, plus the ``extra`` aggregate expressions. Null keys form their own groups."""
    extra = extra or {}
    return df.groupBy(*keys).agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint").alias(out)
            for out, col in counted.items()
        ],
        *[expr.alias(out) for out, expr in extra.items()],
    )


def approx_monthly_active_users(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers per month with at least one valid line."""
    monthly = lines.select(utc_month("order_created_at").alias("month"), "user_id")
    return approx_distinct_by(monthly, ["month"], {"active_users": "user_id"}, lg_k=lg_k)


def approx_country_distribution(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers and exact GMV per raw country (null included)."""
    return approx_distinct_by(
        lines, ["country"], {"users": "user_id"},
        {"gmv": F.sum("sale_price").cast("double")}, lg_k=lg_k,
    )


def approx_distinct_sessions_by_channel(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per traffic source and browser: estimated distinct sessions and signed-in visitors, and
    the exact number of distinct events (collector retries counted once)."""
    # Retries repeat whole rows, so distinct rows over the needed columns are distinct events.
    distinct_events = events.select(
        "traffic_source", "browser", "session_id", "user_id", "id"
    ).distinct()
    return approx_distinct_by(
        distinct_events, ["traffic_source", "browser"],
        {"sessions": "session_id", "users": "user_id"},
        {"events": F.count(F.lit(1)).cast("bigint")}, lg_k=lg_k,
    )


def approx_score_bounds(
    metrics: DataFrame,
    measures=("recency_days", "frequency", "monetary"),
    probs=QUINTILE_PROBS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of each measure: one ``(measure, q, value)`` row per pair."""
    sketches = metrics.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), list(probs), accuracy).alias(m)
            for m in measures
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(float(p)).alias("q"),
                     F.col(m)[i].alias("value"))
            for m in measures
            for i, p in enumerate(probs)
        ]
    )
    return sketches.select(F.inline(rows))

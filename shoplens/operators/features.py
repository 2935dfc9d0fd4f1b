"""Time-split churn and spend features.

Lines dated before the cutoff (see :func:`shoplens.operators.staging.observation_bounds`) are
history; lines on or after it are the 91-date label window. A single pass rolls lines up to
``(user, order, side)`` and then to users, producing the history features, the future spend
and the churn label together; only the finished row of a buyer meets the user table. Returns
count whenever ``returned_at`` is set, even after the cutoff. The features are true values by
default; ``line_weighted=True`` multiplies ``monetary`` and ``return_rate`` by the user's number
of history lines, which reproduces figures computed through a user-level fan-out join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import days_between, utc_date
from shoplens.operators.staging import observation_bounds

#: Profile attributes of a user, taken from the buyer's registration row.
PROFILE_COLUMNS = ("country", "gender", "age", "traffic_source")

#: The eleven model inputs: eight numeric, then three categorical.
NUMERIC_FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "recency_days",
    "tenure_days",
    "avg_categories_per_order",
    "return_rate",
    "age",
)
CATEGORICAL_FEATURES = ("country", "gender", "traffic_source")
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

FEATURE_COLUMNS = (
    "user_id",
    "country",
    "gender",
    "age",
    "traffic_source",
    "frequency",
    "monetary",
    "avg_order_value",
    "recency_days",
    "tenure_days",
    "avg_categories_per_order",
    "return_rate",
)
MART_COLUMNS = FEATURE_COLUMNS + ("clv_next_90d", "churned_next_90d")


def _with_cutoff(lines: DataFrame, bounds: DataFrame | None) -> DataFrame:
    if bounds is None:
        bounds = observation_bounds(lines)
    return lines.crossJoin(F.broadcast(bounds.select("cutoff")))


def split_at_cutoff(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Each valid line labelled ``history`` (date before the cutoff) or ``future``."""
    tagged = _with_cutoff(lines, bounds)
    side = F.when(utc_date("order_created_at") < F.col("cutoff"), F.lit("history")).otherwise(
        F.lit("future")
    )
    return tagged.select("order_item_id", "user_id", "order_id", side.alias("side"))


def future_spend(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Spend per user over lines dated on or after the cutoff (users with such lines only)."""
    tagged = _with_cutoff(lines, bounds)
    future = tagged.where(utc_date("order_created_at") >= F.col("cutoff"))
    return future.groupBy("user_id").agg(F.sum("sale_price").cast("double").alias("clv_next_90d"))


def churn_clv_features(
    lines: DataFrame,
    users: DataFrame,
    bounds: DataFrame | None = None,
    line_weighted: bool = False,
) -> DataFrame:
    """The model mart: history features per user with ``clv_next_90d`` (0 without future
    lines) and ``churned_next_90d`` (1 without future lines).

    Users with no history line (first seen on or after the cutoff) are absent, and so are
    buyers without a row in ``users``, which gives the profile attributes.
    """
    if bounds is None:
        bounds = observation_bounds(lines)
    tagged = lines.crossJoin(F.broadcast(bounds.select("cutoff"))).withColumn(
        "is_history", utc_date("order_created_at") < F.col("cutoff")
    )
    orders = tagged.groupBy("user_id", "order_id", "is_history").agg(
        F.min("order_created_at").alias("order_date"),
        F.sum("sale_price").alias("order_value"),
        F.bool_or(F.col("returned_at").isNotNull()).alias("has_return"),
        F.count_distinct("category").alias("n_categories"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    hist = F.col("is_history")
    order_day = utc_date("order_date")
    per_user = orders.groupBy("user_id").agg(
        F.count_if(hist).alias("frequency"),
        F.sum(F.when(hist, F.col("order_value"))).alias("monetary"),
        F.avg(F.when(hist, F.col("order_value"))).alias("avg_order_value"),
        F.min(F.when(hist, order_day)).alias("first_day"),
        F.max(F.when(hist, order_day)).alias("last_day"),
        F.avg(F.when(hist, F.col("n_categories"))).alias("avg_categories_per_order"),
        F.count_if(hist & F.col("has_return")).alias("returning_orders"),
        F.sum(F.when(hist, F.col("n_lines"))).alias("history_lines"),
        F.count_if(~hist).alias("future_orders"),
        F.sum(F.when(~hist, F.col("order_value"))).alias("future_value"),
    ).where(F.col("frequency") >= 1)
    weight = F.col("history_lines") if line_weighted else F.lit(1)
    profiles = users.select(F.col("id").alias("user_id"), *PROFILE_COLUMNS)
    anchored = per_user.join(profiles, "user_id").crossJoin(F.broadcast(bounds.select("cutoff")))
    return anchored.select(
        "user_id",
        "country",
        "gender",
        F.col("age").cast("bigint"),
        "traffic_source",
        F.col("frequency").cast("bigint"),
        (F.col("monetary") * weight).cast("double").alias("monetary"),
        F.col("avg_order_value").cast("double"),
        days_between(F.col("cutoff"), F.col("last_day")).alias("recency_days"),
        days_between(F.col("last_day"), F.col("first_day")).alias("tenure_days"),
        F.col("avg_categories_per_order").cast("double"),
        (F.col("returning_orders") / F.col("frequency") * weight).cast("double").alias(
            "return_rate"
        ),
        F.when(F.col("future_orders") > 0, F.col("future_value"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("clv_next_90d"),
        F.when(F.col("future_orders") > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias(
            "churned_next_90d"
        ),
    )


def customer_features(
    lines: DataFrame, users: DataFrame, bounds: DataFrame | None = None
) -> DataFrame:
    """History features and profile attributes per user with at least one history line."""
    return churn_clv_features(lines, users, bounds).select(*FEATURE_COLUMNS)


def complete_features(features: DataFrame) -> DataFrame:
    """Feature rows where none of the eleven model inputs is null."""
    return features.dropna(subset=list(MODEL_INPUTS))


def browsing_features(events: DataFrame, customers: DataFrame, bounds: DataFrame) -> DataFrame:
    """What each of the ``customers`` did on the site before the cutoff, signed in.

    A cart is abandoned if its session has no purchase, in whatever order. Events are rolled up
    per session first. Customers without events have zero counts and no last visit.
    """
    # retries repeat whole rows, so distinct rows over the needed columns are distinct events
    signed_in = events.where("user_id IS NOT NULL").select(
        "id", "user_id", "session_id", "event_type", "created_at"
    )
    days_ago = days_between(F.col("cutoff"), utc_date("created_at"))
    known = signed_in.distinct().crossJoin(F.broadcast(bounds.select("cutoff")))
    known = known.withColumn("days_ago", days_ago).where("days_ago > 0")
    sessions = known.groupBy("user_id", "session_id").agg(
        F.count_if(F.col("event_type") == "product").alias("views"),
        (F.count_if(F.col("event_type") == "cart") > 0).alias("cart"),
        (F.count_if(F.col("event_type") == "purchase") > 0).alias("purchase"),
        F.min("days_ago").alias("days_ago"),
    )
    visits = sessions.groupBy("user_id").agg(
        F.count("session_id").alias("sessions"),
        F.sum("views").alias("product_views"),
        F.count_if(F.col("cart") & ~F.col("purchase")).alias("abandoned_carts"),
        F.min("days_ago").alias("days_since_last_visit"),
    )
    counts = ["sessions", "product_views", "abandoned_carts"]
    return customers.select("user_id").join(visits, "user_id", "left").fillna(0, counts)

"""Staging: order lines enriched with product and buyer attributes, and the order terms.

Collector retries make some ``order_items`` rows exact copies of each other; a line is
identified by its ``id`` (rows sharing an id are copies), so repeats are removed by id. The
validity filter (status present, not exactly ``Cancelled``) is applied before the repeats are
removed, so it reaches the Parquet scan. Dimension joins are plain equi-joins: Spark
broadcasts a side only when its measured size is under the broadcast threshold and otherwise
shuffles both sides.

One buyer holds a tenth of all lines. Results per buyer therefore start from :func:`sale_lines`,
which know nothing of the buyer, and look users up only after the lines are rolled up
(:func:`registered`, :func:`buyer_months`, :func:`buyer_spend`): joined earlier, all lines of that
buyer would meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_date, utc_month

#: Status that makes a line not count as a sale (compared exactly).
CANCELLED_STATUS = "Cancelled"

#: Columns of the enriched order lines, in order.
ENRICHED_COLUMNS = (
    "order_item_id",
    "order_id",
    "user_id",
    "product_id",
    "order_item_status",
    "order_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "sale_price",
    "category",
    "department",
    "brand",
    "product_cost",
    "retail_price",
    "country",
    "state",
    "city",
    "age",
    "gender",
    "traffic_source",
    "user_signup_at",
)


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with exact repeats kept once (repeats share the line id).

    The status (the one text column) is part of the key: copies share it anyway, and keeping
    it out of the aggregation buffer lets Spark use a hash aggregate instead of a sort-based
    one. Other columns still prune away when a job does not need them.
    """
    return order_items.dropDuplicates(["id", "status"])


def is_valid_status(status: Column, excluded: tuple[str, ...] = (CANCELLED_STATUS,)) -> Column:
    """True when a line counts as a sale: status present and not one of ``excluded``."""
    return status.isNotNull() & ~status.isin(*excluded)


def enrich_order_lines(
    order_items: DataFrame, products: DataFrame, users: DataFrame, remove_repeats: bool = True
) -> DataFrame:
    """Each distinct order line joined to its product and buyer, as the 22 enriched columns.

    Lines whose product or buyer is unknown are dropped; cancelled lines stay.
    ``remove_repeats=False`` keeps exact repeats: results built only from sets, minimums or
    maximums (distinct buyers per month, cohorts, baskets) are the same either way, and
    skipping the removal saves a full shuffle of the order lines.
    """
    lines = (distinct_lines(order_items) if remove_repeats else order_items).alias("l")
    prod = products.select(
        F.col("id").alias("p_id"),
        "category",
        "department",
        "brand",
        F.col("cost").alias("product_cost"),
        "retail_price",
    )
    buyer = users.select(
        F.col("id").alias("u_id"),
        "country",
        "state",
        "city",
        "age",
        "gender",
        F.col("traffic_source"),
        F.col("created_at").alias("user_signup_at"),
    )
    joined = lines.join(prod, F.col("l.product_id") == F.col("p_id"), "inner").join(
        buyer, F.col("l.user_id") == F.col("u_id"), "inner"
    )
    return joined.select(
        F.col("l.id").alias("order_item_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("l.user_id").alias("user_id"),
        F.col("l.product_id").alias("product_id"),
        F.col("l.status").alias("order_item_status"),
        F.col("l.created_at").alias("order_created_at"),
        F.col("l.shipped_at").alias("shipped_at"),
        F.col("l.delivered_at").alias("delivered_at"),
        F.col("l.returned_at").alias("returned_at"),
        F.col("l.sale_price").alias("sale_price"),
        "category",
        "department",
        "brand",
        "product_cost",
        "retail_price",
        "country",
        "state",
        "city",
        "age",
        "gender",
        "traffic_source",
        "user_signup_at",
    )


def valid_order_lines(
    order_items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    excluded: tuple[str, ...] = (CANCELLED_STATUS,),
    remove_repeats: bool = True,
) -> DataFrame:
    """Enriched lines that count as sales: status present and not exactly ``Cancelled``.

    ``cancelled`` or ``Cancelled `` (other spellings) are valid, and so are returned lines.
    See :func:`enrich_order_lines` for ``remove_repeats``.
    """
    kept = order_items.where(is_valid_status(F.col("status"), excluded))
    return enrich_order_lines(kept, products, users, remove_repeats)


def sale_lines(
    order_items: DataFrame, products: DataFrame, remove_repeats: bool = True
) -> DataFrame:
    """Lines that count as sales with their product's category, before any look at the buyer.

    Lines of unknown products are dropped; lines of unknown buyers are still there.
    See :func:`enrich_order_lines` for ``remove_repeats``.
    """
    kept = order_items.where(is_valid_status(F.col("status")))
    lines = distinct_lines(kept) if remove_repeats else kept
    categories = products.select(F.col("id").alias("product_id"), "category")
    return lines.join(categories, "product_id").select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "user_id",
        F.col("created_at").alias("order_created_at"),
        "returned_at",
        "sale_price",
        "category",
    )


def registered(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose ``user_id`` is a registered user.

    An inner join (user ids are unique), because Spark moves a semi-join below the roll-up that
    made the rows, back to the single lines.
    """
    return rows.join(users.select(F.col("id").alias("user_id")), "user_id").select(rows.columns)


def buyer_months(sales: DataFrame, users: DataFrame) -> DataFrame:
    """The first sale of every registered buyer in each UTC month, with the traffic source.

    Stands in for the lines wherever only the months matter in which somebody bought.
    """
    first = sales.groupBy("user_id", utc_month("order_created_at").alias("month")).agg(
        F.min("order_created_at").alias("order_created_at")
    )
    buyers = users.select(F.col("id").alias("user_id"), "traffic_source")
    return first.drop("month").join(buyers, "user_id")


def buyer_spend(sales: DataFrame, users: DataFrame, *by: str) -> DataFrame:
    """Summed ``sale_price`` of every registered buyer (and ``by`` column), with the country.

    Stands in for the lines wherever only buyers and revenue are counted.
    """
    spend = sales.groupBy("user_id", *by).agg(F.sum("sale_price").alias("sale_price"))
    return spend.join(users.select(F.col("id").alias("user_id"), "country"), "user_id")


def quarantine_order_items(
    order_items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Distinct raw lines that cannot be used, with the first failing check as ``reason``.

    Checks, in order: ``unknown_product``, ``unknown_user``, ``null_status``. Lines passing
    every check are absent. Returns ``order_item_id, order_id, user_id, reason``.
    """
    checked = line_checks(order_items, products, users)
    return checked.where(F.col("reason").isNotNull()).select(
        "order_item_id", "order_id", "user_id", "reason"
    )


def line_checks(order_items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct raw lines with a ``reason`` column (null when the line passes every check)."""
    lines = distinct_lines(order_items).alias("l")
    known_products = products.select(F.col("id").alias("p_id")).distinct()
    known_users = users.select(F.col("id").alias("u_id")).distinct()
    joined = lines.join(known_products, F.col("l.product_id") == F.col("p_id"), "left").join(
        known_users, F.col("l.user_id") == F.col("u_id"), "left"
    )
    reason = (
        F.when(F.col("p_id").isNull(), F.lit("unknown_product"))
        .when(F.col("u_id").isNull(), F.lit("unknown_user"))
        .when(F.col("l.status").isNull(), F.lit("null_status"))
    )
    return joined.select(
        F.col("l.id").alias("order_item_id"),
        *[F.col(f"l.{c}") for c in order_items.columns if c != "id"],
        reason.alias("reason"),
    )


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per ``(user_id, order_id)`` of valid lines.

    ``order_date`` is the earliest line time (not truncated), ``order_value`` the summed
    price, ``order_has_return`` whether any line has ``returned_at`` set (whatever its status),
    ``categories_in_order`` the distinct non-null categories compared as exact text.
    """
    return lines.groupBy("user_id", "order_id").agg(
        F.min("order_created_at").alias("order_date"),
        F.sum("sale_price").alias("order_value"),
        F.bool_or(F.col("returned_at").isNotNull()).alias("order_has_return"),
        F.count_distinct("category").cast("bigint").alias("categories_in_order"),
    )


def observation_bounds(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """One row: ``max_date`` (latest valid line) and ``cutoff`` = its UTC date minus the horizon.

    Anchored to the data, never to the wall clock. History is ``line date < cutoff``; the
    future window runs from the cutoff through the last date, both included.
    """
    latest = lines.agg(F.max("order_created_at").alias("max_date"))
    return latest.select("max_date", F.date_sub(utc_date("max_date"), horizon_days).alias("cutoff"))


def latest_sale_bounds(sales: DataFrame, users: DataFrame, horizon_days: int = 90) -> DataFrame:
    """:func:`observation_bounds` of :func:`sale_lines`, from the latest sale of each buyer.

    A maximum does not change when a line is repeated, so ``sales`` may hold repeats.
    """
    latest = sales.groupBy("user_id").agg(F.max("order_created_at").alias("order_created_at"))
    return observation_bounds(registered(latest, users), horizon_days)


def dedupe_web_events(web_events: DataFrame) -> DataFrame:
    """Clickstream with collector retries removed: one row per event id, all columns unchanged.

    Retries are rows equal in every column, so this is a whole-row distinct (a hash aggregate
    with no buffer). Late events are kept like any other; text is not normalised.
    """
    return web_events.distinct()

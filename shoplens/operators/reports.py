"""Reporting aggregates behind the dashboard and the chart exports.

Distinct-buyer counts are computed in two explicit levels (first per key and buyer, then per
key), so the hot buyer collapses to one row before the final shuffle. Fixed display lists
(segments, churn groups) are small literal tables that the aggregates are left-joined onto, so
empty groups keep their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import utc_month
from shoplens.functions.ranking import exact_quantiles_many
from shoplens.session import checkpoint_dir
from shoplens.operators.rfm import SEGMENT_DISPLAY_ORDER
from shoplens.operators.staging import registered
from shoplens.functions.literals import literal_frame

#: Countries stored under two spellings, mapped to one canonical name (exact match only).
COUNTRY_ALIASES = {"Brasil": "Brazil", "Deutschland": "Germany"}

#: Label of the row that sums everything outside a top-n list ("other").
OTHER_LABEL = "其他"

#: Churn groups in display order: label, value of ``churned_next_90d``, display order.
CHURN_GROUPS = (("Retained", 0, 1), ("Churned", 1, 2))


def _buyers_and_gmv(lines: DataFrame, key: Column | str, name: str) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    per_buyer = lines.groupBy(key_col.alias(name), "user_id").agg(
        F.sum("sale_price").alias("spend")
    )
    return per_buyer.groupBy(name).agg(
        F.count(F.lit(1)).alias("users"), F.sum("spend").cast("double").alias("gmv")
    )


def country_distribution(lines: DataFrame) -> DataFrame:
    """Distinct buyers and GMV per country as stored (null is its own row)."""
    return _buyers_and_gmv(lines, "country", "country")


def category_distribution(lines: DataFrame) -> DataFrame:
    """Distinct buyers and GMV per category as stored (null is its own row)."""
    return _buyers_and_gmv(lines, "category", "category")


def monthly_active_users(lines: DataFrame) -> DataFrame:
    """Distinct buyers per UTC calendar month holding at least one valid line."""
    pairs = lines.select(utc_month("order_created_at").alias("month"), "user_id").distinct()
    return pairs.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"))


def revenue_by_month(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and GMV per UTC calendar month with at least one sale.

    ``sales`` are rolled up per buyer and month before the look at the registered ``users``; as
    an order has one buyer, its months can be counted there. An order with lines in two months
    counts in both.
    """
    per_buyer = sales.groupBy("user_id", utc_month("order_created_at").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sale_price").alias("gmv")
    )
    return registered(per_buyer, users).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("orders").alias("orders"),
        F.sum("gmv").cast("double").alias("gmv"),
    )


def overview_kpis(rfm: DataFrame) -> DataFrame:
    """One row: users, GMV, order value (GMV / orders) and the unweighted mean return rate."""
    return rfm.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("monetary").cast("double").alias("gmv"),
        (F.sum("monetary") / F.sum("frequency")).cast("double").alias("avg_order_value"),
        F.avg("return_rate").cast("double").alias("avg_return_rate"),
    )


def _segment_table(rfm: DataFrame) -> DataFrame:
    return literal_frame(
        rfm.sparkSession,
        [(label, rank) for label, rank in SEGMENT_DISPLAY_ORDER],
        "user_segment string, display_rank bigint",
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """All five segments in display order with users, user share, GMV and mean return rate.

    A segment without users keeps its row with nulls.
    """
    per_segment = rfm.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("monetary").alias("gmv"),
        F.avg("return_rate").alias("avg_return_rate"),
    )
    total = rfm.agg(F.count(F.lit(1)).alias("all_users"))
    joined = (
        F.broadcast(_segment_table(rfm))
        .join(per_segment, "user_segment", "left")
        .crossJoin(F.broadcast(total))
    )
    return joined.select(
        "display_rank",
        "user_segment",
        F.col("users").cast("bigint"),
        (F.col("users") / F.col("all_users")).cast("double").alias("user_share"),
        F.col("gmv").cast("double"),
        F.col("avg_return_rate").cast("double"),
    ).orderBy("display_rank")


def rfm_quadrants(rfm: DataFrame) -> DataFrame:
    """Users split into high/low at the median frequency and median monetary value.

    Medians are exact (mean of the two middle values for an even count); a value equal to the
    median counts as low.
    """
    checkpoint_dir(rfm.sparkSession)
    rfm = rfm.select("user_id", "frequency", "monetary").checkpoint()
    medians = exact_quantiles_many(rfm, ["frequency", "monetary"], [0.5])
    med_f, med_m = medians["frequency"][0.5], medians["monetary"][0.5]

    def level(col: str, median) -> Column:
        if median is None:
            return F.lit("low")
        return F.when(F.col(col) > F.lit(float(median)), F.lit("high")).otherwise(F.lit("low"))

    leveled = rfm.select(
        "user_id",
        "frequency",
        "monetary",
        level("frequency", med_f).alias("frequency_level"),
        level("monetary", med_m).alias("monetary_level"),
    )
    return leveled.withColumn(
        "quadrant", F.concat_ws("_", "frequency_level", "monetary_level")
    )


def canonical_country(country: Column, aliases: dict[str, str] | None = None) -> Column:
    """Replace exact alias spellings by the canonical name; anything else is unchanged."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    out = None
    for alias, canonical in aliases.items():
        out = (F.when(country == alias, F.lit(canonical)) if out is None
               else out.when(country == alias, F.lit(canonical)))
    return country if out is None else out.otherwise(country)


def canonicalize_values(
    df: DataFrame, column: str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """``df`` with exact alias spellings in ``column`` replaced by their canonical value
    (country aliases by default); other values, null included, are unchanged."""
    return df.withColumn(column, canonical_country(F.col(column), aliases))


def canonical_countries(users: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per user: ``user_id``, ``raw_country`` and canonical ``country``."""
    return users.select(
        F.col("id").alias("user_id"),
        F.col("country").alias("raw_country"),
        canonical_country(F.col("country"), aliases).alias("country"),
    )


def rfm_user_detail(
    rfm: DataFrame,
    users: DataFrame,
    country: str | None = None,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """RFM rows with the buyer's canonical country; ``country`` keeps one country only."""
    countries = canonical_countries(users, aliases).select("user_id", "country")
    detail = rfm.join(countries, "user_id", "left").select(
        "user_id",
        "country",
        "frequency",
        "monetary",
        "recency_days",
        "tenure_days",
        "return_rate",
        "user_segment",
    )
    if country is not None:
        detail = detail.where(F.col("country") == F.lit(country))
    return detail


def segment_revenue_by_country(detail: DataFrame) -> DataFrame:
    """Buyers and revenue per (canonical country, segment), with the share of the country."""
    grouped = detail.groupBy("country", "user_segment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("monetary").cast("double").alias("gmv")
    )
    per_country = Window.partitionBy("country")
    return grouped.select(
        "country",
        "user_segment",
        "users",
        "gmv",
        (F.col("users") / F.sum("users").over(per_country)).cast("double").alias(
            "share_of_country_users"
        ),
    )


def country_gmv_map(countries: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Country distribution re-summed after canonicalisation, null dropped, by users desc."""
    canon = countries.select(
        canonical_country(F.col("country"), aliases).alias("country"), "users", "gmv"
    ).where(F.col("country").isNotNull())
    return (
        canon.groupBy("country")
        .agg(F.sum("users").cast("bigint").alias("users"), F.sum("gmv").cast("double").alias("gmv"))
        .orderBy(F.col("users").desc(), F.col("country"))
    )


def top_n_plus_other(df: DataFrame, dim: str, value: str = "users", n: int = 9) -> DataFrame:
    """The ``n`` rows with the largest ``value`` (ties by ``dim`` ascending, nulls last), then
    one row labelled "other" summing the rest, only if rows remain.

    The "other" row is a plain sum: a buyer counted in several remaining rows counts several
    times.
    """
    order = [F.col(value).desc(), F.col(dim).asc_nulls_last()]
    top = df.select(dim, value).orderBy(*order).limit(n)
    rest = df.select(dim, value).join(
        top.select(F.col(dim).alias("_top_key")),
        F.col(dim).eqNullSafe(F.col("_top_key")),
        "left_anti",
    )
    other = rest.agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias(value)).where(
        F.col("_n") > 0
    )
    other = other.select(F.lit(OTHER_LABEL).alias(dim), F.col(value).cast("bigint").alias(value))
    return top.select(dim, F.col(value).cast("bigint").alias(value)).unionByName(other)


def churn_group_profile(features: DataFrame) -> DataFrame:
    """Retained then churned users: count and mean frequency and monetary value.

    A group without users keeps its row with 0 users and null means.
    """
    groups = literal_frame(
        features.sparkSession,
        [(order, label, value) for label, value, order in CHURN_GROUPS],
        "group_order bigint, churn_group string, churned_next_90d bigint",
    )
    stats = features.groupBy("churned_next_90d").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )
    return (
        F.broadcast(groups)
        .join(stats, "churned_next_90d", "left")
        .select(
            "group_order",
            "churn_group",
            F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
            F.col("avg_frequency").cast("double"),
            F.col("avg_monetary").cast("double"),
        )
        .orderBy("group_order")
    )


def segment_churn_crosstab(rfm: DataFrame, features: DataFrame) -> DataFrame:
    """Churn rate and mean next-90-day spend per RFM segment, over users in both tables."""
    both = rfm.select("user_id", "user_segment").join(
        features.select("user_id", "churned_next_90d", "clv_next_90d"), "user_id"
    )
    return both.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("churned_next_90d").cast("bigint").alias("churned_users"),
        (F.sum("churned_next_90d") / F.count(F.lit(1))).cast("double").alias("churn_rate"),
        F.avg("clv_next_90d").cast("double").alias("mean_clv_next_90d"),
    )


def headline_insights(rfm: DataFrame, features: DataFrame, countries: DataFrame) -> DataFrame:
    """One row: churn rate, lowest and highest segment return rate, mean frequency, and the
    non-null raw country with most buyers (ties by name) with its buyers."""
    churn = features.agg(F.avg("churned_next_90d").cast("double").alias("churn_rate"))
    seg = rfm.groupBy("user_segment").agg(F.avg("return_rate").alias("r"))
    seg_range = seg.agg(
        F.min("r").cast("double").alias("min_segment_return_rate"),
        F.max("r").cast("double").alias("max_segment_return_rate"),
    )
    freq = rfm.agg(F.avg("frequency").cast("double").alias("avg_frequency"))
    top = (
        countries.where(F.col("country").isNotNull())
        .orderBy(F.col("users").desc(), F.col("country"))
        .limit(1)
        .select(F.col("country").alias("top_country"), F.col("users").alias("top_country_users"))
    )
    # All parts are one-row frames; a left join from a one-row frame keeps the row when
    # there is no country.
    anchor = churn.crossJoin(F.broadcast(seg_range)).crossJoin(F.broadcast(freq))
    return anchor.join(F.broadcast(top), F.lit(True), "left").select(
        "churn_rate",
        "min_segment_return_rate",
        "max_segment_return_rate",
        "avg_frequency",
        "top_country",
        F.col("top_country_users").cast("bigint"),
    )


def long_form(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row per row of ``report`` and numeric column outside its ``keys``.

    ``item`` is the row's key as text: the parts joined by ``|``, the items of an array by ``,``.
    It is empty without keys and null if the only key is null.
    """
    kinds = {f.name: f.dataType for f in report.schema}
    parts = [
        F.array_join(k, ",") if isinstance(kinds[k], T.ArrayType) else F.col(k).cast("string")
        for k in keys
    ]
    item = parts[0] if len(parts) == 1 else F.concat_ws("|", *(F.coalesce(p, F.lit("")) for p in parts))
    measures = [c for c, kind in kinds.items() if isinstance(kind, T.NumericType) and c not in keys]
    values = F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures)
    )
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(values))

"""Market-basket analysis over the product categories of each order.

Orders are reduced to their sorted category sets first. Pair counting then works on the
distinct sets with their order counts: the pairs of a set are emitted once per distinct set,
not once per order, so the pair explosion is bounded by the variety of baskets rather than by
order volume. Frequent itemsets come from Spark ML's parallel FP-growth; rules are derived
from the itemsets so that consequents of any size appear.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.literals import literal_frame
from shoplens.operators.staging import registered

#: Rule columns in output order.
RULE_COLUMNS = (
    "antecedents",
    "consequents",
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
)


def order_category_baskets(lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, category)`` pairs of valid lines; null category kept as a value."""
    return lines.select("order_id", "category").distinct()


def order_category_sets(baskets: DataFrame) -> DataFrame:
    """One row per order: its distinct non-null categories, sorted (empty when all are null)."""
    return baskets.groupBy("order_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )


def basket_matrix(baskets: DataFrame) -> DataFrame:
    """One row per order with a non-null category: its categories, distinct and sorted."""
    return order_category_sets(baskets).where(F.size("categories") > 0)


def basket_matrix_wide(matrix: DataFrame, categories: list[str]) -> DataFrame:
    """The one-hot form of :func:`basket_matrix`: one boolean column per given category.

    ``categories`` is the column list (for example the categories of
    :func:`category_order_counts`); it is passed in so the width is known up front.
    """
    return matrix.select(
        "order_id", *[F.array_contains("categories", c).alias(c) for c in categories]
    )


def basket_counts(sets: DataFrame) -> DataFrame:
    """Distinct category sets with the number of orders holding exactly that set."""
    return sets.groupBy("categories").agg(F.count(F.lit(1)).alias("orders"))


def _pairs_of(sorted_items: Column) -> Column:
    """All ``(a, b)`` with ``a`` before ``b`` in a sorted distinct array, as structs."""
    idx = F.sequence(F.lit(0), F.size(sorted_items) - 1)
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(sorted_items, i + 2, F.greatest(F.size(sorted_items) - i - 1, F.lit(0))),
                lambda b: F.struct(
                    F.element_at(sorted_items, i + 1).alias("category_a"), b.alias("category_b")
                ),
            ),
        )
    )


def _pairs_from_sets(per_set: DataFrame) -> DataFrame:
    pairs = per_set.select(F.explode(_pairs_of(F.col("categories"))).alias("p"), "orders")
    return pairs.groupBy(
        F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")
    ).agg(F.sum("orders").cast("bigint").alias("co_purchase_orders"))


def _per_category(per_set: DataFrame) -> DataFrame:
    return (
        per_set.select(F.explode("categories").alias("category"), "orders")
        .groupBy("category")
        .agg(F.sum("orders").cast("bigint").alias("n_orders"))
    )


def _order_total(per_set: DataFrame) -> DataFrame:
    return per_set.agg(F.sum("orders").cast("bigint").alias("total_orders"))


def _counts_from_sets(per_set: DataFrame) -> DataFrame:
    return _per_category(per_set).crossJoin(F.broadcast(_order_total(per_set)))


def category_pairs(baskets: DataFrame) -> DataFrame:
    """Orders holding both categories of each unordered pair (``category_a < category_b``).

    Categories are exact text; pairs never bought together are absent.
    """
    return _pairs_from_sets(basket_counts(order_category_sets(baskets)))


def category_order_counts(baskets: DataFrame) -> DataFrame:
    """Orders per non-null category and the total number of orders (all orders of the mart,
    those whose only category is null included)."""
    return _counts_from_sets(basket_counts(order_category_sets(baskets)))


def category_lift(baskets: DataFrame) -> DataFrame:
    """Pair lift ``co_purchase_orders * N / (n_a * n_b)`` for every co-bought pair.

    Pairs, per-category counts and the order total all come from one table of distinct
    category sets, so the order lines are read and shuffled once.
    """
    per_set = basket_counts(order_category_sets(baskets))
    per_category = _per_category(per_set)
    a = per_category.select(F.col("category").alias("category_a"), F.col("n_orders").alias("n_a"))
    b = per_category.select(F.col("category").alias("category_b"), F.col("n_orders").alias("n_b"))
    joined = (
        _pairs_from_sets(per_set)
        .join(a, "category_a")
        .join(b, "category_b")
        .crossJoin(F.broadcast(_order_total(per_set)))
    )
    lift = (
        F.col("co_purchase_orders").cast("double") * F.col("total_orders").cast("double")
    ) / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))
    return joined.select("category_a", "category_b", "co_purchase_orders", lift.alias("lift"))


def category_affinity_matrix(lift: DataFrame) -> DataFrame:
    """Every lift row in both directions: no diagonal and no zero cells."""
    swapped = lift.select(
        F.col("category_b").alias("category_a"),
        F.col("category_a").alias("category_b"),
        "co_purchase_orders",
        "lift",
    )
    return lift.unionByName(swapped)


def single_category_order_share(matrix: DataFrame) -> DataFrame:
    """One row: orders, orders with exactly one category, and their share."""
    return matrix.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.size("categories") == 1).alias("single_category_orders"),
    ).select(
        F.col("orders").cast("bigint"),
        F.col("single_category_orders").cast("bigint"),
        F.try_divide(F.col("single_category_orders").cast("double"), F.col("orders")).alias("share"),
    )


def min_support_count(n_baskets: int, min_support: float) -> int:
    """Smallest basket count reaching ``min_support`` of ``n_baskets``, decided exactly."""
    from fractions import Fraction

    need = Fraction(str(min_support)) * n_baskets
    return int(-(-need.numerator // need.denominator))


def frequent_itemsets(
    matrix: DataFrame, min_support: float = 0.002, n_baskets: int | None = None
) -> DataFrame:
    """All category sets of any size held by at least ``min_support`` of the baskets.

    Returns ``items`` (sorted), ``size``, ``support_count`` and ``support``. The threshold is
    decided on counts so that rounding cannot flip a borderline set. ``n_baskets`` is the
    number of rows of ``matrix`` when the caller already knows it.
    """
    spark = matrix.sparkSession
    n = matrix.count() if n_baskets is None else n_baskets
    empty = literal_frame(
        spark,
        [], "items array<string>, size bigint, support_count bigint, support double"
    )
    if n == 0:
        return empty
    need = max(min_support_count(n, min_support), 1)
    model = FPGrowth(
        itemsCol="categories", minSupport=(need - 0.5) / n, minConfidence=1.0
    ).fit(matrix.select("categories"))
    found = model.freqItemsets
    return found.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("bigint").alias("size"),
        F.col("freq").cast("bigint").alias("support_count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0
) -> DataFrame:
    """Every split of each itemset (size >= 2) into antecedents -> consequents, kept when
    ``lift >= min_lift`` (decided exactly on counts), with the usual rule measures.

    ``itemsets`` is the output of :func:`frequent_itemsets` over ``n_baskets`` baskets. Every subset of a frequent set is
    frequent, so both sides are found among the itemsets by an equi-join on the sorted array.
    Cost grows as ``2^size`` per itemset.
    """
    n_col = F.lit(n_baskets).cast("bigint")
    multi = itemsets.where(F.col("size") >= 2)
    masks = multi.select(
        "items",
        F.col("support_count").alias("count_ac"),
        F.explode(F.expr("sequence(1L, shiftleft(1L, CAST(size AS INT)) - 2L)")).alias("mask"),
    )
    split = masks.select(
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequents"),
        "count_ac",
    )
    side = itemsets.select("items", "support_count")
    joined = split.join(
        side.select(F.col("items").alias("antecedents"), F.col("support_count").alias("count_a")),
        "antecedents",
    ).join(
        side.select(F.col("items").alias("consequents"), F.col("support_count").alias("count_c")),
        "consequents",
    )
    exact = "decimal(38,0)"
    lift_ok = F.col("count_ac").cast(exact) * n_col.cast(exact) >= F.lit(str(min_lift)).cast(
        "decimal(38,10)"
    ) * F.col("count_a").cast(exact) * F.col("count_c").cast(exact)
    kept = joined.where(lift_ok)
    n = n_col.cast("double")
    s_a = F.col("count_a") / n
    s_c = F.col("count_c") / n
    s_ac = F.col("count_ac") / n
    conf = F.col("count_ac").cast("double") / F.col("count_a")
    measures = kept.select(
        "antecedents",
        "consequents",
        s_a.alias("antecedent_support"),
        s_c.alias("consequent_support"),
        s_ac.alias("support"),
        conf.alias("confidence"),
        (F.col("count_ac").cast("double") * n / (F.col("count_a") * F.col("count_c").cast("double")))
        .alias("lift"),
        (s_ac - s_a * s_c).alias("leverage"),
        F.when(F.col("count_ac") == F.col("count_a"), F.lit(None).cast("double"))
        .otherwise(F.try_divide(1 - s_c, 1 - conf))
        .alias("conviction"),
        F.try_divide(
            s_ac - s_a * s_c, F.greatest(s_ac * (1 - s_a), s_a * (s_c - s_ac))
        ).alias("zhangs_metric"),
        F.try_divide(s_ac, s_a + s_c - s_ac).alias("jaccard"),
        F.try_divide(conf - s_c, 1 - s_c).alias("certainty"),
        ((F.try_divide(s_ac, s_a) + F.try_divide(s_ac, s_c)) / 2).alias("kulczynski"),
    )
    return measures.select(*RULE_COLUMNS)


def _items_text(col: str) -> Column:
    return F.array_join(F.col(col), ",")


def top_rules(rules: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` rules with the highest lift; ties by antecedents then consequents as text."""
    return rules.orderBy(
        F.col("lift").desc(), _items_text("antecedents"), _items_text("consequents")
    ).limit(k)


def strongest_partners(baskets: DataFrame) -> DataFrame:
    """For each category the one it is bought with most above chance, ties by name.

    Lifts of one category rank like ``co_purchase_orders / n_orders`` of the partner, a decimal
    quotient exact for up to three billion orders, while rounded lifts could make up ties.
    """
    pairs = category_affinity_matrix(category_lift(baskets))
    partners = category_order_counts(baskets).select(F.col("category").alias("category_b"), "n_orders")
    strength = F.col("co_purchase_orders").cast("decimal(19,0)") / F.col("n_orders").cast("decimal(19,0)")
    rank = F.struct(-strength, F.col("category_b").alias("partner"), "co_purchase_orders", "lift")
    best = pairs.join(partners, "category_b").groupBy(F.col("category_a").alias("category")).agg(
        F.min(rank).alias("best")
    )
    return best.select("category", "best.partner", "best.co_purchase_orders", "best.lift")


def recommend_categories(
    sales: DataFrame, users: DataFrame, rules: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` categories that rules suggest most strongly to each buyer, best first.

    A rule with one consequent applies to buyers who own all its antecedents and not the
    consequent. Rules meet each distinct set of owned categories once, whatever the number of
    buyers who own it, and through one of the antecedents, so sets and rules without a common
    category are never compared.
    """
    owned = sales.where("category IS NOT NULL").groupBy("user_id").agg(
        F.sort_array(F.collect_set("category")).alias("owned")
    )
    owned = registered(owned, users)
    usable = rules.where(F.size("consequents") == 1).select(
        "antecedents", F.col("antecedents")[0].alias("known"), F.col("consequents")[0].alias("category"), "lift"
    )
    known = owned.select("owned").distinct().select("owned", F.explode("owned").alias("known"))
    applies = (F.size(F.array_except("antecedents", "owned")) == 0) & ~F.array_contains("owned", F.col("category"))
    offers = known.join(usable, "known").where(applies).groupBy("owned", "category").agg(F.max("lift").alias("lift"))
    best = Window.partitionBy("owned").orderBy(F.round("lift", 9).desc(), "category")
    ranked = offers.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= k)
    lists = ranked.groupBy("owned").agg(F.collect_list(F.struct("rank", "category", "lift")).alias("offers"))
    return owned.join(lists, "owned").select("user_id", F.inline("offers"))

"""Market-basket jobs: basket and pair marts, lift, itemsets, rules and the mining job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import baskets
from shoplens.plans.inputs import sales, users, valid_lines_with_repeats
from shoplens.session import checkpoint_dir, shop_path
from shoplens.sources.files import export_csv, read_csv
from shoplens.sources.marts import read_mart, write_mart

log = logging.getLogger(__name__)


def _baskets(spark: SparkSession, location: str) -> DataFrame:
    # Baskets are sets of (order, category): repeated lines cannot change them.
    return baskets.order_category_baskets(valid_lines_with_repeats(spark, location))


def build_order_category_baskets_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the distinct categories of each order as ``order_category_baskets``."""
    target = target or shop_path(spark, location, "marts", "order_category_baskets")
    write_mart(_baskets(spark, location), target)
    return read_mart(spark, target)


def build_category_pairs_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write orders per unordered co-bought category pair as ``category_pairs``."""
    target = target or shop_path(spark, location, "marts", "category_pairs")
    write_mart(baskets.category_pairs(_baskets(spark, location)), target)
    return read_mart(spark, target)


def basket_matrix(spark: SparkSession, location: str) -> DataFrame:
    """One sorted category set per order, ready for itemset mining."""
    return baskets.basket_matrix(_baskets(spark, location))


def category_order_counts(spark: SparkSession, location: str) -> DataFrame:
    """Orders per category and the total order count (the lift denominator)."""
    return baskets.category_order_counts(_baskets(spark, location))


def category_lift(spark: SparkSession, location: str) -> DataFrame:
    """Lift of every co-bought category pair, with no support threshold."""
    return baskets.category_lift(_baskets(spark, location))


def export_category_affinity_matrix(
    spark: SparkSession, location: str, path: str | None = None
) -> DataFrame:
    """Write the lift table mirrored in both directions as one CSV; return its rows."""
    path = path or shop_path(spark, location, "exports", "category_affinity_matrix")
    rows = baskets.category_affinity_matrix(category_lift(spark, location))
    export_csv(rows.orderBy("category_a", "category_b"), path, single_file=True)
    return read_csv(spark, path, rows.schema)


def category_affinity_top_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Each category's strongest co-purchase partner by lift."""
    return baskets.strongest_partners(_baskets(spark, location))


def single_category_order_share(spark: SparkSession, location: str) -> DataFrame:
    """Share of orders holding exactly one category."""
    return baskets.single_category_order_share(basket_matrix(spark, location))


def _itemsets_and_count(spark: SparkSession, location: str, min_support: float):
    checkpoint_dir(spark)
    matrix = basket_matrix(spark, location).checkpoint()
    n = matrix.count()
    return baskets.frequent_itemsets(matrix, min_support, n_baskets=n), n


def frequent_itemsets(spark: SparkSession, location: str, min_support: float = 0.002) -> DataFrame:
    """Category sets bought together in at least ``min_support`` of baskets."""
    itemsets, _ = _itemsets_and_count(spark, location, min_support)
    return itemsets


def association_rules(
    spark: SparkSession, location: str, min_support: float = 0.002, min_lift: float = 1.0
) -> DataFrame:
    """Rules from the frequent category sets with lift at least ``min_lift``."""
    itemsets, n = _itemsets_and_count(spark, location, min_support)
    return baskets.association_rules(itemsets, n, min_lift)


def top_rules(spark: SparkSession, location: str, k: int = 30) -> DataFrame:
    """The thirty strongest rules by lift."""
    return baskets.top_rules(association_rules(spark, location), k)


def recommend_categories(
    spark: SparkSession, location: str, k: int = 3, rules: DataFrame | None = None
) -> DataFrame:
    """The ``k`` categories to offer each buyer next, by ``rules`` or newly mined ones."""
    return baskets.recommend_categories(
        sales(spark, location, remove_repeats=False),
        users(spark, location),
        association_rules(spark, location) if rules is None else rules,
        k,
    )


#: Schema of the exported rules file.
RULES_SCHEMA = (
    "antecedents array<string>, consequents array<string>, antecedent_support double, "
    "consequent_support double, support double, confidence double, lift double, "
    "leverage double, conviction double, zhangs_metric double, jaccard double, "
    "certainty double, kulczynski double"
)


def mine_basket_rules(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    min_support: float = 0.002,
    min_lift: float = 1.0,
) -> DataFrame:
    """The market-basket job: write the basket mart, mine itemsets and rules from it, write
    the rules (by lift descending) as CSV and return the rules read back from that file."""
    output = output or shop_path(spark, location)
    mart = f"{output}/marts/order_category_baskets"
    write_mart(_baskets(spark, location), mart)
    matrix = baskets.basket_matrix(read_mart(spark, mart)).persist()
    n = matrix.count()
    itemsets = baskets.frequent_itemsets(matrix, min_support, n_baskets=n)
    rules = baskets.association_rules(itemsets, n, min_lift)
    rules_path = f"{output}/exports/basket_rules"
    export_csv(
        rules.orderBy(F.col("lift").desc(), F.array_join("antecedents", ","),
                      F.array_join("consequents", ",")),
        rules_path,
        single_file=True,
    )
    matrix.unpersist()
    saved = read_rules_csv(spark, rules_path)
    log.info("saved %d rules to %s", saved.count(), rules_path)
    return saved


def _rules_struct() -> T.StructType:
    return T.StructType.fromDDL(RULES_SCHEMA)


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules file written by :func:`mine_basket_rules` back into sorted item arrays."""
    return read_csv(spark, path, _rules_struct())

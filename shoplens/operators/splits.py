"""Seeded train/test splits, class weights, customer samples and profiles.

Splits rank users by a seeded MD5 of their id, so they do not depend on partitioning or on
row order, and take the first ``ceil(fraction * n)`` of each stratum as the test set. The
last test row of each stratum is selected by counting, without a sort
(:func:`shoplens.functions.selection.smallest_values`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.hashing import seeded_md5
from shoplens.functions.selection import smallest_values
from shoplens.functions.text import decimal_text
from shoplens.operators.features import MODEL_INPUTS
from shoplens.session import checkpoint_dir


def seeded_split(
    df: DataFrame,
    strata: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 42,
    key: str = "user_id",
) -> DataFrame:
    """Add ``split`` ('test' or 'train') to ``df``.

    Within each value of ``strata`` (few classes; over all rows if not given), rows are ranked by
    the lower-case hex MD5 of ``"<seed>:<key>"``, null keys first; the first
    ``ceil(test_fraction * n)`` are test. Rows that share a key stay on the same side. ``df`` is
    checkpointed as it is, without a shuffle, so give it only the columns that are needed.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    group = F.col(strata) if strata else F.lit(0)
    digest = F.coalesce(seeded_md5(seed, key), F.lit(""))
    # 13 hex digits are the most that a double holds exactly
    start = F.coalesce(F.conv(F.substring("digest", 1, 13), 16, 10).cast("double"), F.lit(-1.0))
    ranked = rows.select(group.alias("group"), digest.alias("digest")).withColumn("value", start)

    def last_of_test(n: int) -> list[int]:
        count = min(math.ceil(n * Decimal(str(test_fraction))), n)
        return [count - 1] if count > 0 else []

    found = smallest_values(ranked.select("group", "value"), last_of_test)
    edges = [(g, rank, *last) for g, ranks in found.items() for rank, last in ranks.items()]
    # digests that begin like the last one of the test rows: nearly always that one alone
    near = reduce(or_, (F.col("group").eqNullSafe(F.lit(g)) & (F.col("value") == v) for g, _, v, _ in edges), F.lit(False))
    alike = ranked.where(near).groupBy("group", "digest").count().orderBy("digest").collect() if edges else []
    test = F.lit(False)
    for g, rank, _, before in edges:
        for row in (r for r in alike if r["group"] == g):
            before += row["count"]
            if before > rank:
                test = test | (group.eqNullSafe(F.lit(g)) & (digest <= row["digest"]))
                break
    return rows.withColumn("split", F.when(test, "test").otherwise("train"))


def stratified_split(
    features: DataFrame,
    label: str = "churned_next_90d",
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """80/20 split keeping class proportions: ``user_id, <label>, split``."""
    return seeded_split(features.select("user_id", label), label, test_fraction, seed)


def holdout_split(features: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Plain 80/20 split by the same seeded ranking: ``user_id, split``."""
    return seeded_split(features.select("user_id"), None, test_fraction, seed)


def class_balance(split: DataFrame, label: str = "churned_next_90d") -> DataFrame:
    """Share of each class among the test rows."""
    test = split.where(F.col("split") == "test")
    total = test.agg(F.count(F.lit(1)).alias("_total"))
    return (
        test.groupBy(label)
        .agg(F.count(F.lit(1)).alias("users"))
        .crossJoin(F.broadcast(total))
        .select(label, "users", (F.col("users") / F.col("_total")).cast("double").alias("share"))
    )


def class_weight_table(split: DataFrame, label: str = "churned_next_90d") -> DataFrame:
    """One row per class of the training rows: weight ``n / (k * n_class)``, k classes."""
    train = split.where(F.col("split") == "train")
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    totals = per_class.agg(F.sum("_n_class").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per_class.crossJoin(F.broadcast(totals)).select(
        label, (F.col("_n") / (F.col("_k") * F.col("_n_class"))).cast("double").alias("weight")
    )


def balanced_class_weights(split: DataFrame, label: str = "churned_next_90d") -> DataFrame:
    """Weight ``n / (k * n_class)`` per training row, k being the classes present."""
    train = split.where(F.col("split") == "train")
    weights = class_weight_table(split, label)
    return train.join(F.broadcast(weights), label).select("user_id", label, "weight")


def sample_customers(features: DataFrame, n: int = 50, seed: int = 1) -> DataFrame:
    """The ``n`` users with the smallest seeded MD5 of their id, sorted by id."""
    chosen = features.select("user_id").orderBy(seeded_md5(seed, "user_id"), "user_id").limit(n)
    return chosen.orderBy("user_id")


def customer_profile(
    features: DataFrame, user_ids: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """The model inputs of the chosen users as ``(feature_order, feature, value)`` text rows.

    Integers are written in decimal, doubles rounded to 6 decimals without trailing zeros,
    strings unchanged; null stays null.
    """
    types = dict(features.dtypes)

    def as_text(name: str) -> Column:
        kind = types[name]
        if kind in ("double", "float"):
            return decimal_text(F.col(name))
        return F.col(name).cast("string")

    chosen = features.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("bigint").alias("feature_order"),
                F.lit(name).alias("feature"),
                as_text(name).alias("value"),
            )
            for i, name in enumerate(inputs, start=1)
        ]
    )
    return chosen.select("user_id", F.inline(rows))

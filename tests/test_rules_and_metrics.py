"""Itemsets and rules against brute force; rank metrics on hand-checked scores."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, metrics


def _matrix(spark, sets):
    rows = [(i, sorted(s)) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "order_id long, categories array<string>")


def _brute_force_rules(sets, min_support, min_lift):
    n = len(sets)
    items = sorted(set().union(*sets))
    count = {}
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            c = sum(1 for s in sets if set(combo) <= s)
            if c * 1000 >= min_support * 1000 * n and c > 0:
                count[combo] = c
    rules = {}
    for itemset, c_ac in count.items():
        if len(itemset) < 2:
            continue
        for k in range(1, len(itemset)):
            for ante in combinations(itemset, k):
                cons = tuple(x for x in itemset if x not in ante)
                if c_ac * n >= min_lift * count[ante] * count[cons]:
                    rules[(ante, cons)] = (c_ac / count[ante]) / (count[cons] / n)
    return count, rules


def test_rules_with_multi_item_consequents(spark):
    sets = [{"a", "b", "c"}, {"a", "b", "c"}, {"a"}, {"d"}]
    matrix = _matrix(spark, sets)
    itemsets = baskets.frequent_itemsets(matrix, 0.5)
    assert itemsets.count() == 7
    rules = baskets.association_rules(itemsets, len(sets), 0.0).collect()
    assert len(rules) == 12
    assert sum(1 for r in rules if len(r["consequents"]) == 2) == 3


def test_rules_match_brute_force(spark):
    import random

    rng = random.Random(7)
    cats = ["Denim", "Jeans", "Socks", "Tops", "denim", "Suits & Sport Coats"]
    sets = [set(rng.sample(cats, rng.randint(1, 4))) for _ in range(300)]
    matrix = _matrix(spark, sets)
    itemsets = baskets.frequent_itemsets(matrix, 0.05)
    counts, expected = _brute_force_rules(sets, 0.05, 1.0)
    got_sets = {tuple(r["items"]): r["support_count"] for r in itemsets.collect()}
    assert got_sets == counts
    rules = baskets.association_rules(itemsets, len(sets), 1.0).collect()
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"] for r in rules}
    assert set(got) == set(expected)
    for key, lift in expected.items():
        assert got[key] == pytest.approx(lift)
    top = baskets.top_rules(baskets.association_rules(itemsets, len(sets), 1.0), 5).collect()
    assert [r["lift"] for r in top] == pytest.approx(sorted(expected.values(), reverse=True)[:5])


def test_rule_measures_at_confidence_one(spark):
    matrix = _matrix(spark, [{"a", "b"}, {"a", "b"}, {"b"}, {"c"}])
    itemsets = baskets.frequent_itemsets(matrix, 0.25)
    rules = {
        (tuple(r["antecedents"]), tuple(r["consequents"])): r
        for r in baskets.association_rules(itemsets, 4, 1.0).collect()
    }
    a_to_b = rules[(("a",), ("b",))]
    assert a_to_b["confidence"] == 1.0 and a_to_b["conviction"] is None
    assert a_to_b["lift"] == pytest.approx(4 / 3)
    assert a_to_b["leverage"] == pytest.approx(0.5 - 0.5 * 0.75)
    assert a_to_b["jaccard"] == pytest.approx(0.5 / (0.5 + 0.75 - 0.5))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label long, score double, prediction long")


def test_auc_and_average_precision_hand_case(spark):
    scored = _scored(spark, [(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)])
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.75)
    assert metrics.average_precision(scored).first()["average_precision"] == pytest.approx(5 / 6)


def test_auc_ties_count_half(spark):
    scored = _scored(spark, [(0, 0.5, 0), (1, 0.5, 0), (1, 0.9, 1), (0, 0.1, 0)])
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx((1 + 0.5 + 1 + 1) / 4)


def test_auc_null_without_both_classes(spark):
    scored = _scored(spark, [(1, 0.5, 1), (1, 0.7, 1)])
    assert metrics.roc_auc(scored).first()["roc_auc"] is None
    assert metrics.average_precision(_scored(spark, [(0, 0.5, 1)])).first()[0] is None


def test_classification_report_and_balanced_accuracy(spark):
    scored = _scored(spark, [(1, 0.9, 1), (1, 0.2, 0), (0, 0.7, 1), (0, 0.1, 0), (0, 0.3, 0)])
    report = {r["label"]: r for r in metrics.classification_report(scored).collect()}
    assert report["1"]["precision"] == pytest.approx(0.5)
    assert report["1"]["recall"] == pytest.approx(0.5)
    assert report["0"]["precision"] == pytest.approx(2 / 3)
    assert report["0"]["recall"] == pytest.approx(2 / 3)
    assert report["accuracy"]["f1"] == pytest.approx(3 / 5)
    assert report["accuracy"]["precision"] is None
    assert report["weighted avg"]["support"] == 5
    assert report["macro avg"]["recall"] == pytest.approx((0.5 + 2 / 3) / 2)
    ba = metrics.balanced_accuracy(scored).first()["balanced_accuracy"]
    assert ba == pytest.approx((0.5 + 2 / 3) / 2)


def test_classification_report_zero_division_gives_zero(spark):
    scored = _scored(spark, [(1, 0.1, 0), (0, 0.2, 0)])
    report = {r["label"]: r for r in metrics.classification_report(scored).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["f1"] == 0.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "y double, prediction double")
    row = metrics.regression_metrics(df).first()
    assert row["rows"] == 3 and row["mae"] == pytest.approx(2 / 3)
    assert row["r2"] == pytest.approx(1 - 2 / 8)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "y double, prediction double")
    assert metrics.regression_metrics(const).first()["r2"] is None


def test_basket_pairs_from_distinct_sets(spark):
    rows = [(1, "A"), (1, "B"), (1, "C"), (2, "A"), (2, "B"), (3, None), (3, "A"), (4, "B ")]
    b = spark.createDataFrame(rows, "order_id long, category string")
    pairs = {
        (r["category_a"], r["category_b"]): r["co_purchase_orders"]
        for r in baskets.category_pairs(b).collect()
    }
    assert pairs == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    matrix = {r["order_id"]: list(r["categories"]) for r in baskets.basket_matrix(b).collect()}
    assert matrix == {1: ["A", "B", "C"], 2: ["A", "B"], 3: ["A"], 4: ["B "]}
    total = baskets.category_order_counts(b).select(F.max("total_orders")).first()[0]
    assert total == 4


def test_rank_metrics_with_many_ties_match_pair_counting(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2), 0) for _ in range(400)]
    up = [s for label, s, _ in rows if label]
    down = [s for label, s, _ in rows if not label]
    auc = sum((a > b) + (a == b) / 2 for a in up for b in down) / len(up) / len(down)
    precision = [sum(s >= t for s in up) / sum(s >= t for s in up + down) for t in up]
    scored = _scored(spark, rows)
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(auc)
    assert metrics.average_precision(scored).first()[0] == pytest.approx(sum(precision) / len(up))


def test_itemsets_and_rules_on_sample_baskets_match_subset_counting(spark):
    import os
    from itertools import combinations as combos

    from shoplens.plans import baskets as basket_jobs
    from tests.conftest import data_dir, duck_over

    location = os.path.join(data_dir(), "sf0.01")
    con = duck_over(location)
    rows = con.execute(
        """
        SELECT list_sort(list(DISTINCT category)) FROM (SELECT DISTINCT * FROM order_items) l
        JOIN products p ON l.product_id = p.id JOIN shop_users u ON l.user_id = u.id
        WHERE l.status IS NOT NULL AND l.status <> 'Cancelled' AND p.category IS NOT NULL
        GROUP BY l.order_id
        """
    ).fetchall()
    sets = [tuple(r[0]) for r in rows]
    n = len(sets)
    counts = {}
    for s in sets:
        for k in range(1, len(s) + 1):
            for sub in combos(s, k):
                counts[sub] = counts.get(sub, 0) + 1
    frequent = {k: v for k, v in counts.items() if v * 1000 >= 2 * n}
    got = {tuple(r["items"]): r["support_count"]
           for r in basket_jobs.frequent_itemsets(spark, location).collect()}
    assert got == frequent
    expected_rules = set()
    for items, c_ac in frequent.items():
        for k in range(1, len(items)):
            for ante in combos(items, k):
                cons = tuple(x for x in items if x not in ante)
                if c_ac * n >= frequent[ante] * frequent[cons]:
                    expected_rules.add((ante, cons))
    rules = basket_jobs.association_rules(spark, location).collect()
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in rules} == expected_rules


def test_wide_basket_matrix(spark):
    matrix = _matrix(spark, [{"a", "b", "c"}, {"a", "b", "c"}, {"a"}, {"d"}])
    wide = {r["order_id"]: (r["a"], r["d"]) for r in baskets.basket_matrix_wide(matrix, ["a", "d"]).collect()}
    assert wide == {0: (True, False), 1: (True, False), 2: (True, False), 3: (False, True)}

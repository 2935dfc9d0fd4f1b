"""Segment moves, category offers, scorecards, dashboard tables and the churn backtest."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoplens.operators.modeling import CHURN_SETTINGS, SPEND_SETTINGS
from shoplens.plans import baskets, dashboard, marts, modeling, rfm, staging
from tests.conftest import data_dir
from tests.shop_rows import Shop

FAST = 5


@pytest.fixture(scope="module")
def location():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def models(spark, scratch, location):
    folder = f"{scratch}/models"
    for train, settings in (
        (modeling.train_churn_classifier, CHURN_SETTINGS),
        (modeling.train_spend_regressor, SPEND_SETTINGS),
    ):
        train(spark, location, folder, f"{folder}/reports", settings=replace(settings, rounds=FAST))
    return folder


def test_segment_moves_equal_two_marts(spark, location, tmp_path):
    cutoff = staging.observation_bounds(spark, location).first()["cutoff"]
    for table in ("products", "shop_users", "web_events"):
        os.symlink(f"{location}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    earlier = spark.read.parquet(f"{location}/order_items.parquet").where(F.to_date("created_at") < F.lit(cutoff))
    earlier.write.parquet(f"{tmp_path}/order_items.parquet")
    now, before = (
        {r["user_id"]: r["user_segment"] for r in rfm.rfm_mart(spark, folder).collect()} for folder in (location, str(tmp_path))
    )
    moves = Counter((before.get(user), segment) for user, segment in now.items())
    total = Counter(before.get(user) for user in now)
    expected = {(old, new): (n, pytest.approx(n / total[old])) for (old, new), n in moves.items()}
    assert total[None]
    found = rfm.rfm_segment_migration(spark, location)
    assert found.columns == ["previous_segment", "current_segment", "users", "share"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == expected


def test_offers_equal_trying_every_rule_on_every_buyer(spark, location):
    rules = baskets.association_rules(spark, location).persist()
    bought = Shop(location).by("user_id").items()
    owned = [(user, {x["category"] for x in lines} - {None}) for user, lines in bought]
    single = [(set(r.antecedents), r.consequents[0], r.lift) for r in rules.collect() if len(r.consequents) == 1]
    expected = set()
    for user, categories in owned:
        lifts = {}
        for antecedents, category, lift in single:
            if antecedents <= set(categories) and category not in categories:
                lifts[category] = max(lift, lifts.get(category, 0))
        best = sorted(lifts, key=lambda c: (-round(lifts[c], 9), c))[:3]
        expected |= {(user, i, c, lifts[c]) for i, c in enumerate(best, 1)}
    got = baskets.recommend_categories(spark, location, rules=rules)
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_dashboard_tables_come_from_saved_marts(spark, scratch, location):
    saved, output = f"{scratch}/dashboard_marts", f"{scratch}/dashboard"
    marts.refresh_all_marts(spark, location, saved)
    # no raw tables there: only the marts can be read
    rows = dashboard.refresh_dashboard_tables(spark, f"{scratch}/nowhere", saved, output).toPandas()
    assert set(rows["report"]) == set(dashboard.REPORT_KEYS)
    assert not rows.duplicated(["report", "item", "measure"]).any()
    kpis = rfm.overview_kpis(spark, location).first().asDict()
    found = rows[rows["report"] == "overview_kpis"]
    assert set(found["item"]) == {""}
    assert dict(zip(found["measure"], found["value"])) == pytest.approx(kpis)
    rules = spark.read.parquet(f"{output}/top_rules").toPandas()
    items = {",".join(a) + "|" + ",".join(c) for a, c in zip(rules["antecedents"], rules["consequents"])}
    assert set(rows[rows["report"] == "top_rules"]["item"]) == items


def test_backtest_scores_four_quarters(spark, scratch, location):
    output = f"{scratch}/backtest"
    folds = modeling.backtest_churn_model(
        spark, location, output, settings=replace(CHURN_SETTINGS, rounds=FAST)
    ).toPandas()
    cutoffs = sorted(folds["test_cutoff"], reverse=True)
    assert len(cutoffs) == 4 and {(a - b).days for a, b in zip(cutoffs, cutoffs[1:])} == {91}
    latest = modeling.complete_rows(spark, location).toPandas()
    first = folds.set_index("test_cutoff").loc[cutoffs[0]]
    assert first["test_users"] == len(latest)
    assert first["churn_rate"] == pytest.approx(latest["churned_next_90d"].mean())
    scored = spark.read.parquet(output).toPandas()
    assert scored.groupby("test_cutoff").size().to_dict() == folds.set_index("test_cutoff")["test_users"].to_dict()
    rows = scored[scored["test_cutoff"] == cutoffs[0]]
    churned, stayed = (rows[rows["churned_next_90d"] == c]["churn_probability"].to_numpy() for c in (1, 0))
    apart = churned[:, None] - stayed[None, :]
    assert first["roc_auc"] == pytest.approx(((apart > 0) + 0.5 * (apart == 0)).mean())

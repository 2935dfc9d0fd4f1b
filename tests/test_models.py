"""Models learn a planted signal; saved pipelines score exactly like the fitted ones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import metrics, modeling, splits
from shoplens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shoplens.sources.files import load_model, save_model
from tests.conftest import data_dir


def _planted(spark, n=600, seed=4):
    """Made-up customers whose churn depends on recency and frequency, and whose future
    spend depends on monetary value."""
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n):
        recency = int(rng.integers(0, 400))
        frequency = int(rng.integers(1, 8))
        monetary = float(frequency * rng.uniform(20, 60))
        churn_p = 1 / (1 + np.exp(-(recency - 200) / 40 + (frequency - 4) * 0.8))
        churned = int(rng.random() < churn_p)
        spend = 0.0 if churned else float(monetary * 0.3 + rng.normal(0, 5))
        rows.append((
            u, str(rng.choice(["Brazil", "Japan", "Spain"])), str(rng.choice(["F", "M"])),
            int(rng.integers(18, 70)), str(rng.choice(["Search", "Email"])), frequency, monetary,
            monetary / frequency, recency, int(rng.integers(0, 300)), 1.5, 0.1, spend, churned,
        ))
    schema = (
        "user_id long, country string, gender string, age long, traffic_source string, "
        "frequency long, monetary double, avg_order_value double, recency_days long, "
        "tenure_days long, avg_categories_per_order double, return_rate double, "
        "clv_next_90d double, churned_next_90d long"
    )
    return spark.createDataFrame(rows, schema)


FAST = modeling.BoostingSettings(rounds=15, max_depth=3, min_rows_per_leaf=5, max_bins=32)


def test_churn_model_learns_and_reloads(spark, scratch):
    rows = _planted(spark).persist()
    split = splits.stratified_split(rows)
    weights = splits.balanced_class_weights(split)
    train = rows.join(weights.select("user_id", "weight"), "user_id")
    test = rows.join(split.where(F.col("split") == "test").select("user_id"), "user_id")
    model = modeling.train_churn_model(train, settings=FAST)
    scored = modeling.churn_scores(model, test)
    quality = metrics.roc_auc(
        scored.select(F.col("churned_next_90d").alias("label"),
                      F.col("churn_probability").alias("score"))
    ).first()["roc_auc"]
    assert quality > 0.7
    path = f"{scratch}/models/churn_test"
    save_model(model, path)
    again = modeling.churn_scores(load_model(path), test)
    before = {r["user_id"]: r["churn_probability"] for r in scored.collect()}
    after = {r["user_id"]: r["churn_probability"] for r in again.collect()}
    assert before == after


def test_spend_model_learns(spark):
    rows = _planted(spark, seed=9).persist()
    split = splits.holdout_split(rows)
    train = rows.join(split.where(F.col("split") == "train").select("user_id"), "user_id")
    test = rows.join(split.where(F.col("split") == "test").select("user_id"), "user_id")
    model = modeling.train_spend_model(train, settings=FAST)
    pred = modeling.spend_predictions(model, test)
    r2 = metrics.regression_metrics(
        pred.select(F.col("clv_next_90d").alias("y"), F.col("predicted_spend").alias("prediction"))
    ).first()["r2"]
    assert r2 > 0.3


def test_encoder_unseen_values_are_zero(spark):
    rows = _planted(spark, n=50)
    train = rows.where(F.col("country") != "Spain")
    encoded = {r["user_id"]: r["features"] for r in modeling.encode_features(train, rows).collect()}
    countries = {r["user_id"]: r["country"] for r in rows.collect()}
    for user, vec in encoded.items():
        country_block = vec[:2]
        if countries[user] == "Spain":
            assert country_block == [0.0, 0.0]
        else:
            assert sum(country_block) == 1.0
            assert country_block[["Brazil", "Japan"].index(countries[user])] == 1.0
    assert len(next(iter(encoded.values()))) == 2 + 2 + 2 + 8


def test_split_sizes_are_exact(spark):
    rows = _planted(spark, n=101)
    split = splits.stratified_split(rows).collect()
    by_class = {}
    for r in split:
        by_class.setdefault(r["churned_next_90d"], []).append(r["split"])
    for labels in by_class.values():
        assert labels.count("test") == -(-len(labels) // 5)
    hold = splits.holdout_split(rows).collect()
    assert sum(1 for r in hold if r["split"] == "test") == 21


def test_profile_text(spark):
    rows = _planted(spark, n=5)
    chosen = spark.createDataFrame([(0,), (3,)], "user_id long")
    prof = splits.customer_profile(rows, chosen).collect()
    assert len(prof) == 22
    first = [r for r in prof if r["user_id"] == 0]
    assert [r["feature"] for r in sorted(first, key=lambda r: r["feature_order"])][:3] == [
        "frequency", "monetary", "avg_order_value"]
    values = {r["feature"]: r["value"] for r in first}
    assert values["avg_categories_per_order"] == "1.5"
    assert values["return_rate"] == "0.1"


def test_decimal_text(spark):
    from shoplens.functions.text import decimal_text

    df = spark.createDataFrame([(2.5,), (3.0,), (0.1234567,), (-0.125,), (None,)], "v double")
    got = [r[0] for r in df.select(decimal_text(F.col("v"))).collect()]
    assert got == ["2.5", "3", "0.123457", "-0.125", None]


@pytest.mark.parametrize("seed", [1])
def test_sample_is_sorted_and_seeded(spark, seed):
    rows = _planted(spark, n=120)
    first = [r["user_id"] for r in splits.sample_customers(rows, 50, seed).collect()]
    again = [r["user_id"] for r in splits.sample_customers(rows.repartition(5), 50, seed).collect()]
    assert first == again == sorted(first) and len(first) == 50


def test_training_and_scoring_jobs(spark, scratch):
    from dataclasses import replace

    from shoplens.plans import features as feature_jobs
    from shoplens.plans import modeling as model_jobs

    location, models = os.path.join(data_dir(), "sf0.001"), f"{scratch}/job_models"
    churn = model_jobs.train_churn_classifier(
        spark, location, models, f"{scratch}/churn_reports",
        settings=replace(modeling.CHURN_SETTINGS, rounds=3),
    )
    spend = model_jobs.train_spend_regressor(
        spark, location, models, f"{scratch}/spend_reports",
        settings=replace(modeling.SPEND_SETTINGS, rounds=3),
    )
    tested = {r["user_id"]: r for r in churn.collect()}
    assert 0 <= spark.read.parquet(f"{scratch}/churn_reports/roc_auc").first()["roc_auc"] <= 1
    assert spark.read.parquet(f"{scratch}/spend_reports/regression_metrics").first()["rows"] == spend.count()

    everyone = {
        r["user_id"]: r
        for r in model_jobs.score_customers(spark, location, models, f"{scratch}/scores").collect()
    }
    complete = {r["user_id"] for r in feature_jobs.complete_rows(spark, location).collect()}
    assert set(everyone) == complete and set(tested) < complete
    for user, row in tested.items():
        assert everyone[user]["churn_probability"] == pytest.approx(row["churn_probability"])
    assert all(r["predicted_churn"] == (r["churn_probability"] >= 0.5) for r in everyone.values())

    chosen = sorted(complete)[:2]
    some = model_jobs.score_customers(spark, location, models, user_ids=[*chosen, chosen[0], -1])
    assert {r["user_id"]: r for r in some.collect()} == {u: everyone[u] for u in chosen}
    assert some.count() == 2


def test_boosting_runs_no_more_tasks_a_stage_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = [F.lit("x").alias(c) for c in CATEGORICAL_FEATURES]
    numbers = [(F.col("id") % 7).cast("double").alias(c) for c in NUMERIC_FEATURES]
    rows = spark.range(0, 400, 1, 5 * cores).select(*texts, *numbers, (F.col("id") % 2).alias("y"), F.lit(1.0).alias("weight"))
    tracker = spark.sparkContext.statusTracker()
    for train in (modeling.train_churn_model, modeling.train_spend_model):
        spark.sparkContext.setJobGroup(train.__name__, "boosting")
        train(rows, "y", settings=modeling.BoostingSettings(rounds=1))
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(train.__name__)]
        stages = [tracker.getStageInfo(i) for job in jobs for i in job.stageIds]
        tasks = [stage.numTasks for stage in stages if stage and "RandomForest" in stage.name]
        assert tasks and max(tasks) <= cores
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

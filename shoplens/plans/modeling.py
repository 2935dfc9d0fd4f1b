"""Model jobs: feature encoding, churn and spend training with evaluation, and scoring."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_date
from shoplens.functions.literals import literal_frame
from shoplens.operators import features, metrics, modeling, splits
from shoplens.plans.features import complete_rows
from shoplens.plans.inputs import cutoff_bounds, sales, users
from shoplens.session import checkpoint_dir, shop_path
from shoplens.sources.files import load_model, path_exists, save_model
from shoplens.sources.marts import read_mart, write_mart, write_report

log = logging.getLogger(__name__)

CHURN_MODEL = "churn_classifier"
SPEND_MODEL = "spend_regressor"
#: the label window: the cutoff and the 90 days after it
QUARTER = timedelta(days=91)


def _models_dir(spark: SparkSession, models: str | None, location: str) -> str:
    """Models trained on the shop at ``location`` live in their own folder by default."""
    return models or shop_path(spark, location, "models")


def encode_features(spark: SparkSession, location: str) -> DataFrame:
    """Model-input vectors of every complete user, encoders fitted on training rows only."""
    rows = splits.seeded_split(complete_rows(spark, location), "churned_next_90d")
    return modeling.encode_features(rows.where(F.col("split") == "train"), rows)


def _report(spark: SparkSession, reports: str, name: str, df: DataFrame) -> DataFrame:
    target = f"{reports}/{name}"
    write_report(df, target)
    saved = read_mart(spark, target)
    for row in saved.collect():
        log.info("%s: %s", name, row.asDict())
    return saved


def train_churn_classifier(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    reports: str | None = None,
    settings: modeling.BoostingSettings = modeling.CHURN_SETTINGS,
) -> DataFrame:
    """Train the class-weighted churn classifier on the stratified training rows, evaluate it
    on the test rows, save encoder and model together, and return the test predictions.

    Reports written: test class balance, classification report, ROC AUC, balanced accuracy
    and average precision.
    """
    models = _models_dir(spark, models, location)
    reports = reports or shop_path(spark, location, "reports", CHURN_MODEL)
    label = "churned_next_90d"
    split = splits.seeded_split(complete_rows(spark, location), label)
    weights = splits.class_weight_table(split, label)
    train = split.where(F.col("split") == "train").join(F.broadcast(weights), label)
    test = split.where(F.col("split") == "test")
    model = modeling.train_churn_model(train, settings=settings)
    save_model(model, f"{models}/{CHURN_MODEL}")
    predictions = modeling.churn_scores(model, test).select(
        "user_id", "churned_next_90d", "churn_probability", "predicted_churn"
    )
    target = f"{reports}/test_predictions"
    write_report(predictions, target)
    predictions = read_mart(spark, target)
    scored = predictions.select(
        F.col("churned_next_90d").alias("label"),
        F.col("churn_probability").alias("score"),
        F.col("predicted_churn").alias("prediction"),
    )
    _report(spark, reports, "class_balance", splits.class_balance(split.select("user_id", label, "split")))
    _report(spark, reports, "classification_report", metrics.classification_report(scored))
    _report(spark, reports, "roc_auc", metrics.roc_auc(scored))
    _report(spark, reports, "balanced_accuracy", metrics.balanced_accuracy(scored))
    _report(spark, reports, "average_precision", metrics.average_precision(scored))
    return predictions


def train_spend_regressor(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    reports: str | None = None,
    settings: modeling.BoostingSettings = modeling.SPEND_SETTINGS,
) -> DataFrame:
    """Train the next-90-day spend regressor on the holdout training rows, report MAE and R²
    on the test rows, save encoder and model together, and return the test predictions."""
    models = _models_dir(spark, models, location)
    reports = reports or shop_path(spark, location, "reports", SPEND_MODEL)
    split = splits.seeded_split(complete_rows(spark, location))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = modeling.train_spend_model(train, settings=settings)
    save_model(model, f"{models}/{SPEND_MODEL}")
    predictions = modeling.spend_predictions(model, test).select(
        "user_id", "clv_next_90d", "predicted_spend"
    )
    target = f"{reports}/test_predictions"
    write_report(predictions, target)
    predictions = read_mart(spark, target)
    quality = metrics.regression_metrics(
        predictions.select(F.col("clv_next_90d").alias("y"), F.col("predicted_spend").alias("prediction"))
    )
    _report(spark, reports, "regression_metrics", quality)
    return predictions


def _load_or_train(spark: SparkSession, location: str, models: str, name: str, trainer):
    path = f"{models}/{name}"
    if not path_exists(spark, f"{path}/metadata"):
        log.info("no saved %s at %s; training it", name, path)
        trainer(spark, location, models=models)
    return load_model(path)


def customer_scores(
    spark: SparkSession, location: str, models: str | None = None, user_ids: list[int] | None = None
) -> DataFrame:
    """Scores of all complete users, or of those in ``user_ids``, by the saved churn and spend
    pipelines, which are trained first when none is saved. Nothing else is written."""
    models = _models_dir(spark, models, location)
    churn = _load_or_train(spark, location, models, CHURN_MODEL, train_churn_classifier)
    spend = _load_or_train(spark, location, models, SPEND_MODEL, train_spend_regressor)
    rows = complete_rows(spark, location)
    if user_ids is not None:
        chosen = literal_frame(spark, [(int(u),) for u in user_ids], "user_id bigint").distinct()
        rows = rows.join(chosen, "user_id", "left_semi")
    return modeling.score_customers(rows, churn, spend)


def score_customers(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    output: str | None = None,
    user_ids: list[int] | None = None,
) -> DataFrame:
    """Score every complete user as :func:`customer_scores` does and write the scored table,
    as a new build: frames that read an earlier one keep their rows.

    With ``user_ids``, only those users are scored and nothing is written.
    """
    scored = customer_scores(spark, location, models, user_ids)
    if user_ids is not None:
        return scored
    target = output or shop_path(spark, location, "marts", "customer_scores")
    write_mart(scored, target)
    return read_mart(spark, target)


def backtest_churn_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    folds: int = 4,
    settings: modeling.BoostingSettings = modeling.CHURN_SETTINGS,
    parallelism: int = 2,
) -> DataFrame:
    """Test the churn model as it is used: train on the past, predict the quarter after it.

    Fold ``k`` predicts who buys nothing in the 91 days from ``k`` quarters before the churn
    cutoff on, with a model trained one quarter earlier; neither sees later sales. The scored
    users of all folds are written to ``output``, and the measures are taken from there. They
    are null for a fold whose training users are all churned or all retained.
    """
    output = output or shop_path(spark, location, "reports", "churn_backtest")
    lines, buyers = sales(spark, location), users(spark, location)
    last = cutoff_bounds(spark, location).first()["cutoff"]
    cutoffs = [last and last - QUARTER * k for k in range(folds + 1)]
    label = "churned_next_90d"
    checkpoint_dir(spark)

    def snapshot(cutoff: date | None) -> DataFrame:
        """Complete feature rows as of ``cutoff``, stored as two folds use them."""
        bounds = literal_frame(spark, [(cutoff,)], "cutoff date")
        end = F.lit(cutoff and cutoff + QUARTER).cast("date")
        known = lines.where(utc_date("order_created_at") < end)
        return features.complete_features(features.churn_clv_features(known, buyers, bounds)).checkpoint()

    def scored(fold: tuple[date | None, DataFrame, DataFrame]) -> tuple[int, DataFrame]:
        """Number of training users, and the test users with their probabilities."""
        cutoff, test, train = fold
        size, classes = train.agg(F.count(F.lit(1)), F.count_distinct(label)).first()
        if classes < 2:
            rows = test.withColumn("churn_probability", F.lit(None).cast("double"))
        else:
            weights = splits.class_weight_table(train.withColumn("split", F.lit("train")), label)
            model = modeling.train_churn_model(train.join(F.broadcast(weights), label), settings=settings)
            rows = modeling.churn_scores(model, test)
        day = F.lit(cutoff).cast("date").alias("test_cutoff")
        return size, rows.select(day, "user_id", label, "churn_probability")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        snapshots = list(pool.map(snapshot, cutoffs))
        done = list(pool.map(scored, zip(cutoffs, snapshots, snapshots[1:])))
    write_report(reduce(DataFrame.unionByName, (rows for _, rows in done)), output)
    saved = read_mart(spark, output)

    def measures(cutoff: date | None, train_users: int) -> tuple:
        test = saved.where(F.col("test_cutoff") == F.lit(cutoff).cast("date"))
        known = test.where("churn_probability IS NOT NULL").select(
            F.col(label).alias("label"), F.col("churn_probability").alias("score")
        )
        size, rate = test.agg(F.count(F.lit(1)), F.avg(label)).first()
        ranked = metrics.roc_auc(known).first()[0], metrics.average_precision(known).first()[0]
        return cutoff, train_users, size, rate, *ranked

    return literal_frame(
        spark,
        [measures(cutoff, size) for cutoff, (size, _) in zip(cutoffs, done)],
        "test_cutoff date, train_users bigint, test_users bigint, churn_rate double, "
        "roc_auc double, average_precision double",
    )

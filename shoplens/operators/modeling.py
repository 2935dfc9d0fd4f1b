"""Churn and spend models with Spark ML pipelines.

The encoder one-hot encodes country, gender and traffic source (categories in ascending
code-point order, learned from training rows only; an unseen value encodes as all zeros) and
appends the eight numeric inputs unscaled. Boosted trees use 100 rounds at learning rate 0.1
with seed 42, and depth 3 for the spend regressor.
Encoder and model are saved together as one pipeline, so a reloaded pipeline scores exactly
as the fitted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosting settings shared by the two models."""

    rounds: int = 100
    learning_rate: float = 0.1
    seed: int = 42
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 255


#: Churn classifier settings (class-weighted histogram-style trees).
CHURN_SETTINGS = BoostingSettings()
#: Spend regressor settings (depth-3 trees, squared loss).
SPEND_SETTINGS = BoostingSettings(max_depth=3, min_rows_per_leaf=1, max_bins=32)


def encoder_stages(output_col: str = "features") -> list:
    """Stages turning the eleven model inputs into one numeric vector."""
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    return [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=indexed,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        # The indexer maps unseen values to one extra index; dropping the last category
        # turns that index into an all-zero block.
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        VectorAssembler(inputCols=onehot + list(NUMERIC_FEATURES), outputCol=output_col),
    ]


def encode_features(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit the encoder on ``train`` and encode ``rows``: ``user_id, features array<double>``."""
    model = Pipeline(stages=encoder_stages()).fit(train)
    return model.transform(rows).select(
        "user_id", vector_to_array("features").alias("features")
    )


def _gathered(train: DataFrame) -> DataFrame:
    """``train`` in no more partitions than the session has cores.

    Boosting runs a task per partition for every level of every tree, and each task reports to
    the driver, so more partitions only add reports.
    """
    return train.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def train_churn_model(
    train: DataFrame,
    label: str = "churned_next_90d",
    weight: str = "weight",
    settings: BoostingSettings = CHURN_SETTINGS,
) -> PipelineModel:
    """Fit encoder + class-weighted boosted-tree classifier on weighted training rows."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="_label",
        weightCol=weight,
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=settings.max_bins,
    )
    prepared = _gathered(train).withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[*encoder_stages(), gbt]).fit(prepared)


def train_spend_model(
    train: DataFrame, target: str = "clv_next_90d", settings: BoostingSettings = SPEND_SETTINGS
) -> PipelineModel:
    """Fit encoder + squared-loss boosted-tree regressor of ``target``."""
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="_target",
        predictionCol="predicted_spend",
        lossType="squared",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=settings.max_bins,
    )
    prepared = _gathered(train).withColumn("_target", F.col(target).cast("double"))
    return Pipeline(stages=[*encoder_stages(), gbt]).fit(prepared)


def churn_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a churn pipeline: adds ``churn_probability`` and ``predicted_churn`` (p >= 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return scored.select(
        *rows.columns,
        p1.cast("double").alias("churn_probability"),
        F.when(p1 >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("predicted_churn"),
    )


def spend_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a spend pipeline: adds ``predicted_spend`` (not clipped)."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, F.col("predicted_spend").cast("double"))


def score_customers(
    rows: DataFrame, churn_model: PipelineModel, spend_model: PipelineModel
) -> DataFrame:
    """Churn probability, churn class and predicted spend for every row."""
    churn = churn_scores(churn_model, rows)
    both = spend_predictions(spend_model, churn)
    return both.select("user_id", "churn_probability", "predicted_churn", "predicted_spend")

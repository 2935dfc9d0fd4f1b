"""Classification and regression quality measures as distributed aggregations.

Rank-based measures (ROC AUC, average precision) first collapse rows to one per distinct
score, then take exact running totals over the sorted scores, so no task ever holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import with_running_totals

#: Days added to recency in the stand-in churn score ``recency / (recency + 90)``.
STAND_IN_HORIZON_DAYS = 90


def stand_in_churn_scores(rows: DataFrame, label: str = "churned_next_90d") -> DataFrame:
    """A deterministic churn score for checking the metric code without a trained model:
    ``score = recency_days / (recency_days + 90)``, predicting churn when ``score >= 0.5``."""
    score = F.col("recency_days") / (F.col("recency_days") + F.lit(STAND_IN_HORIZON_DAYS))
    return rows.select(
        F.col(label).cast("bigint").alias("label"),
        score.cast("double").alias("score"),
        F.when(score >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("prediction"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Classes are those present among labels or predictions; a zero denominator gives 0.
    """
    base = scored.select(F.col(label).alias("_y"), F.col(prediction).alias("_p"))
    actual = base.groupBy(F.col("_y").alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    predicted = base.groupBy(F.col("_p").alias("cls")).agg(F.count(F.lit(1)).alias("n_pred"))
    hits = (
        base.where(F.col("_y") == F.col("_p"))
        .groupBy(F.col("_y").alias("cls"))
        .agg(F.count(F.lit(1)).alias("tp"))
    )
    classes = actual.join(predicted, "cls", "full").join(hits, "cls", "left").select(
        "cls",
        F.coalesce(F.col("support"), F.lit(0)).alias("support"),
        F.coalesce(F.col("n_pred"), F.lit(0)).alias("n_pred"),
        F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
    )
    p = _safe_ratio(F.col("tp"), F.col("n_pred"))
    r = _safe_ratio(F.col("tp"), F.col("support"))
    per_class = classes.select(
        F.col("cls").cast("string").alias("label"),
        p.alias("precision"),
        r.alias("recall"),
        _safe_ratio(2 * p * r, p + r).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        F.col("tp"),
    )
    totals = per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    null = F.lit(None).cast("double")
    accuracy = totals.select(
        F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
        _safe_ratio(F.col("tp"), F.col("n")).alias("f1"), F.col("n").cast("bigint").alias("support"),
    )
    macro = totals.select(
        F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
        F.col("mr").alias("recall"), F.col("mf").alias("f1"),
        F.col("n").cast("bigint").alias("support"),
    )
    weighted = totals.select(
        F.lit("weighted avg").alias("label"), _safe_ratio(F.col("wp"), F.col("n")).alias("precision"),
        _safe_ratio(F.col("wr"), F.col("n")).alias("recall"),
        _safe_ratio(F.col("wf"), F.col("n")).alias("f1"),
        F.col("n").cast("bigint").alias("support"),
    )
    return (
        per_class.drop("tp")
        .unionByName(accuracy)
        .unionByName(macro)
        .unionByName(weighted)
    )


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: the share of (positive, negative) pairs ranked correctly, ties counting half.

    Null when either class is absent.
    """
    counts = _score_counts(scored, label, score)
    running = with_running_totals(counts, [F.col("s")], {"neg_upto": F.col("neg")})
    below = F.col("neg_upto") - F.col("neg")
    return running.agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
        .cast("double")
        .alias("roc_auc")
    )


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: sum over distinct score thresholds (high to low) of recall gain x precision.

    No interpolation; null when there is no positive.
    """
    counts = _score_counts(scored, label, score)
    running = with_running_totals(
        counts, [F.col("s").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}
    )
    return running.agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
        F.sum("pos").alias("_p"),
    ).select(
        F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).cast("double").alias(
            "average_precision"
        )
    )


def balanced_accuracy(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: mean over the labels present of the recall of that label."""
    per_label = scored.groupBy(label).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("_recall")
    )
    return per_label.agg(F.avg("_recall").cast("double").alias("balanced_accuracy"))


def regression_metrics(scored: DataFrame, target: str = "y", prediction: str = "prediction") -> DataFrame:
    """One row: test rows, mean absolute error and R² (null when the target is constant)."""
    err = F.col(target) - F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(target) * F.count(F.lit(1))).alias("_sst"),
    )
    return stats.select(
        F.col("rows").cast("bigint"),
        F.col("mae").cast("double"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).cast("double").alias("r2"),
    )

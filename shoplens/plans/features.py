"""Feature-mart jobs: time split, features, labels, splits, samples, metrics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import features, metrics, reports, splits, staging
from shoplens.plans.distributions import country_distribution
from shoplens.plans.inputs import cutoff_bounds, sales, users, valid_lines
from shoplens.plans.rfm import rfm_mart
from shoplens.session import shop_path
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import read_source
from shoplens.functions.literals import literal_frame


def feature_mart(spark: SparkSession, location: str, line_weighted: bool = False) -> DataFrame:
    """The churn and spend feature rows (not written)."""
    return features.churn_clv_features(
        sales(spark, location),
        users(spark, location),
        cutoff_bounds(spark, location),
        line_weighted=line_weighted,
    )


def complete_rows(spark: SparkSession, location: str) -> DataFrame:
    """Feature rows with all eleven model inputs present."""
    return features.complete_features(feature_mart(spark, location))


def split_at_cutoff(spark: SparkSession, location: str) -> DataFrame:
    """Each valid line labelled history or future relative to the churn cutoff."""
    return features.split_at_cutoff(valid_lines(spark, location), cutoff_bounds(spark, location))


def customer_features(spark: SparkSession, location: str) -> DataFrame:
    """History features and profile attributes per user."""
    return features.customer_features(
        sales(spark, location), users(spark, location), cutoff_bounds(spark, location)
    )


def future_spend(spark: SparkSession, location: str) -> DataFrame:
    """Spend per user from the cutoff on (the regression target)."""
    spend = features.future_spend(sales(spark, location), cutoff_bounds(spark, location))
    return staging.registered(spend, users(spark, location))


def build_churn_clv_features_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the feature mart as ``ml_churn_clv_features``, replacing it whole."""
    target = target or shop_path(spark, location, "marts", "ml_churn_clv_features")
    write_mart(feature_mart(spark, location), target)
    return read_mart(spark, target)


def build_browsing_features_mart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write what every customer of the feature mart did on the site before the cutoff as
    ``browsing_features``, replacing it whole."""
    target = target or shop_path(spark, location, "marts", "browsing_features")
    rows = features.browsing_features(
        read_source(spark, location, "web_events"),
        feature_mart(spark, location),
        cutoff_bounds(spark, location),
    )
    write_mart(rows, target)
    return read_mart(spark, target)


def churn_clv_features_line_weighted(spark: SparkSession, location: str) -> DataFrame:
    """The feature mart with monetary and return rate multiplied by the history line count."""
    return feature_mart(spark, location, line_weighted=True)


def complete_features(spark: SparkSession, location: str) -> DataFrame:
    """Feature rows usable for training."""
    return complete_rows(spark, location)


def stratified_split(spark: SparkSession, location: str) -> DataFrame:
    """Seeded 80/20 split of complete rows keeping churn class proportions."""
    return splits.stratified_split(complete_rows(spark, location))


def holdout_split(spark: SparkSession, location: str) -> DataFrame:
    """Seeded plain 80/20 split of complete rows."""
    return splits.holdout_split(complete_rows(spark, location))


def class_balance(spark: SparkSession, location: str) -> DataFrame:
    """Share of churned and retained users in the test set."""
    return splits.class_balance(stratified_split(spark, location))


def balanced_class_weights(spark: SparkSession, location: str) -> DataFrame:
    """Training-row weights balancing the churn classes."""
    return splits.balanced_class_weights(stratified_split(spark, location))


def sample_customers(spark: SparkSession, location: str) -> DataFrame:
    """Fifty seeded users of the feature mart, sorted by id."""
    return splits.sample_customers(feature_mart(spark, location))


def customer_profile(
    spark: SparkSession, location: str, user_ids: list[int] | None = None
) -> DataFrame:
    """The eleven model inputs of chosen users (default: the seeded sample) as text pairs."""
    mart = feature_mart(spark, location)
    if user_ids is None:
        chosen = splits.sample_customers(mart)
    else:
        chosen = literal_frame(spark, [(int(u),) for u in user_ids], "user_id bigint")
    return splits.customer_profile(mart, chosen)


def _stand_in_test(spark: SparkSession, location: str) -> DataFrame:
    label = "churned_next_90d"
    rows = complete_rows(spark, location).select("user_id", label, "recency_days")
    split = splits.seeded_split(rows, label)
    return metrics.stand_in_churn_scores(split.where(F.col("split") == "test"))


def classification_report(spark: SparkSession, location: str) -> DataFrame:
    """Classification report of the stand-in churn score on the test set."""
    return metrics.classification_report(_stand_in_test(spark, location))


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    """ROC AUC of the stand-in churn score on the test set."""
    return metrics.roc_auc(_stand_in_test(spark, location))


def balanced_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Balanced accuracy of the stand-in churn predictions on the test set."""
    return metrics.balanced_accuracy(_stand_in_test(spark, location))


def average_precision(spark: SparkSession, location: str) -> DataFrame:
    """Average precision of the stand-in churn score on the test set."""
    return metrics.average_precision(_stand_in_test(spark, location))


def regression_metrics(spark: SparkSession, location: str) -> DataFrame:
    """MAE and R² of the stand-in spend prediction (mean order value) on the holdout test set."""
    rows = complete_rows(spark, location).select("user_id", "clv_next_90d", "avg_order_value")
    split = splits.seeded_split(rows)
    test = split.where(F.col("split") == "test")
    scored = test.select(
        F.col("clv_next_90d").alias("y"), F.col("avg_order_value").alias("prediction")
    )
    return metrics.regression_metrics(scored)


def churn_group_profile(spark: SparkSession, location: str) -> DataFrame:
    """Mean orders and spend of retained versus churned users."""
    return reports.churn_group_profile(feature_mart(spark, location))


def segment_churn_crosstab(spark: SparkSession, location: str) -> DataFrame:
    """Churn rate and mean next-90-day spend per RFM segment."""
    return reports.segment_churn_crosstab(rfm_mart(spark, location), feature_mart(spark, location))


def headline_insights(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard headline numbers."""
    return reports.headline_insights(
        rfm_mart(spark, location),
        feature_mart(spark, location),
        country_distribution(spark, location),
    )

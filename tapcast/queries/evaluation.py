"""Batch scoring and evaluation of the stored models on the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.models.forest import ForestModel, load_forest
from tapcast.models.logistic import LogisticModel, get_all_versions, get_latest_version
from tapcast.models.registry import Model
from tapcast.operators import roc
from tapcast.operators.features import with_features
from tapcast.plans import model_reports
from tapcast.plans.preparation import get_usable_rows
from tapcast.plans.studies import compare_models
from tapcast.queries import shared_sql as sql
from tapcast.schema import CLICK_COLUMNS
from tapcast.sources.tables import load, load_clicks
from tapcast.streaming.scoring import compute_archived_features

_PROBABILITY_EXPR = "CASE WHEN score < -700 THEN 0 ELSE 1 / (1 + exp(-score)) END"
_TEST_ROWS_SQL = f"(SELECT * FROM {sql.USABLE_SPLIT} WHERE dataset = 'test')"


def load_current_model(spark: SparkSession, tables: str) -> LogisticModel:
    return get_latest_version(load(spark, tables, "logistic_models"))


def load_model_versions(spark: SparkSession, tables: str) -> list[LogisticModel]:
    return get_all_versions(load(spark, tables, "logistic_models"))


def load_stored_forest(spark: SparkSession, tables: str) -> ForestModel:
    return load_forest(load(spark, tables, "forest_trees"))


def _score_click_log(clicks: DataFrame, model: Model) -> DataFrame:
    return model.predict(with_features(clicks)).select(
        *CLICK_COLUMNS, "probability", "prediction"
    )


def score_clicks_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each click's download probability and label with the current logistic model."""
    return _score_click_log(
        load_clicks(spark, tables), load_current_model(spark, tables)
    )


SCORE_CLICKS_LOGISTIC_SQL = f"""
SELECT {sql.CLICK_COLUMN_LIST}, {_PROBABILITY_EXPR} AS probability, (score > 0)::INT AS prediction
FROM {sql.score_logistic(sql.CLICKS_WITH_FEATURES, sql.CURRENT_MODEL)}
"""


def score_clicks_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each click's download probability and label with the stored random forest."""
    return _score_click_log(
        load_clicks(spark, tables), load_stored_forest(spark, tables)
    )


SCORE_CLICKS_FOREST_SQL = f"SELECT {sql.CLICK_COLUMN_LIST}, probability, prediction FROM {sql.score_forest(sql.CLICKS_WITH_FEATURES)}"


def model_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the stored logistic models by exact ROC-AUC on the test set."""
    return model_reports.rank_versions(
        get_usable_rows(load_clicks(spark, tables), "test"),
        load_model_versions(spark, tables),
    )


MODEL_ROC_AUC_SQL = f"""
SELECT model_version, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN rank() OVER (ORDER BY roc_auc DESC NULLS LAST) END::INT AS auc_rank
FROM logistic_models
LEFT JOIN {sql.rank_sum_auc(sql.score_logistic(_TEST_ROWS_SQL, "logistic_models"), "model_version")} USING (model_version)
"""


def roc_auc_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the current model's ROC-AUC by app, device, OS, channel and hour to find underperforming segments."""
    return model_reports.compute_auc_by_segment(
        get_usable_rows(load_clicks(spark, tables)), load_current_model(spark, tables)
    )


_SEGMENT_SCORES_SQL = f"""(UNPIVOT {sql.score_logistic(sql.USABLE_CLICKS, sql.CURRENT_MODEL)}
    ON app, device, os, channel, hour INTO NAME segment VALUE code)"""
ROC_AUC_BY_SEGMENT_SQL = (
    f"SELECT * FROM {sql.rank_sum_auc(_SEGMENT_SCORES_SQL, 'segment, code')}"
)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the current model's ROC curve and precision in steps of 0.001, for choosing a decision threshold."""
    scored_df = load_current_model(spark, tables).predict(
        get_usable_rows(load_clicks(spark, tables))
    )
    return roc.roc_curve(scored_df, steps=1000).withColumnRenamed(
        "threshold", "threshold_permille"
    )


ROC_CURVE_SQL = f"""
WITH judged AS MATERIALIZED (
    SELECT is_attributed, {_PROBABILITY_EXPR} AS probability FROM {sql.score_logistic(sql.USABLE_CLICKS, sql.CURRENT_MODEL)})
SELECT threshold_permille,
       count(*) FILTER (is_attributed = 1) AS true_positives, count(*) FILTER (is_attributed = 0) AS false_positives,
       true_positives / (SELECT nullif(sum(is_attributed), 0) FROM judged) AS true_positive_rate,
       false_positives / (SELECT nullif(sum(1 - is_attributed), 0) FROM judged) AS false_positive_rate,
       avg(is_attributed) AS flagged_precision
FROM (SELECT range::INT AS threshold_permille FROM range(1, 1000))
LEFT JOIN judged ON probability > threshold_permille / 1000
GROUP BY threshold_permille
"""


def daily_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily confusion matrix and expected downloads for each stored logistic model."""
    return model_reports.compute_daily_confusion_counts(
        get_usable_rows(load_clicks(spark, tables)), load_model_versions(spark, tables)
    )


DAILY_MODEL_QUALITY_SQL = f"""
SELECT model_version, click_time::DATE AS click_date,
       count(*) FILTER (score > 0 AND is_attributed = 1) AS true_positives,
       count(*) FILTER (score > 0 AND is_attributed = 0) AS false_positives,
       count(*) FILTER (score <= 0 AND is_attributed = 1) AS false_negatives,
       count(*) FILTER (score <= 0 AND is_attributed = 0) AS true_negatives,
       sum({_PROBABILITY_EXPR}) AS expected_downloads
FROM {sql.score_logistic(sql.USABLE_CLICKS, "logistic_models")} GROUP BY ALL
"""


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each stored logistic model's ROC-AUC on the full log to three decimals. Cheap enough to run often."""
    return model_reports.approximate_auc_by_version(
        get_usable_rows(load_clicks(spark, tables)), load_model_versions(spark, tables)
    )


def bootstrap_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the current model's test ROC-AUC on 100 full-size bootstrap samples to measure sampling variability."""
    return model_reports.compute_bootstrap_aucs(
        get_usable_rows(load_clicks(spark, tables), "test"),
        load_current_model(spark, tables),
    )


def roc_auc_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each stored logistic model's test ROC-AUC."""
    test_df = get_usable_rows(load_clicks(spark, tables), "test")
    return model_reports.compute_auc_confidence_intervals(
        test_df, load_model_versions(spark, tables)
    )


def compare_stored_models(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the stored forest outperforms the current logistic model by enough to replace it."""
    models = {
        "logistic": load_current_model(spark, tables),
        "forest": load_stored_forest(spark, tables),
    }
    return compare_models(
        get_usable_rows(load_clicks(spark, tables), "test"), models
    ).to_table(spark)


def weekday_code_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Measure training-serving skew by counting stream predictions that flip if weekdays are encoded as Monday = 0."""
    serving_df = compute_archived_features(load(spark, tables, "click_messages"))
    return model_reports.measure_weekday_encoding_skew(
        serving_df, load_model_versions(spark, tables)
    )


WEEKDAY_CODE_SKEW_SQL = f"""
SELECT model_version, count(trained) AS scored, count(*) FILTER (trained) AS ones_training_code,
       count(*) FILTER (miscoded) AS ones_monday_code, count(*) FILTER (trained <> miscoded) AS flipped
FROM (SELECT model_version, {sql.margin()} > 0 AS trained,
             {sql.margin(day_of_week="(isodow(click_time) - 1)")} > 0 AS miscoded
      FROM logistic_models LEFT JOIN {sql.POLL_FEATURES} ON true)
GROUP BY model_version
"""

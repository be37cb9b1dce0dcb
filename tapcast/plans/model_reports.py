"""Evaluation reports for the stored models. Each report expects clicks with precomputed features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapcast.functions.clock import utc_date, to_pandas_weekday
from tapcast.functions.columns import zero_if_null
from tapcast.functions.stats import sigmoid
from tapcast.models.logistic import LogisticModel, row_margin, score_with_all_versions
from tapcast.models.registry import Model
from tapcast.operators.bootstrap import ORIGINAL, REPLICATES, SEED, resampled_roc_auc
from tapcast.operators.roc import approx_roc_auc, roc_auc
from tapcast.schema import CATEGORICAL_COLUMNS, FEATURES, LABEL
from tapcast.sources.scratch import materialize
from tapcast.sources.tables import create_local_dataframe

SEGMENT_COLUMNS = (*CATEGORICAL_COLUMNS, "hour")


def rank_versions(
    usable_clicks: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Score all model versions in one pass and rank them by exact ROC-AUC (1 is best)."""
    materialized = materialize(usable_clicks.select(LABEL, *FEATURES))
    version_index = F.array_position(
        F.lit([model.version for model in models]), F.col("model_version")
    )
    metrics = roc_auc(
        score_with_all_versions(materialized, models), ["model_version"], version_index
    )
    report = _include_all_versions(metrics, models, ["positives", "negatives"])
    # The unpartitioned window is safe because there is only one row per model.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("roc_auc")))
    return report.withColumn("auc_rank", F.when(F.col("roc_auc").isNotNull(), rank))


def approximate_auc_by_version(
    usable_clicks: DataFrame, models: Sequence[LogisticModel], tolerance: float = 0.001
) -> DataFrame:
    """Approximate each version's ROC-AUC within `tolerance`, without shuffling the scores."""
    metrics = approx_roc_auc(
        score_with_all_versions(usable_clicks, models), ["model_version"], tolerance
    )
    return _include_all_versions(metrics, models, ["positives", "negatives"])


def compute_auc_by_segment(usable_clicks: DataFrame, model: Model) -> DataFrame:
    """Compute the exact ROC-AUC for each value (`code`) of each segment column."""
    scored = materialize(
        usable_clicks.select(LABEL, model.score().alias("score"), *SEGMENT_COLUMNS)
    )
    segment_scores = scored.select(
        LABEL, "score", F.posexplode(F.array(*SEGMENT_COLUMNS)).alias("segment", "code")
    )
    metrics = roc_auc(
        segment_scores, ["segment", "code"], F.col("segment") * 2**32 + F.col("code")
    )
    return metrics.withColumn("segment", F.lit(list(SEGMENT_COLUMNS))[F.col("segment")])


def compute_daily_confusion_counts(
    usable_clicks: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Compute the confusion matrix at the serving threshold and the sum of probabilities, per version and day."""
    predicted_positive = F.col("score") > 0
    actual_positive = F.col(LABEL) == 1
    scored = score_with_all_versions(
        usable_clicks.withColumn("click_date", utc_date("click_time")), models
    )
    return scored.groupBy("model_version", "click_date").agg(
        F.count_if(predicted_positive & actual_positive).alias("true_positives"),
        F.count_if(predicted_positive & ~actual_positive).alias("false_positives"),
        F.count_if(~predicted_positive & actual_positive).alias("false_negatives"),
        F.count_if(~predicted_positive & ~actual_positive).alias("true_negatives"),
        F.sum(sigmoid(F.col("score"))).alias("expected_downloads"),
    )


def compute_bootstrap_aucs(
    usable_clicks: DataFrame,
    model: Model,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a model's ROC-AUC on each full-size bootstrap resample, along with the mean across resamples."""
    replicate_aucs = resampled_roc_auc(
        usable_clicks, {"current": model.score()}, replicates, seed
    )
    resamples = replicate_aucs.where(F.col("replicate") != ORIGINAL)
    return resamples.withColumn(
        "roc_auc_mean", F.avg("roc_auc").over(Window.partitionBy("model"))
    ).drop("model")


def compute_auc_confidence_intervals(
    usable_clicks: DataFrame,
    models: Sequence[LogisticModel],
    level: float = 0.95,
    replicates: int = 400,
    seed: int = SEED,
) -> DataFrame:
    """Compute each version's exact ROC-AUC with a percentile confidence interval from a Poisson bootstrap."""
    if not models:
        schema = "model_version bigint, roc_auc double, lower_bound double, upper_bound double"
        return create_local_dataframe(usable_clicks.sparkSession, [], schema)
    scores = {str(model.version): model.score() for model in models}
    replicate_aucs = resampled_roc_auc(
        usable_clicks, scores, replicates, seed, exact_size=False
    )
    is_original = F.col("replicate") == ORIGINAL
    bootstrap_auc = F.when(~is_original, F.col("roc_auc"))
    return replicate_aucs.groupBy(
        F.col("model").cast("bigint").alias("model_version")
    ).agg(
        F.max(F.when(is_original, F.col("roc_auc"))).alias("roc_auc"),
        F.percentile(bootstrap_auc, (1 - level) / 2).alias("lower_bound"),
        F.percentile(bootstrap_auc, (1 + level) / 2).alias("upper_bound"),
    )


def measure_weekday_encoding_skew(
    clicks: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Measure how each version's predictions change when weekdays are encoded from Monday = 0 instead of Sunday = 1."""
    reencoded = score_with_all_versions(clicks, models).withColumn(
        "day_of_week", to_pandas_weekday(F.col("day_of_week"))
    )
    scored = reencoded.withColumn("miscoded", row_margin())
    baseline_prediction = F.col("score") > 0
    skewed_prediction = F.col("miscoded") > 0
    report = scored.groupBy("model_version").agg(
        F.count("*").alias("scored"),
        F.count_if(baseline_prediction).alias("ones_training_code"),
        F.count_if(skewed_prediction).alias("ones_monday_code"),
        F.count_if(baseline_prediction != skewed_prediction).alias("flipped"),
    )
    return _include_all_versions(report, models, report.columns[1:])


def _include_all_versions(
    report: DataFrame, models: Sequence[LogisticModel], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each version with no scored clicks, filling its `counts` columns with zero."""
    versions = create_local_dataframe(
        report.sparkSession,
        [(model.version,) for model in models],
        "model_version bigint",
    )
    return versions.join(report, "model_version", "left").withColumns(
        {name: zero_if_null(name) for name in counts}
    )

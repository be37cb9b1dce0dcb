"""Logistic regression: stored as named weights and scored as a native Spark SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.functions.stats import sigmoid
from tapcast.models.newton import Problem, minimize
from tapcast.models.training import TrainingData
from tapcast.schema import FEATURES, TABLE_SCHEMAS
from tapcast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]
    version: int = 1
    published_micros: int | None = None
    converged: bool = True

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of features, matching weights to columns by name."""
        terms = [
            f"{self.weights[name]!r}D * {name}"
            for name in FEATURES
            if name in self.weights
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def score(self) -> Column:
        """Return the score for ranking clicks. The margin preserves differences the probability loses to rounding."""
        return self.margin()

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns; both are null if any feature is null."""
        margin = self.margin()
        return features_df.withColumns(
            {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
        )

    def to_table(self, spark: SparkSession, version: int = 1) -> DataFrame:
        row = (
            version,
            datetime.now(UTC),
            self.intercept,
            list(self.weights),
            list(self.weights.values()),
        )
        return create_local_dataframe(spark, [row], TABLE_SCHEMAS["logistic_models"])


def fit_logistic(train: TrainingData) -> LogisticModel | None:
    """Fit an L2-regularised logistic regression. Returns None unless both classes are present.

    The objective is the summed log loss plus half the sum of squared weights.
    Features are used as raw numeric values, and the intercept is not penalised.
    """
    if not train.has_both_labels:
        return None
    return fit_logistic_models(train.rows, [Problem(FEATURES, train.base_rate)])[0]


def fit_logistic_models(
    train_df: DataFrame, problems: Sequence[Problem]
) -> list[LogisticModel]:
    """Fit several models on row or column subsets of the same valid rows, sharing each pass over the data."""
    return [
        LogisticModel(
            intercept,
            dict(zip(problem.features, weights, strict=True)),
            converged=converged,
        )
        for problem, ((intercept, *weights), converged) in zip(
            problems, minimize(train_df, problems)
        )
    ]


def get_latest_version(models: DataFrame) -> LogisticModel:
    """Return the model with the highest version in a table of logistic models."""
    latest = _collect_models(models.orderBy(F.desc("model_version")).limit(1))
    if not latest:
        raise LookupError("no logistic model is stored")
    return latest[0]


def get_all_versions(models: DataFrame) -> list[LogisticModel]:
    """Return all models in the table in ascending version order."""
    return _collect_models(models.orderBy("model_version"))


def get_active_versions(
    models: DataFrame, start_micros: int | None, end_micros: int | None
) -> list[LogisticModel]:
    """Return the highest version published by the start of a period, plus all versions published during it."""
    published = F.unix_micros("published_at")
    active_at_start = (
        models.filter(published <= start_micros)
        .orderBy(F.desc("model_version"))
        .limit(1)
    )
    return _collect_models(
        active_at_start.union(
            models.filter((published > start_micros) & (published <= end_micros))
        )
    )


def score_with_all_versions(
    features_df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Return one row per click and model, adding `model_version`, `coefficients` and the margin as `score`."""
    return features_df.select("*", _explode_versions(models)).withColumn(
        "score", row_margin()
    )


def score_with_assigned_version(
    features_df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Add `score`, the margin from the model matching each click's `model_version`, or null if none matches."""
    # Safe to broadcast: the table has only one row per given model.
    coefficients = F.broadcast(
        features_df.sparkSession.range(1, numPartitions=1).select(
            _explode_versions(models)
        )
    )
    return (
        features_df.join(coefficients, "model_version", "left")
        .withColumn("score", row_margin())
        .drop("coefficients")
    )


def row_margin() -> Column:
    """Compute the margin from each row's `coefficients` column.

    Coefficients are passed as data so that one expression handles any number of models. With one expression
    per model, Spark's generated code quickly becomes too large for the JVM to compile.
    """
    return F.expr(
        " + ".join(
            [
                "coefficients.intercept",
                *[f"coefficients.{name} * {name}" for name in FEATURES],
            ]
        )
    )


def _explode_versions(models: Sequence[LogisticModel]) -> Column:
    def to_sql_literal(model: LogisticModel) -> str:
        coefficients = [model.intercept, *[model.weights[name] for name in FEATURES]]
        return f"({model.version}, ({', '.join(f'{coefficient!r}D' for coefficient in coefficients)}))"

    fields_ddl = ", ".join(f"{name}: double" for name in ("intercept", *FEATURES))
    model_array = F.expr(f"array({', '.join(map(to_sql_literal, models))})")
    return F.inline(
        model_array.cast(
            f"array<struct<model_version: bigint, coefficients: struct<{fields_ddl}>>>"
        )
    )


def _collect_models(models: DataFrame) -> list[LogisticModel]:
    rows = (
        models.withColumn("published_micros", F.unix_micros("published_at"))
        .drop("published_at")
        .collect()
    )
    for row in rows:
        if sorted(row.feature_names) != sorted(FEATURES) or len(row.weights) != len(
            FEATURES
        ):
            raise ValueError(
                f"model version {row.model_version} does not weigh each of the twelve features once"
            )
    return [
        LogisticModel(
            row.intercept,
            dict(zip(row.feature_names, row.weights)),
            row.model_version,
            row.published_micros,
        )
        for row in rows
    ]

"""Saving, loading and publishing logistic regression and random forest models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple
from functools import lru_cache

from pyspark.sql import SparkSession

from tapcast.models.forest import ForestModel, ForestSettings, fit_forest, load_forest
from tapcast.models.logistic import LogisticModel, get_latest_version, fit_logistic
from tapcast.sources import files
from tapcast.sources.tables import read_table, overwrite_table, create_local_dataframe

Model = LogisticModel | ForestModel

LEARNERS = {"logistic": fit_logistic, "forest": fit_forest}
_SETTINGS_SCHEMA = "trees int, max_depth int, max_bins int, seed bigint"


def save_model(spark: SparkSession, model: Model, path: str, version: int = 1) -> None:
    """Save a model and its feature names as a small Parquet table, overwriting any existing one."""
    overwrite_table(model.to_table(spark, version).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a forest, or the highest version from a table of logistic models."""
    table = spark.read.parquet(path)
    return load_forest(table) if "nodes" in table.columns else get_latest_version(table)


def save_forest_settings(
    spark: SparkSession, settings: ForestSettings, model_path: str
) -> None:
    """Save a forest's hyperparameters alongside the saved model."""
    overwrite_table(
        create_local_dataframe(spark, [astuple(settings)], _SETTINGS_SCHEMA),
        f"{model_path}/_settings",
    )


def load_forest_settings(spark: SparkSession, model_path: str) -> ForestSettings:
    return ForestSettings(
        *read_table(spark, f"{model_path}/_settings", _SETTINGS_SCHEMA).first()
    )


class ModelRegistry:
    """A registry of published models, one folder per release. The latest complete release is the active model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._load = lru_cache(maxsize=1)(
            lambda release: load_model(spark, f"{path}/{release}")
        )

    def releases(self) -> list[str]:
        """Return release names of the form <version>-<run id>, oldest first."""
        return sorted(self._newest_first())

    def has_published(self, run_id: str) -> bool:
        return any(name.partition("-")[2] == run_id for name in self._newest_first())

    def publish(self, model: Model, run_id: str) -> None:
        """Publish a run's model as the active release. Does nothing if the run was already published."""
        if not self.has_published(run_id):
            version = 1 + int(next(self._newest_first(), "0").partition("-")[0])
            save_model(
                self._spark, model, f"{self._path}/{version:08d}-{run_id}", version
            )

    def current(self) -> Model:
        """Return the active model. It is cached per release, so a scorer can call this before every batch."""
        release = next(self._newest_first(), None)
        if release is None:
            raise LookupError(f"no model has been published to {self._path}")
        return self._load(release)

    def _newest_first(self) -> Iterator[str]:
        names = (
            entry.name
            for entry in reversed(files.list_entries(self._spark, self._path))
        )
        return (
            name
            for name in names
            if files.is_complete(self._spark, f"{self._path}/{name}")
        )

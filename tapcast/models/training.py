"""Labelled datasets for model training and evaluation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.functions.columns import all_not_null
from tapcast.schema import FEATURES, LABEL

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows with all twelve features present, plus counts of valid, positive and dropped rows."""

    rows: DataFrame
    size: int
    downloads: int
    dropped: int

    @classmethod
    def of(cls, features_df: DataFrame, name: str) -> TrainingData:
        """Filter a stored feature table to its valid rows and log how many were dropped."""
        is_valid = all_not_null([*FEATURES, LABEL]) & F.col(LABEL).isin(0, 1)
        label_counts = dict(
            features_df.groupBy(F.when(is_valid, F.col(LABEL))).count().collect()
        )
        dropped = label_counts.pop(None, 0)
        dataset = cls(
            features_df.filter(is_valid),
            sum(label_counts.values()),
            label_counts.get(1, 0),
            dropped,
        )
        log.info(
            "%s: %d usable rows, %d dropped as incomplete",
            name,
            dataset.size,
            dataset.dropped,
        )
        return dataset

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.downloads < self.size

    @property
    def base_rate(self) -> float:
        return self.downloads / self.size

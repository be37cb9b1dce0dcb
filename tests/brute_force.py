"""Brute-force reference implementations of the library, for inputs of a few thousand rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np

from tapcast.schema import CLICK_COLUMNS, CLICK_SORT_COLUMNS, FEATURES, LABEL

_COUNT_FEATURE_KEYS = {
    "ip_count": ("ip",),
    "ip_day_hour": ("ip", "day_of_week", "hour"),
    "ip_hour_channel": ("ip", "hour", "channel"),
    "ip_hour_os": ("ip", "hour", "os"),
    "ip_hour_app": ("ip", "hour", "app"),
    "ip_hour_device": ("ip", "hour", "device"),
}
_CHANNEL_COUNT_FEATURES = ("ip_hour_os", "ip_hour_app", "ip_hour_device")


def sort_by_time(clicks: Sequence[tuple]) -> list[tuple]:
    sort_indices = [CLICK_COLUMNS.index(name) for name in CLICK_SORT_COLUMNS]
    return sorted(
        clicks,
        key=lambda click: [(click[i] is not None, click[i]) for i in sort_indices],
    )


def compute_features(clicks: Sequence[tuple]) -> list[dict]:
    rows = [dict(zip(CLICK_COLUMNS, click, strict=True)) for click in clicks]
    for row in rows:
        time = row["click_time"]
        row["day_of_week"], row["hour"] = (
            (time.isoweekday() % 7 + 1, time.hour) if time else (None, None)
        )
    for name, columns in _COUNT_FEATURE_KEYS.items():
        keys = [tuple(row[column] for column in columns) for row in rows]
        count_mask = [
            name not in _CHANNEL_COUNT_FEATURES or row["channel"] is not None
            for row in rows
        ]
        counts = Counter(key for key, is_counted in zip(keys, count_mask) if is_counted)
        for row, key in zip(rows, keys):
            row[name] = None if None in key else counts[key]
    return rows


def filter_usable(rows: Sequence[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if row[LABEL] in (0, 1) and all(row[name] is not None for name in FEATURES)
    ]


def split_train_test(clicks: Sequence[tuple]) -> tuple[list[dict], list[dict]]:
    rows = compute_features(sort_by_time(clicks))
    return filter_usable(rows[: 50 * len(rows) // 78]), filter_usable(
        rows[70 * len(rows) // 78 :]
    )


def build_design_matrix(
    rows: Sequence[dict], features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Return the feature matrix with a leading column of ones for the intercept."""
    return np.array([[1, *(row[name] for name in features)] for row in rows], float)


def get_labels(rows: Sequence[dict]) -> np.ndarray:
    return np.array([row[LABEL] for row in rows])


def regularized_log_loss(
    rows: Sequence[dict],
    coefficients: Sequence[float],
    features: Sequence[str] = FEATURES,
) -> float:
    signed_margins = (
        build_design_matrix(rows, features) @ coefficients * (2 * get_labels(rows) - 1)
    )
    return (
        np.logaddexp(0, -signed_margins).sum() + np.square(coefficients[1:]).sum() / 2
    )


def fit_irls(rows: Sequence[dict], features: Sequence[str] = FEATURES) -> np.ndarray:
    """Fit the intercept and weights by iteratively reweighted least squares, damping each step for stability."""
    matrix = build_design_matrix(rows, features)
    labels = get_labels(rows)
    ridge = np.diag([0.0] + [1.0] * len(features))
    coefficients = np.zeros(1 + len(features))
    for _ in range(400):
        probabilities = np.exp(-np.logaddexp(0, -matrix @ coefficients))
        hessian = matrix.T * (probabilities * (1 - probabilities)) @ matrix + ridge
        coefficients += (
            np.linalg.solve(
                hessian, matrix.T @ (labels - probabilities) - ridge @ coefficients
            )
            / 4
        )
    return coefficients


def optimal_auc(
    train: Sequence[dict], test: Sequence[dict], features: Sequence[str] = FEATURES
) -> float:
    return pairwise_auc(
        get_labels(test),
        build_design_matrix(test, features) @ fit_irls(train, features),
    )


def compute_margins(rows: Sequence[dict], model: tuple) -> np.ndarray:
    """Compute each row's margin using `model`, a row of the `logistic_models` table."""
    *_, intercept, names, weights = model
    return np.array(
        [
            intercept + sum(row[name] * weight for name, weight in zip(names, weights))
            for row in rows
        ]
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    wins = _pairwise_wins(labels, scores)
    return wins.mean() if wins.size else None


def delong_standard_error(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the standard error of the ROC-AUC (DeLong et al., 1988)."""
    wins = _pairwise_wins(labels, scores)
    return math.sqrt(
        wins.mean(1).var(ddof=1) / wins.shape[0]
        + wins.mean(0).var(ddof=1) / wins.shape[1]
    )


def t_test(sample_a: Sequence[float], sample_b: Sequence[float]) -> tuple[float, float]:
    """Return the pooled t statistic and its two-sided p-value, computed by integrating Student's t density."""
    dof = len(sample_a) + len(sample_b) - 2
    pooled_var = (
        np.var(sample_a) * len(sample_a) + np.var(sample_b) * len(sample_b)
    ) / dof
    statistic = (np.mean(sample_a) - np.mean(sample_b)) / math.sqrt(
        pooled_var * (1 / len(sample_a) + 1 / len(sample_b))
    )
    normalizer = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    grid = np.linspace(0, abs(statistic), 200_001)
    return statistic, 1 - 2 * np.trapezoid(
        normalizer * (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid
    )


def _pairwise_wins(labels: Sequence[int], scores: Sequence[float]) -> np.ndarray:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
    ) / 2

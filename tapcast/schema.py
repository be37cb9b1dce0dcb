"""Column names and table schemas shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

LABEL = "is_attributed"
CATEGORICAL_COLUMNS = ("app", "device", "os", "channel")
TIME_FEATURES = ("day_of_week", "hour")

CLICK_COLUMNS = ("ip", *CATEGORICAL_COLUMNS, "click_time", LABEL)
# Clicks have no ID, so the other columns break timestamp ties to keep samples and splits deterministic.
CLICK_SORT_COLUMNS = ("click_time", "ip", *CATEGORICAL_COLUMNS, LABEL)


@dataclass(frozen=True)
class CountFeature:
    """A click count grouped by IP alone, or by IP, hour and one additional column."""

    name: str
    code: str | None = None
    needs_channel: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return ("ip",) if self.code is None else ("ip", "hour", self.code)


COUNT_FEATURES = (
    CountFeature("ip_count"),
    CountFeature("ip_day_hour", "day_of_week"),
    CountFeature("ip_hour_channel", "channel"),
    CountFeature("ip_hour_os", "os", needs_channel=True),
    CountFeature("ip_hour_app", "app", needs_channel=True),
    CountFeature("ip_hour_device", "device", needs_channel=True),
)
COUNT_COLUMNS = tuple(feature.name for feature in COUNT_FEATURES)
FEATURES = (*CATEGORICAL_COLUMNS, *TIME_FEATURES, *COUNT_COLUMNS)

_BASE_CLICK_SCHEMA = (
    "ip int, app int, device int, os int, channel int, click_time timestamp"
)
STAGED_SCHEMA = f"{_BASE_CLICK_SCHEMA}, is_attributed int"
DERIVED_SCHEMA = "day_of_week int, hour int, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
FEATURED_SCHEMA = f"{STAGED_SCHEMA}, {DERIVED_SCHEMA}"
STREAMED_CLICK_SCHEMA = f"click_id bigint, {_BASE_CLICK_SCHEMA}"
MESSAGE_ID_SCHEMA = "topic_partition int, topic_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_ID_SCHEMA}, sent_at timestamp, payload binary"
COUNT_TABLE_SCHEMA = "feature string, ip int, hour int, code int, click_count bigint"

TABLE_SCHEMAS = {
    "ad_clicks": f"{_BASE_CLICK_SCHEMA}, attributed_time timestamp, is_attributed int",
    "click_file_lines": "file_name string, line_no bigint, delivered_on date, line_text string",
    "replay_file_lines": "file_name string, line_no bigint, line_text string",
    "click_messages": f"poll_id bigint, {MESSAGE_SCHEMA}",
    "experiments": "experiment_id bigint, experiment_name string, created_at timestamp",
    "training_runs": (
        "run_id string, experiment_id bigint, started_at timestamp, ended_at timestamp, "
        "run_status string, roc_auc_mean double"
    ),
    "run_metrics": "run_id string, metric string, step int, metric_value double, logged_at timestamp",
    "logistic_models": (
        "model_version bigint, published_at timestamp, intercept double, "
        "feature_names array<string>, weights array<double>"
    ),
    "forest_trees": (
        "tree_id bigint, nodes array<struct<feature: string, threshold: double, "
        "left_node: int, right_node: int, positive_share: double>>"
    ),
}

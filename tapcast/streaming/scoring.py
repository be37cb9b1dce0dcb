"""The scoring service: decode each micro-batch, add features, predict and publish.

Count features are computed per poll, and a micro-batch may contain any number of polls. A source that
preserves poll boundaries provides `poll_id` and never splits a poll across micro-batches. Messages from
other sources are grouped into polls in arrival order.

`start_service` runs the streaming query. The `score_` functions are strategies for scoring a decoded batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast.functions.columns import zero_if_null
from tapcast.models.logistic import (
    LogisticModel,
    get_active_versions,
    score_with_assigned_version,
)
from tapcast.models.registry import Model
from tapcast.operators.features import with_features, with_time_parts
from tapcast.operators.messages import decode, get_malformed_messages, get_valid_clicks
from tapcast.operators.ordering import with_row_number
from tapcast.operators.skew import counted_input, look_up
from tapcast.schema import COUNT_COLUMNS, MESSAGE_ID_SCHEMA
from tapcast.sources.incremental import PartedTable
from tapcast.sources.scratch import cached, materialize
from tapcast.sources.stored_counts import CountFeatureStore
from tapcast.sources.topics import Topic
from tapcast.streaming.runner import for_each_batch, get_batch_output_name

POLL_KEYS = ("poll_id",)
MESSAGES_PER_POLL = 30_000
POLL_INTERVAL = "1 second"

PREDICTION_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, poll_id bigint, click_id bigint, prediction int"
)
POLL_MESSAGE_SCHEMA = "poll_id bigint, click_count bigint, payload binary"
QUARANTINE_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, poll_id bigint, reason string, payload binary"
)
# Including the message timestamp allows outputs to be compacted into daily archives.
TIMED_PREDICTION_SCHEMA = f"{PREDICTION_SCHEMA}, sent_at timestamp"
TIMED_QUARANTINE_SCHEMA = f"{QUARANTINE_SCHEMA}, sent_at timestamp"

_POLL_IDS_PER_BATCH = 10**9
_OFFSET_BITS_PER_BUCKET = 12


def in_polls(
    batch: DataFrame, batch_id: int, size: int, poll_messages: int = MESSAGES_PER_POLL
) -> DataFrame:
    """Assign poll IDs to a micro-batch of `size` messages in arrival order, unless it already has `poll_id`.

    A lagging consumer would fetch these polls sequentially. Here they are scored in parallel,
    so poll size does not limit throughput. The assignment is deterministic for a given batch.
    """
    if "poll_id" in batch.columns:
        return batch
    base_poll_id = batch_id * _POLL_IDS_PER_BATCH
    if size <= poll_messages:
        return batch.withColumn("poll_id", F.lit(base_poll_id).cast("bigint"))
    numbered = with_row_number(batch, ["sent_at", "topic_partition", "topic_offset"])
    return numbered.withColumn(
        "poll_id", F.expr(f"{base_poll_id} + (row_num - 1) div {poll_messages}")
    ).drop("row_num")


def start_service(
    messages: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output: Topic,
    checkpoint: str,
    quarantine: PartedTable | None = None,
    interval: str | None = None,
    polls: Callable[[DataFrame, int, int], DataFrame] = in_polls,
) -> StreamingQuery:
    """Apply `score_fn` to each decoded micro-batch, publish the result and quarantine malformed messages.

    Both writes are keyed by batch name, so they are idempotent across restarts. A batch
    with no malformed messages writes nothing to the quarantine table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        output_name = get_batch_output_name(batch, batch_id)
        with cached(batch) as decoded:
            size, malformed_count = decoded.selectExpr(
                "count(*)", "count(reason)"
            ).first()
            with counted_input(size):
                polled = polls(decoded, batch_id, size)
                if quarantine is not None and malformed_count:
                    quarantine.add(get_malformed_messages(polled), output_name)
                output.publish(score_fn(polled), output_name)

    malformed_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return for_each_batch(
        decode(messages).withColumn("payload", malformed_payload),
        process_batch,
        checkpoint,
        interval,
    )


def polled_features(decoded: DataFrame, scope: Sequence[str] = POLL_KEYS) -> DataFrame:
    """Return valid messages with their features. Malformed messages are excluded from all counts."""
    return with_features(get_valid_clicks(decoded), scope)


def compute_archived_features(messages: DataFrame) -> DataFrame:
    """Recompute serving-time features from a stored table of polled messages, decoding them only once."""
    return with_features(materialize(get_valid_clicks(decode(messages))), POLL_KEYS)


def score_clicks(
    decoded: DataFrame, model: Model, scope: Sequence[str] = POLL_KEYS
) -> DataFrame:
    """Return one prediction per valid message."""
    return model.predict(polled_features(decoded, scope))


def score_whole_polls(decoded: DataFrame, model: Model) -> DataFrame:
    """Return one message per poll, with newline-delimited predictions in partition and offset order.

    Polls containing a malformed message are dropped. The payload is aggregated by offset bucket first,
    so no single task collects all of a poll's rows.
    """
    message_keys = ["poll_id", "topic_partition", "topic_offset"]
    valid = decoded.join(
        get_malformed_messages(decoded).select(*POLL_KEYS).distinct(),
        list(POLL_KEYS),
        "anti",
    )
    scored = model.predict(
        with_features(get_valid_clicks(valid), POLL_KEYS, key_source=decoded)
    )
    lines = scored.select(
        *message_keys, F.col("prediction").cast("string").alias("text")
    )

    def concat_sorted(*sort_keys: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(*sort_keys, "text")))["text"], "\n"
        ).alias("text")

    bucket = F.shiftright("topic_offset", _OFFSET_BITS_PER_BUCKET).alias("piece")
    buckets = lines.groupBy("poll_id", "topic_partition", bucket).agg(
        concat_sorted("topic_offset"), F.count("*").alias("lines")
    )
    polls = buckets.groupBy("poll_id").agg(
        concat_sorted("topic_partition", "piece"), F.sum("lines").alias("click_count")
    )
    return polls.select(
        "poll_id", "click_count", F.encode("text", "UTF-8").alias("payload")
    )


def score_by_release(decoded: DataFrame, models: DataFrame) -> DataFrame:
    """Score each poll with the highest version in `models` published as of the poll's latest `sent_at`.

    `model_version` and `prediction` are null for polls that predate the first release.
    """
    polls = decoded.groupBy(*POLL_KEYS).agg(
        F.max(F.unix_micros("sent_at")).alias("poll_time")
    )
    versions = get_active_versions(
        models, *polls.agg(F.min("poll_time"), F.max("poll_time")).first()
    )
    release_array = F.expr(
        f"array({', '.join(f'({model.published_micros}L, {model.version}L)' for model in versions)})"
    )
    releases = release_array.cast("array<struct<time: bigint, version: bigint>>")
    published = F.filter(
        releases, lambda release: release["time"] <= F.col("poll_time")
    )
    poll_versions = polls.select(
        *POLL_KEYS, F.array_max(published["version"]).alias("model_version")
    )
    features = look_up(
        polled_features(decoded), poll_versions, POLL_KEYS, key_source=decoded
    )
    return score_with_assigned_version(features, versions).withColumn(
        "prediction", (F.col("score") > 0).cast("int")
    )


def score_with_stored_counts(
    decoded: DataFrame, counts: CountFeatureStore, model: LogisticModel
) -> DataFrame:
    """Score with counts from the feature store (0 for unknown keys), so results are independent of batching."""
    enriched = counts.attach(with_time_parts(get_valid_clicks(decoded)))
    features = enriched.withColumn("known_ip", F.col("ip_count").isNotNull()).fillna(
        0, list(COUNT_COLUMNS)
    )
    return model.predict(features).withColumn("margin", model.margin())


def reconcile_messages(predictions: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize message outcomes per day and topic partition from the daily prediction and quarantine archives."""
    outcomes = predictions.unionByName(quarantined, allowMissingColumns=True)
    return outcomes.groupBy("sent_date", "topic_partition").agg(
        F.count_if(F.col("reason").isNull()).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("predicted_downloads"),
        F.count("reason").alias("quarantined"),
        zero_if_null(F.sum(F.length("payload"))).alias("quarantined_bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )

"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Spark configuration, such as the master and `spark.checkpoint.dir`, comes from spark-submit or
spark-defaults.conf.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import SparkSession

from tapcast import settings
from tapcast.models.forest import ForestSettings
from tapcast.models.registry import LEARNERS, ModelRegistry, load_forest_settings
from tapcast.operators.splits import (
    GAP_FRACTION,
    TEST_FRACTION,
    TRAIN_FRACTION,
    SplitSize,
)
from tapcast.plans import preparation, release, retraining, studies
from tapcast.plans.growing_train_set import IncrementalTrainSet
from tapcast.schema import MESSAGE_SCHEMA, STAGED_SCHEMA
from tapcast.sources import files
from tapcast.sources.daily_archive import DailyArchive
from tapcast.sources.history import Run
from tapcast.sources.incremental import PartedTable
from tapcast.sources.scratch import tidy_afterwards
from tapcast.sources.tables import read_table, overwrite_table
from tapcast.sources.topics import (
    BYTES_PER_TRIGGER,
    MESSAGES_PER_TRIGGER,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tapcast.streaming import ingest, replay, scoring

_KAFKA_PREFIX = "kafka:"


def size(text: str) -> SplitSize:
    """Parse a split size as a row count ('500000') or a fraction of all rows ('50/78', '0.6')."""
    return int(text) if text.isdigit() else Fraction(text)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "csv": {"required": True, "help": "folder of labelled CSV click files"},
    "staged": {"required": True, "help": "staged Parquet table"},
    "train": {"required": True, "help": "train table"},
    "test": {"required": True, "help": "test table"},
    "history": {"required": True, "help": "folder of the run history"},
    "models": {"required": True, "help": "folder of published models"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "quarantine": {"required": True, "help": "table of unreadable messages"},
    "files": {
        "required": True,
        "help": "text file, or folder of them, with one unlabelled click per line",
    },
    "source": {"required": True, "help": "input topic: kafka:NAME or a folder"},
    "sink": {"required": True, "help": "topic to publish to: kafka:NAME or a folder"},
    "day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the scheduled day; each is run once",
    },
    "train-size": {
        "type": size,
        "default": TRAIN_FRACTION,
        "help": "rows or share of rows (default %(default)s)",
    },
    "gap-size": {
        "type": size,
        "default": GAP_FRACTION,
        "help": "rows or share of rows (default %(default)s)",
    },
    "test-size": {
        "type": size,
        "default": TEST_FRACTION,
        "help": "rows or share of rows (default %(default)s)",
    },
    "previous-size": {
        "type": size,
        "default": TRAIN_FRACTION,
        "help": "rows or share of rows (default %(default)s)",
    },
    "added-size": {
        "type": size,
        "default": GAP_FRACTION,
        "help": "rows or share of rows (default %(default)s)",
    },
    "output-files": {
        "type": int,
        "help": "files per table (default 12); 0 writes one per task, without a shuffle",
    },
    "learner": {"choices": list(LEARNERS), "default": release.Recipe.learner},
    "experiment": {
        "default": release.Recipe.experiment,
        "help": "series of runs to compete in",
    },
    "replicates": {
        "type": int,
        "default": release.Recipe.replicates,
        "help": "bootstrap resamples",
    },
    "seed": {
        "type": int,
        "default": release.Recipe.seed,
        "help": "seed of the bootstrap",
    },
    "alpha": {
        "type": float,
        "default": release.Recipe.alpha,
        "help": "significance level of the gate",
    },
    "trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "trees of a forest",
    },
    "max-depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "depth of a forest, up to 30",
    },
    "max-bins": {
        "type": int,
        "default": ForestSettings.max_bins,
        "help": "bins per feature of a forest",
    },
    "tuned-forest": {
        "help": "a forest saved by tune, whose settings replace the three above"
    },
    "depths": {
        "type": int,
        "nargs": "+",
        "default": studies.DEPTHS,
        "help": "depths to try",
    },
    "forest": {"required": True, "help": "where to save the chosen forest"},
    "export": {
        "help": "also write the whole table here, with its counts, as a train table for refit"
    },
    "progress": {
        "help": "folder for a record of the sent chunks; with it, a stopped replay can be resumed"
    },
    "archive": {"required": True, "help": "folder of the daily archives"},
    "batch-bytes": {
        "type": int,
        "default": BYTES_PER_TRIGGER,
        "help": "most bytes in a batch from a folder",
    },
    "batch-messages": {
        "type": int,
        "default": MESSAGES_PER_TRIGGER,
        "help": "most messages in a batch from Kafka",
    },
    "retire-to": {
        "help": "folder to which the scored files of a folder topic are moved"
    },
    "chunk-lines": {
        "type": int,
        "default": replay.CHUNK_LINES,
        "help": "lines that are sent together",
    },
    "poll-messages": {
        "type": int,
        "default": scoring.MESSAGES_PER_POLL,
        "help": "most messages in one poll",
    },
    "per-poll": {
        "action": "store_true",
        "help": "publish one message per poll instead of one per click",
    },
    "interval": {
        "default": scoring.POLL_INTERVAL,
        "help": "time between micro-batches (default %(default)s)",
    },
    "once": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "kafka-option": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    },
}
_INITIAL_SIZE_OPTIONS = "train-size gap-size test-size output-files"
_DAILY_SIZE_OPTIONS = "previous-size added-size output-files"
_INGEST_OPTIONS = "poll-messages batch-bytes batch-messages retire-to"
_TRAINING_OPTIONS = (
    "learner experiment replicates seed alpha trees max-depth max-bins tuned-forest"
)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Parse the CSV click files into a Parquet table."""
    preparation.stage_clicks(
        spark, args.csv, args.staged, _resolve_output_files(spark, args)
    )


def stage_new(spark: SparkSession, args: Namespace) -> None:
    """Watch the CSV folder and append each new file to the staged table."""
    ingest.start_staging(
        spark, args.csv, args.staged, args.checkpoint, _get_trigger_interval(args)
    ).awaitTermination()


def prepare_initial(spark: SparkSession, args: Namespace) -> None:
    """Write the initial train and test tables, with a time gap between them."""
    sizes = (args.train_size, args.gap_size, args.test_size)
    preparation.prepare_initial(
        spark,
        args.csv,
        args.staged,
        args.train,
        args.test,
        *sizes,
        _resolve_output_files(spark, args),
    )


def prepare_daily(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the train table from the earliest clicks."""
    sizes = (args.previous_size, args.added_size)
    preparation.prepare_daily(
        spark,
        args.csv,
        args.staged,
        args.train,
        *sizes,
        _resolve_output_files(spark, args),
    )


def extend(spark: SparkSession, args: Namespace) -> None:
    """Add the new CSV files in delivered_on=DATE folders to a growing train table."""
    train_set = IncrementalTrainSet(spark, args.train)
    print(json.dumps([day.isoformat() for day in train_set.extend(args.csv)]))
    if args.export:
        files.require_disjoint_paths(spark, args.csv, args.train, args.export)
        overwrite_table(train_set.read(), args.export)


def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the forest depth on the staged clicks and save the best model with its settings."""
    clicks_df = read_table(spark, args.staged, STAGED_SCHEMA)
    forest_settings = ForestSettings(args.trees, max_bins=args.max_bins)
    print(
        json.dumps(
            [
                row.asDict()
                for row in studies.tune_forest(
                    clicks_df, args.forest, args.depths, forest_settings
                ).collect()
            ]
        )
    )


def refit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model, log the run, and publish the model if it passes the release gate."""
    _print_run_report(
        release.refit(
            spark,
            args.train,
            args.test,
            args.history,
            args.models,
            _build_training_config(args),
        )
    )


def first_release(spark: SparkSession, args: Namespace) -> None:
    """Train and publish the first model, starting from CSV files and an empty run history."""
    sizes = (args.train_size, args.gap_size, args.test_size)
    _print_run_report(
        retraining.first_release(
            spark,
            _build_locations(args),
            *sizes,
            _build_training_config(args),
            _resolve_output_files(spark, args),
        )
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: rebuild the train table, refit the model and apply the release gate."""
    sizes = (args.previous_size, args.added_size)
    output_files = _resolve_output_files(spark, args)
    _print_run_report(
        retraining.retrain_for_day(
            spark,
            _build_locations(args),
            args.day,
            *sizes,
            _build_training_config(args),
            output_files,
        )
    )


def send(spark: SparkSession, args: Namespace) -> None:
    """Replay files of unlabelled clicks to a topic, one message per line."""
    if args.progress:
        topic = _topic(args.sink, replay.RESUMED_SCHEMA, args)
        replay.ResumableReplay(spark, args.progress, topic, args.chunk_lines).run(
            args.files
        )
    else:
        replay.replay_files(
            spark,
            args.files,
            _topic(args.sink, replay.REPLAYED_SCHEMA, args),
            args.chunk_lines,
        )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a topic with the published model, switching to new releases between micro-batches."""
    registry = ModelRegistry(spark, args.models)
    # Fail fast if no model is published, rather than on the first message.
    registry.current()
    score_fn, schema = scoring.score_clicks, scoring.TIMED_PREDICTION_SCHEMA
    if args.per_poll:
        score_fn, schema = scoring.score_whole_polls, scoring.POLL_MESSAGE_SCHEMA
    query = scoring.start_service(
        _build_source(args).read_stream(spark),
        lambda decoded_df: score_fn(decoded_df, registry.current()),
        _topic(args.sink, schema, args),
        args.checkpoint,
        PartedTable(spark, args.quarantine, scoring.TIMED_QUARANTINE_SCHEMA),
        _get_trigger_interval(args),
        partial(scoring.in_polls, poll_messages=args.poll_messages),
    )
    query.awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the scorer's per-click predictions and quarantined messages into daily archives."""
    DailyArchive(
        spark, f"{args.archive}/predictions", args.sink, scoring.TIMED_PREDICTION_SCHEMA
    ).compact()
    DailyArchive(
        spark,
        f"{args.archive}/quarantine",
        args.quarantine,
        scoring.TIMED_QUARANTINE_SCHEMA,
    ).compact()


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    stage: "csv staged output-files",
    stage_new: "csv staged checkpoint interval once",
    prepare_initial: f"csv staged train test {_INITIAL_SIZE_OPTIONS}",
    prepare_daily: f"csv staged train {_DAILY_SIZE_OPTIONS}",
    extend: "csv train export",
    tune: "staged forest depths trees max-bins",
    refit: f"train test history models {_TRAINING_OPTIONS}",
    first_release: f"csv staged train test history models {_INITIAL_SIZE_OPTIONS} {_TRAINING_OPTIONS}",
    daily: f"day csv staged train test history models {_DAILY_SIZE_OPTIONS} {_TRAINING_OPTIONS}",
    send: "files sink progress chunk-lines kafka-option",
    score: f"source sink models checkpoint quarantine per-poll interval once kafka-option {_INGEST_OPTIONS}",
    compact: "sink quarantine archive",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tapcast", description="Predict app downloads from ad clicks on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tapcast {args.run.__name__}").getOrCreate()
    with tidy_afterwards(spark):
        args.run(spark, args)


def _resolve_output_files(spark: SparkSession, args: Namespace) -> int | None:
    return (
        settings.output_files(spark) if args.output_files is None else args.output_files
    )


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.interval


def _build_locations(args: Namespace) -> retraining.Locations:
    return retraining.Locations(
        args.csv, args.staged, args.train, args.test, args.history, args.models
    )


def _build_training_config(args: Namespace) -> release.Recipe:
    forest_settings = ForestSettings(args.trees, args.max_depth, args.max_bins)
    if args.tuned_forest:
        forest_settings = load_forest_settings(SparkSession.active(), args.tuned_forest)
    return release.Recipe(
        args.learner,
        args.experiment,
        args.replicates,
        args.seed,
        args.alpha,
        forest_settings,
    )


def _build_source(args: Namespace) -> Topic:
    topic = _topic(args.source, MESSAGE_SCHEMA, args)
    if isinstance(topic, KafkaTopic):
        return replace(topic, messages_per_trigger=args.batch_messages)
    return replace(topic, bytes_per_trigger=args.batch_bytes, retire_to=args.retire_to)


def _topic(location: str, schema: str, args: Namespace) -> Topic:
    if location.startswith(_KAFKA_PREFIX):
        return KafkaTopic(
            location.removeprefix(_KAFKA_PREFIX), schema, dict(args.kafka_option)
        )
    return FolderTopic(location, schema)


def _print_run_report(run: Run) -> None:
    print(json.dumps(asdict(run)))

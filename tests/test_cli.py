from __future__ import annotations

import json
from fractions import Fraction

from tapcast.cli import main, build_parser
from tapcast.models.registry import ModelRegistry, load_model
from tapcast.sources.topics import FolderTopic
from tapcast.streaming.scoring import PREDICTION_SCHEMA
from tests import made_up


def build_path_args(base_dir, names):
    return [f"--{name}={base_dir}/{name}" for name in names.split()]


def test_size_args_accept_row_counts_or_fractions():
    size_args = ["--train-size=500000", "--gap-size=1/4", "--test-size=0.1"]
    args = build_parser().parse_args(
        ["prepare-initial", *build_path_args("", "csv staged train test"), *size_args]
    )
    assert (args.train_size, args.gap_size, args.test_size) == (
        500_000,
        Fraction(1, 4),
        Fraction(1, 10),
    )


def test_end_to_end_from_csv_to_published_predictions(spark, tmp_path, capsys):
    made_up.write_csv(tmp_path / "csv" / "clicks.csv", made_up.make_clicks())
    pipeline_args = [
        *build_path_args(tmp_path, "csv staged train test history models"),
        "--output-files=2",
    ]
    main(
        [
            "first-release",
            *pipeline_args,
            "--train-size=80",
            "--gap-size=1000",
            "--test-size=400",
        ]
    )
    main(
        [
            "daily",
            *pipeline_args,
            "--day=2024-03-05",
            "--previous-size=80",
            "--added-size=1000",
            "--learner=forest",
        ]
    )
    initial_run, daily_run = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        initial_run["accepted"]
        and daily_run["accepted"]
        and daily_run["best_run_id"] == initial_run["run_id"]
    )

    lines = made_up.make_message_lines(200, seed=1)
    # The last line is intentionally malformed.
    (tmp_path / "files").write_text("\n".join([*lines, "1,2,3"]))
    main(
        [
            "send",
            f"--files={tmp_path}/files",
            f"--sink={tmp_path}/source",
            f"--progress={tmp_path}/progress",
        ]
    )
    main(
        [
            "score",
            *build_path_args(tmp_path, "source sink models checkpoint quarantine"),
            "--poll-messages=100",
            "--once",
        ]
    )
    predictions = (
        FolderTopic(f"{tmp_path}/sink", PREDICTION_SCHEMA)
        .read(spark)
        .orderBy("topic_offset")
        .collect()
    )
    assert [(row.poll_id, row.click_id) for row in predictions] == [
        (offset // 100, int(line.partition(",")[0]))
        for offset, line in enumerate(lines)
    ]
    assert {row.prediction for row in predictions} == {0, 1}
    assert [
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine/*").collect()
    ] == ["field_count"]
    main(["compact", *build_path_args(tmp_path, "sink quarantine archive")])
    assert spark.read.parquet(
        f"{tmp_path}/archive/predictions/days/*/*"
    ).count() == len(lines)


def test_pipeline_steps_run_as_standalone_commands(spark, tmp_path, capsys):
    clicks = made_up.make_clicks(300)
    made_up.write_csv(
        tmp_path / "csv" / "delivered_on=2024-03-01" / "clicks.csv", clicks
    )
    path_args = build_path_args(tmp_path, "csv staged train")
    main(["stage", *path_args[:2], "--output-files=1"])
    main(
        [
            "prepare-initial",
            *path_args,
            f"--test={tmp_path}/test",
            "--test-size=20",
            "--output-files=1",
        ]
    )
    main(
        [
            "prepare-daily",
            *path_args,
            "--previous-size=100",
            "--added-size=50",
            "--output-files=1",
        ]
    )
    main(
        [
            "stage-new",
            *build_path_args(tmp_path, "csv checkpoint"),
            f"--staged={tmp_path}/watched",
            "--once",
        ]
    )
    main(
        [
            "extend",
            path_args[0],
            f"--train={tmp_path}/growing",
            f"--export={tmp_path}/grown",
        ]
    )
    main(
        [
            "refit",
            *build_path_args(tmp_path, "train test history models"),
            "--replicates=5",
        ]
    )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("staged", "watched", "train", "test")
    ]
    assert row_counts == [len(clicks), len(clicks), 150, 20]
    added_dates, run = map(json.loads, capsys.readouterr().out.splitlines())
    assert added_dates == ["2024-03-01"] and run["accepted"]
    assert spark.read.parquet(f"{tmp_path}/grown").count() == len(clicks)

    main(
        [
            "tune",
            path_args[1],
            f"--forest={tmp_path}/tuned",
            "--depths",
            "1",
            "3",
            "--trees=7",
        ]
    )
    refit_args = [
        "refit",
        *build_path_args(tmp_path, "train test history models"),
        "--learner=forest",
        "--experiment=forests",
    ]
    main([*refit_args, f"--tuned-forest={tmp_path}/tuned"])
    (best_result,) = (
        row
        for row in json.loads(capsys.readouterr().out.splitlines()[0])
        if row["chosen"]
    )
    for forest in (
        load_model(spark, f"{tmp_path}/tuned"),
        ModelRegistry(spark, f"{tmp_path}/models").current(),
    ):
        assert (forest.trees.num_rows, forest.depth) == (7, best_result["max_depth"])

from __future__ import annotations

from datetime import date, datetime

import pytest

from tapcast import settings
from tapcast.plans.growing_train_set import IncrementalTrainSet
from tapcast.plans.preparation import (
    validate_click_files,
    build_feature_matrix,
    prepare_daily,
    prepare_initial,
    stage_clicks,
)
from tapcast.queries.preparation import stage_click_files
from tapcast.sources.click_files import HEADER
from tapcast.sources.incremental import UpsertTable
from tapcast.sources.tables import load_clicks, create_local_dataframe
from tests import brute_force, made_up
from tests.support import Stopped, assert_same_rows, session_settings, stop

CLICKS = made_up.make_clicks(300)


def compute_expected_features(clicks):
    return [tuple(row.values()) for row in brute_force.compute_features(clicks)]


def test_staging_maps_fields_by_position_and_overwrites_table(spark, tmp_path):
    csv_path = tmp_path / "csv" / "clicks.csv"
    staged_path = tmp_path / "staged"
    made_up.write_csv(csv_path, CLICKS)
    assert_same_rows(
        stage_clicks(spark, str(csv_path.parent), str(staged_path)), CLICKS
    )
    assert len(list(staged_path.glob("*.parquet"))) == 12

    # Synthetic malformed lines.
    csv_path.write_bytes(
        b'any,names\r\n1,"2",x, 4,5,2024-02-27 10:00:00,never,1,extra\r\n \t\r\n9,8\r\n'
    )
    expected = [
        (1, 2, None, None, 5, datetime(2024, 2, 27, 10), 1),
        (9, 8, None, None, None, None, None),
    ]
    assert_same_rows(
        stage_clicks(spark, str(csv_path.parent), str(staged_path), output_files=1),
        expected,
    )


def test_initial_counts_use_all_clicks_and_daily_counts_use_sample(spark, tmp_path):
    made_up.write_csv(tmp_path / "csv" / "clicks.csv", CLICKS)
    csv_path, staged_path, train_path, test_path = (
        f"{tmp_path}/{name}" for name in ("csv", "staged", "train", "test")
    )
    sorted_clicks = brute_force.sort_by_time(CLICKS)

    prepare_initial(
        spark,
        csv_path,
        staged_path,
        train_path,
        test_path,
        train=150,
        gap=60,
        test=24,
        output_files=2,
    )
    assert_same_rows(
        spark.read.parquet(train_path), compute_expected_features(sorted_clicks)[:150]
    )
    prepare_daily(
        spark,
        csv_path,
        staged_path,
        train_path,
        previous=150,
        added=60,
        output_files=None,
    )
    assert_same_rows(
        spark.read.parquet(train_path), compute_expected_features(sorted_clicks[:210])
    )
    assert_same_rows(
        spark.read.parquet(test_path), compute_expected_features(sorted_clicks)[210:234]
    )


@pytest.mark.parametrize("staged", ["", "/csv/", "/csv/staged"])
def test_staging_rejects_overlapping_input_and_output_paths(spark, tmp_path, staged):
    made_up.write_csv(tmp_path / "csv" / "clicks.csv", CLICKS)
    with pytest.raises(ValueError, match="overlap"):
        stage_clicks(spark, f"{tmp_path}/csv", f"file://{tmp_path}{staged}")
    assert (tmp_path / "csv" / "clicks.csv").exists()


def test_dropped_null_row_counts_are_logged(spark, odd_tables, caplog):
    clicks = made_up.make_clicks()
    train_rows, test_rows = brute_force.split_train_test(clicks)
    with caplog.at_level("INFO", "tapcast"):
        build_feature_matrix(load_clicks(spark, odd_tables))
    assert (
        f"train: {50 * len(clicks) // 78 - len(train_rows)} rows dropped" in caplog.text
    )
    assert (
        f"test: {len(clicks) - 70 * len(clicks) // 78 - len(test_rows)} rows dropped"
        in caplog.text
    )


def test_incomplete_lines_are_quarantined(spark, tmp_path):
    # Synthetic malformed lines.
    lines = [HEADER, "1,2,3,4,5,2024-02-27 10:00:00,,0,", "", '1,"2,3"']
    rows = [("clicks.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    report_df = validate_click_files(
        create_local_dataframe(
            spark, rows, "file_name string, line_no bigint, line_text string"
        ),
        str(tmp_path),
    )
    assert_same_rows(report_df, [("clicks.csv", True, 1, 2, 1, 1, 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [("clicks.csv", 4, 2, '1,"2,3"')]
    )


def test_all_data_lines_are_staged_regardless_of_content_or_input_splits(
    spark, tmp_path
):
    # Synthetic malformed lines.
    click = (1, 2, 3, 4, 5, datetime(2024, 2, 27, 10), 1)
    line = "1,2,3,4,5,2024-02-27 10:00:00,,1"
    lines_by_file = {
        "blank first line.csv": ["", line, "\x0c", "\x00\x00", "\x1a", " \t"],
        "wide.csv": [
            HEADER,
            line + "," * 200_001,
            line + ',"' + "," * 200_001,
            '"1","2" ,3',
        ],
        "no header.csv": [line] * 2000,
        "one line.csv": [line],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "csv" / name).write_text("\n".join(lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 20_000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(
        spark,
        small_partition_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        staged_df = stage_clicks(
            spark, f"{tmp_path}/csv", f"{tmp_path}/staged", output_files=0
        )
    assert_same_rows(
        staged_df,
        [click] * 2002 + [(None,) * 7] * 3 + [(1, None, 3, None, None, None, None)],
    )

    rows = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    lines_df = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    assert (
        sum(
            row.data_lines
            for row in validate_click_files(
                lines_df, f"{tmp_path}/incomplete"
            ).collect()
        )
        == 2006
    )


@pytest.mark.parametrize(
    ("chosen", "expected"), [({}, 12), ({settings.OUTPUT_FILES: 3}, 3)]
)
def test_output_file_count_is_configurable(spark, odd_tables, chosen, expected):
    with session_settings(spark, chosen):
        assert len(stage_click_files(spark, odd_tables).inputFiles()) == expected


def test_incremental_train_set_matches_full_rebuild_and_reads_each_file_once(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    train_set = IncrementalTrainSet(spark, f"{tmp_path}/train")
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    deliveries = [
        (day1, CLICKS[:200]),
        (day3, []),
        (day1, CLICKS[200:210]),
        (day2, CLICKS[210:250]),
    ]
    deliveries.append((day3, CLICKS[250:]))

    def write_delivery(index):
        day, clicks = deliveries[index]
        made_up.write_csv(
            landing_dir / f"delivered_on={day}" / f"clicks [{index}].csv", clicks
        )

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "train").rglob("*.parquet")
        }

    for index in range(3):
        write_delivery(index)
        assert train_set.extend(str(landing_dir)) == [deliveries[index][0]]
    initial_mtimes = get_file_mtimes()
    assert (
        train_set.extend(str(landing_dir)) == [] and get_file_mtimes() == initial_mtimes
    )

    write_delivery(3)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(UpsertTable, "upsert", stop)
        train_set.extend(str(landing_dir))
    assert_same_rows(
        train_set.read().drop("delivered_on"), compute_expected_features(CLICKS[:210])
    )
    write_delivery(4)
    assert train_set.extend(str(landing_dir)) == [day2, day3]
    days = [day for day, clicks in deliveries for _ in clicks]
    assert_same_rows(
        train_set.read(),
        [(day, *row) for day, row in zip(days, compute_expected_features(CLICKS))],
    )
    assert initial_mtimes.items() <= get_file_mtimes().items()

"""Small input tables that cover the skew and edge cases possible in real data.

All data here is synthetic, including the malformed lines and payloads.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.models.logistic import LogisticModel
from tapcast.schema import FEATURES, TABLE_SCHEMAS
from tapcast.sources.click_files import HEADER

START_TIME = datetime(2024, 2, 27)
HOT_IP = 7
INT_MAX = 2**31 - 1

EDGE_CASE_CSV_LINES = [
    "",
    " \t ",
    HEADER,
    "\x0c",
    "\x1a",
    "1,2,3",
    '1,"2" ,"3,4,5,2024-02-27 10:00:00,,0',
    ",,,,,,,",
    "1,2,3,4,5,2024-02-27 10:00:00,,1,extra,cells,",
    '"1","2",3,4,5,"2024-02-27 10:00:00","","0"',
    '1,"2,5",3,4,5,2024-02-27 10:00:00,,0',
    " 1,2 ,+3,-4,005,2024-02-27 10:00:00,,0",
    "1.0,1e3,2147483648,-2147483648,x,2024-02-27 10:00:00,,2",
    "١,２,é,4,5,2024-02-30 10:00:00,,0",
    "1,2,3,4,5,2024-02-27 24:00:00,,0",
    "1,2,3,4,5,2024-02-27T10:00:00,,0",
    "1,2,3,4,5,2024-02-27,,0",
    "1,2,3,4,5,2024-02-27 10:00:00.5,,0",
    "#1,2,3,4,5,1969-12-31 23:59:59,,0",
    "1," + "9" * 20_000 + ",3,4,5,2024-02-27 10:00:00,,0",
]
EDGE_CASE_MESSAGE_LINES = [
    "",
    "click_id,ip,app,device,os,channel,click_time",
    "1,2,3",
    "1,2,3,4,5,6,2024-03-05 10:00:00,",
    "1,2,,4,5,6,2024-03-05 10:00:00",
    '"1",2,3,4,5,6,2024-03-05 10:00:00',
    "1,\t2,3,4,5,6,2024-03-05 10:00:00",
    "1,٢,3,4,5,6,2024-03-05 10:00:00",
    "1,2147483648,3,4,5,6,2024-03-05 10:00:00",
    "9223372036854775808,2,3,4,5,6,2024-03-05 10:00:00",
    "1,2,3,4,5,6,2023-02-29 10:00:00",
    "1,2,3,4,5,6,2024-03-05 10:00:60",
    " 9223372036854775807 , +2 ,-3,004,5,6, 2024-03-05 10:00:00 ",
]


def timestamp_at(seconds: int) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_clicks(count: int = 1500, seed: int = 1) -> list[tuple]:
    """Generate staged clicks. About a third share one IP, a tenth share one timestamp, and a tenth are duplicates."""
    rng = random.Random(seed)
    burst_time = START_TIME + timedelta(days=2, hours=12)
    rows = []
    for _ in range(count * 9 // 10):
        ip = HOT_IP if rng.random() < 0.3 else rng.randrange(60)
        app, device, os, channel = (
            rng.randrange(cardinality) for cardinality in (12, 3, 5, 9)
        )
        click_time = (
            burst_time
            if rng.random() < 0.1
            else START_TIME + timedelta(minutes=rng.randrange(4 * 24 * 60))
        )
        probability = 1 / (
            1 + math.exp(1.5 - 0.3 * app + 0.25 * channel + (ip == HOT_IP))
        )
        row = (
            ip,
            app,
            device,
            os,
            channel,
            click_time,
            int(rng.random() < probability),
        )
        rows.append(tuple(None if rng.random() < 0.02 else value for value in row))
    rows += [(HOT_IP, 1, 1, 1, 1, burst_time, 0)] * (count // 10)
    rows += [(None,) * 7] * 3
    rows += [
        (-1, 1, 1, 1, 1, START_TIME, 2),
        (INT_MAX, 1, 1, 1, None, datetime(1969, 12, 31, 23, 59, 59), 1),
    ]
    rng.shuffle(rows)
    return rows


def csv_line(click: Sequence) -> str:
    return ",".join(
        "" if value is None else str(value) for value in (*click[:6], None, click[6])
    )


def write_csv(path: Path, clicks: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *map(csv_line, clicks)]))


def make_message_lines(count: int, seed: int) -> list[str]:
    """Generate well-formed message lines with duplicate click IDs, skewed towards one ID."""
    rng = random.Random(seed)
    complete_clicks = [click for click in make_clicks(count, seed) if None not in click]
    click_ids = [
        0 if rng.random() < 0.3 else rng.randrange(count) for _ in complete_clicks
    ]
    return [
        ",".join(map(str, (click_id, *click[:6])))
        for click_id, click in zip(click_ids, complete_clicks)
    ]


def make_messages(count: int = 600, seed: int = 2) -> list[tuple]:
    """Generate `click_messages` rows, about a third of them in poll 0.

    Malformed messages appear only in polls 8 to 10, and poll 10 has no valid messages.
    """
    rng = random.Random(seed)
    messages = [
        (0 if rng.random() < 0.3 else rng.randrange(10), line.encode())
        for line in make_message_lines(count, seed)
    ]
    edge_case_payloads = [
        None,
        b"\xff\xfe,2,3,4,5,6,7",
        *(line.encode() for line in EDGE_CASE_MESSAGE_LINES),
    ]
    messages += [
        (8 + index % 2, payload) for index, payload in enumerate(edge_case_payloads)
    ] + [(10, b"noise")]
    rng.shuffle(messages)
    return [
        (
            poll_id,
            index % 3,
            4000 + index,
            START_TIME + timedelta(hours=10 * poll_id, milliseconds=index % 40 * 2501),
            payload,
        )
        for index, (poll_id, payload) in enumerate(messages)
    ]


def logistic_models() -> list[tuple]:
    """Generate three model versions, the second published before the first and all after the first poll."""
    rng = random.Random(3)
    rows = []
    for version, hours in ((1, 35), (2, 15), (5, 60)):
        feature_names = rng.sample(FEATURES, len(FEATURES))
        weights = [
            {"app": 0.3, "channel": -0.25}.get(name, rng.gauss(0, 0.002))
            for name in feature_names
        ]
        weights[feature_names.index("day_of_week")] = 0.1 * version
        rows.append(
            (version, START_TIME + timedelta(hours=hours), -1.5, feature_names, weights)
        )
    return rows


def make_ip_count_threshold_model(threshold: int) -> LogisticModel:
    """Build a model that predicts 1 if and only if `ip_count` exceeds the threshold."""
    return LogisticModel(
        -threshold - 0.5, dict.fromkeys(FEATURES, 0.0) | {"ip_count": 1.0}
    )


def model_to_row(
    model: LogisticModel, version: int = 1, published_at: datetime = START_TIME
) -> tuple:
    return (
        version,
        published_at,
        model.intercept,
        list(model.weights),
        list(model.weights.values()),
    )


def forest_trees() -> list[tuple]:
    def make_leaf(positive_share: float) -> tuple:
        return (None, None, None, None, positive_share)

    stump = [("app", 5.0, 2, 1, None), make_leaf(0.93), make_leaf(0.11)]
    depth_two_tree = [
        ("channel", 3.5, 1, 2, None),
        make_leaf(0.81),
        ("ip_count", 4.0, 3, 4, None),
        make_leaf(0.42),
        make_leaf(0.05),
    ]
    return [(3, stump), (1, depth_two_tree), (2, [make_leaf(0.3)])]


def make_tables() -> dict[str, list[tuple]]:
    return {
        "ad_clicks": _with_download_times(make_clicks()),
        "click_file_lines": _make_click_file_lines(),
        "replay_file_lines": _make_replay_file_lines(),
        "click_messages": make_messages(),
        "logistic_models": logistic_models(),
        "forest_trees": forest_trees(),
        **_make_run_history(),
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_download_times(clicks: Sequence[tuple]) -> list[tuple]:
    rng = random.Random(4)
    delays = [rng.choice([None, -5, 0, 30, 30, rng.randrange(999)]) for _ in clicks]
    return [
        (
            *click[:6],
            None if None in (click[5], delay) else click[5] + timedelta(seconds=delay),
            click[6],
        )
        for click, delay in zip(clicks, delays)
    ]


def _make_click_file_lines() -> list[tuple]:
    lines = [csv_line(click) for click in make_clicks(1200, seed=5)]
    lines_by_file = {
        ("day one.csv", 1): [HEADER, *lines[:700]],
        ("_b%20+é/c=1.csv", 1): ["a,b,c", *lines[700:800], *EDGE_CASE_CSV_LINES],
        ("header only.csv", 2): [HEADER],
        ("blank header.csv", 3): ["", *lines[800:1000]],
        ("no header.csv.gz", 4): lines[1000:],
    }
    return [
        (name, line_number, date(2024, 3, day), text)
        for (name, day), file_lines in lines_by_file.items()
        for line_number, text in enumerate(file_lines, 1)
    ]


def _make_replay_file_lines() -> list[tuple]:
    lines = make_message_lines(300, seed=6)
    padded_lines = [
        f"{pad}{line}{pad}"
        for pad, line in zip([" ", "\t", "\r", "\xa0", "\u3000 "], lines)
    ]
    lines_by_file = {
        "large.csv": [*EDGE_CASE_MESSAGE_LINES, *lines, ""],
        "small é.csv": ["\ufeffa \r b", *padded_lines],
    }
    return [
        (name, line_number, text)
        for name, file_lines in lines_by_file.items()
        for line_number, text in enumerate(file_lines, 1)
    ]


def _make_run_history() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    experiments = [
        (1, "click_model", START_TIME),
        (2, "Click_Model", START_TIME),
        (3, "other", None),
        (4, "unused", START_TIME),
    ]
    runs = []
    metrics = [("unlisted", "roc_auc", 0, 0.5, START_TIME)]
    for run_index in range(60):
        run_id = f"{rng.getrandbits(128):032x}"
        base_auc, stddev = 0.55 + run_index / 1000 + rng.gauss(0, 0.003), rng.choice(
            [0.0, 0.01, 0.01, 0.1]
        )
        values = [
            rng.gauss(base_auc, stddev)
            for _ in range(rng.choice([0, 1, 2, 7, 100, 100]))
        ]
        mean_auc = rng.choice(
            [
                None,
                math.nan,
                0.56,
                *[sum(values) / len(values) if values else base_auc] * 5,
            ]
        )
        started_at = START_TIME + timedelta(days=run_index // 4)
        runs.append(
            (
                run_id,
                rng.choice([2, 2, 2, 3, 9]),
                started_at,
                None,
                "FINISHED",
                mean_auc,
            )
        )
        metrics += [
            (run_id, "roc_auc", step, value, started_at)
            for step, value in enumerate(values)
        ]
        if run_index % 4 == 0:
            logged_at = started_at + timedelta(seconds=run_index % 3)
            metrics += [
                (run_id, "roc_auc", 0, value, logged_at)
                for value in (None, math.nan, math.inf)
            ]
            metrics += [
                (run_id, "roc_auc", 1, None, logged_at),
                *[(run_id, "ROC_AUC", 0, 0.99, logged_at)] * 2,
            ]
    runs.append(("champion", 1, START_TIME, START_TIME, "FINISHED", 0.6))
    metrics += [
        ("champion", "roc_auc", step, rng.gauss(0.6, 0.01), START_TIME)
        for step in range(100)
    ]
    return {"experiments": experiments, "training_runs": runs, "run_metrics": metrics}

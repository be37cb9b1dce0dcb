from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tapcast.operators.sketches import (
    CountMinSketch,
    MisraGriesSketch,
    estimate_distinct_ips,
)
from tapcast.queries import messages, traffic
from tapcast.sources.scratch import materialize
from tapcast.sources.tables import create_local_dataframe
from tests import made_up
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_duckdb_query,
)


def test_approx_ip_counts_are_exact_at_low_cardinality(spark, odd_tables):
    counts = Counter(
        click[0] for click in made_up.make_clicks() if click[0] is not None
    )
    assert_same_rows(traffic.approx_ip_counts(spark, odd_tables), counts.items())


def test_count_min_sketch_respects_size_and_error_bounds_under_collisions(spark):
    clicks_df = spark.range(30_000).selectExpr(
        "int(if(id % 3 = 0, 0, id % 5000)) AS ip", "id % 4 AS day"
    )
    sketch = CountMinSketch(width=500, depth=5)
    summary_df = materialize(sketch.summarize(clicks_df))
    assert summary_df.count() <= 500 * 5
    assert_same_table(sketch.merge(sketch.summarize(clicks_df, ["day"])), summary_df)

    counts = dict(clicks_df.groupBy("ip").count().collect())
    errors = [
        row.estimate - counts[row.ip]
        for row in sketch.estimate(
            summary_df, clicks_df.select("ip").distinct()
        ).collect()
    ]
    plan = get_physical_plan(sketch.estimate(summary_df, clicks_df))
    assert (
        plan.count("BroadcastHashJoin") == 5 and "Exchange hashpartitioning" not in plan
    )
    assert len(errors) == len(counts) and min(errors) >= 0
    assert sum(error > math.e / 500 * 30_000 for error in errors) <= 0.01 * len(errors)


def test_approx_distinct_ips_is_exact_at_low_cardinality(spark, odd_tables):
    clicks = [
        (channel, time.date(), ip)
        for ip, *_, channel, time, _ in made_up.make_clicks()
        if None not in (channel, time)
    ]
    expected = []
    for (channel, day), count in Counter(click[:2] for click in clicks).items():
        clicks_to_date = [
            (date, ip)
            for click_channel, date, ip in clicks
            if click_channel == channel and date <= day and ip is not None
        ]
        daily_ips = {ip for date, ip in clicks_to_date if date == day}
        expected.append(
            (channel, day, count, len(daily_ips), len({ip for _, ip in clicks_to_date}))
        )
    assert_same_rows(traffic.approx_distinct_ips(spark, odd_tables), expected)


def test_distinct_ip_estimates_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    clicks_df = spark.range(90_000).selectExpr(
        "1 AS channel",
        "timestamp_seconds(id div 30000 * 86400) AS click_time",
        "if(id < 30000, NULL, int(id % 45000)) AS ip",
    )
    estimates = estimate_distinct_ips(clicks_df).orderBy("click_date").collect()
    for row, (daily, cumulative) in zip(
        estimates, [(0, 0), (30_000, 30_000), (30_000, 45_000)], strict=True
    ):
        assert (
            abs(row.day_ips - daily) <= 0.03 * daily
            and abs(row.ips_to_date - cumulative) <= 0.03 * cumulative
        )
    estimates_with_duplicates = (
        estimate_distinct_ips(clicks_df.union(clicks_df).repartition(3))
        .orderBy("click_date")
        .collect()
    )
    assert [row[3:] for row in estimates_with_duplicates] == [
        row[3:] for row in estimates
    ]


def test_misra_gries_retains_heavy_hitters_across_batches_within_capacity(spark):
    rng = random.Random(0)
    batches = [
        [1] * 300,
        [rng.randrange(10, 2000) for _ in range(2000)],
        [2] * 400 + list(range(5000, 5300)),
        [],
    ]
    sketch = MisraGriesSketch(capacity=50)
    summary_df = create_local_dataframe(spark, [], MisraGriesSketch.SCHEMA)
    for batch in batches:
        summary_df = materialize(
            sketch.update(
                summary_df,
                create_local_dataframe(spark, [(ip,) for ip in batch], "ip int"),
            )
        )
        assert summary_df.select(F.size("counters")).first()[0] <= 50
    heavy_hitters = sorted(sketch.report(summary_df, share=0.1).collect())
    assert [(row.ip, row.total_messages) for row in heavy_hitters] == [
        (1, 3000),
        (2, 3000),
    ]
    assert all(
        0 <= true_count - row.estimate <= 3000 / 51
        for row, true_count in zip(heavy_hitters, (300, 400))
    )


def test_stream_heavy_hitter_ips(spark, odd_tables):
    counts = Counter(
        run_duckdb_query(odd_tables, messages.DECODE_CLICK_MESSAGES_SQL)[
            "ip"
        ].to_pylist()
    )
    expected = [
        (ip, count, counts.total())
        for ip, count in counts.items()
        if count >= 0.005 * counts.total()
    ]
    assert_same_rows(messages.stream_heavy_hitter_ips(spark, odd_tables), expected)

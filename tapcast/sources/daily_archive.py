"""Compact the many small per-batch outputs of an unbounded stream into a date-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.functions.clock import utc_date
from tapcast.sources import files
from tapcast.sources.incremental import PartedTable, format_batch_name
from tapcast.sources.lease import exclusive_run
from tapcast.sources.tables import overwrite_table, create_local_dataframe

_DATE_PARTITION_EXPR = (
    "concat('sent_date=', coalesce(string(sent_date), '__HIVE_DEFAULT_PARTITION__'))"
)


class DailyArchive:
    """An archive of a folder topic or multipart table, partitioned by the UTC date of `sent_at`.

    A compaction records its input batches, rewrites the affected partitions, and then moves the
    batches and the superseded partitions to `retired`. Each partition is read from the latest
    completed compaction that wrote it, so an interruption never loses or duplicates rows.
    The stream can keep running during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, batches_path: str, schema: str):
        self._spark, self._path = spark, path
        self._batches = PartedTable(spark, batches_path, schema)
        self._plans = PartedTable(spark, f"{path}/plans", "batch string")
        self._days = PartedTable(spark, f"{path}/days", schema)

    def read(self) -> DataFrame:
        """Read the archived rows with their `sent_date`."""
        return _with_sent_date(self._days.read(list(self._in_force().values())))

    def compact(self) -> None:
        with exclusive_run(self._spark, f"{self._path}/lease"):
            for last_plan in self._plans.last():
                self._carry_out(last_plan)
            pending_batches = []
            for name in self._batches.names():
                # A stream that stopped before checkpointing replays its last batch, even if it is already archived.
                if files.exists(self._spark, f"{self._path}/retired/batches/{name}"):
                    self._retire(name)
                else:
                    pending_batches.append((name,))
            if pending_batches:
                plan = format_batch_name(self._plans.batches())
                self._plans.add(
                    create_local_dataframe(
                        self._spark, pending_batches, self._plans.schema
                    ).coalesce(1),
                    plan,
                )
                self._carry_out(plan)

    def _carry_out(self, plan: str) -> None:
        batch_names = [row.batch for row in self._plans.read([plan]).collect()]
        if not self._days.has(plan):
            new_df, active_partitions = (
                _with_sent_date(self._batches.read(batch_names)),
                self._in_force(),
            )
            affected_days = [
                day
                for (day,) in new_df.selectExpr(_DATE_PARTITION_EXPR)
                .distinct()
                .collect()
            ]
            existing_df = _with_sent_date(
                self._days.read(
                    [
                        active_partitions[day]
                        for day in affected_days
                        if day in active_partitions
                    ]
                )
            )
            merged_df = new_df.unionByName(existing_df).hint("rebalance", "sent_date")
            overwrite_table(
                merged_df, self._days.location(plan), partition_by=["sent_date"]
            )
        for name in filter(self._batches.has, batch_names):
            self._retire(name)
        active_partitions = self._in_force()
        for source_plan, day in self._day_folders():
            if active_partitions[day] != f"{source_plan}/{day}":
                folder = self._days.location(f"{source_plan}/{day}")
                files.retire(
                    self._spark, folder, f"{self._path}/retired/days/{source_plan}"
                )

    def _retire(self, batch: str) -> None:
        files.retire(
            self._spark, self._batches.location(batch), f"{self._path}/retired/batches"
        )

    def _day_folders(self) -> list[tuple[str, str]]:
        plans = self._days.names()
        return [
            (plan, day.name)
            for plan in plans
            for day in files.list_entries(self._spark, self._days.location(plan))
        ]

    def _in_force(self) -> dict[str, str]:
        return {day: f"{plan}/{day}" for plan, day in self._day_folders()}


def _with_sent_date(df: DataFrame) -> DataFrame:
    return df.withColumn("sent_date", utc_date("sent_at"))

"""A training table that ingests new files incrementally and always matches a full rebuild."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapcast.operators.features import (
    join_counts,
    count_tables,
    summed_counts,
    with_time_parts,
)
from tapcast.schema import COUNT_TABLE_SCHEMA, STAGED_SCHEMA
from tapcast.sources.click_files import list_deliveries, read_deliveries
from tapcast.sources.incremental import UpsertTable, PartedTable, format_batch_name
from tapcast.sources.scratch import materialize


class IncrementalTrainSet:
    """Clicks with their features, updated at a cost that scales with the new files rather than the full history.

    A new click can increase the counts of existing rows from any date, so counts are stored separately, once per key.
    An update records its files, appends their clicks, and finally upserts their counts, which commits
    the batch. An interrupted update is resumed with the same files before the next one starts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = PartedTable(
            spark, f"{path}/files", "path string, delivered_on date"
        )
        self._clicks = PartedTable(
            spark, f"{path}/clicks", f"delivered_on date, {STAGED_SCHEMA}"
        )
        self._counts = UpsertTable(
            spark, f"{path}/counts", COUNT_TABLE_SCHEMA, summed_counts
        )

    def read(self) -> DataFrame:
        clicks = self._clicks.read(
            [format_batch_name(batch_id) for batch_id in range(self._counts.batches())]
        )
        return join_counts(
            with_time_parts(clicks),
            materialize(self._counts.read(), partition_by="feature"),
        )

    def extend(self, csv_folder: str) -> list[date]:
        """Add the files under `delivered_on=<date>` that the table lacks, and return their dates."""
        batch_id, dates = self._counts.batches(), set()
        if self._files.has(format_batch_name(batch_id)):
            batch_id, dates = batch_id + 1, self._apply(batch_id)
        new_files = materialize(
            list_deliveries(self._spark, csv_folder).join(
                self._files.read(), "path", "anti"
            )
        )
        if not new_files.isEmpty():
            self._files.add(new_files, format_batch_name(batch_id))
            dates |= self._apply(batch_id)
        return sorted(dates)

    def _apply(self, batch_id: int) -> set[date]:
        batch_name = format_batch_name(batch_id)
        dates_by_path = dict(self._files.read([batch_name]).collect())
        self._clicks.add(read_deliveries(self._spark, list(dates_by_path)), batch_name)
        self._counts.upsert(
            count_tables(with_time_parts(self._clicks.read([batch_name]))), batch_id
        )
        return set(dates_by_path.values())

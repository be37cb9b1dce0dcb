"""Incremental Parquet tables with idempotent batch writes.

Each write goes to its own folder and becomes visible only after Spark commits it. A job that
restarts and replays its last batch therefore never loses or duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapcast.sources import files
from tapcast.sources.tables import overwrite_table, create_local_dataframe

_BATCH_PREFIX = "batch-"


def format_batch_name(batch_id: int) -> str:
    """Return a zero-padded part name that sorts in batch ID order."""
    return f"{_BATCH_PREFIX}{batch_id:012d}"


@dataclass(frozen=True)
class PartedTable:
    """A table made of named parts, each written at most once."""

    spark: SparkSession
    path: str
    schema: str

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of the committed parts."""
        return [
            entry.name
            for entry in files.list_entries(self.spark, self.path)
            if self.has(entry.name)
        ]

    def last(self) -> list[str]:
        """Return a list holding the last committed part in name order, or an empty list if there is none."""
        names_desc = (
            entry.name for entry in reversed(files.list_entries(self.spark, self.path))
        )
        return next(([name] for name in names_desc if self.has(name)), [])

    def batches(self) -> int:
        """Return the batch ID after the last committed one, for parts named by `format_batch_name`."""
        return sum(int(name.removeprefix(_BATCH_PREFIX)) + 1 for name in self.last())

    def add(self, df: DataFrame, name: str) -> None:
        """Write `df` as a part, unless that part is already committed."""
        if not self.has(name):
            overwrite_table(df.to(StructType.fromDDL(self.schema)), self.location(name))

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        names = self.names() if names is None else names
        if not names:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.location, names))


class UpsertTable:
    """A table with one row per key, built by upserting a stream's batches 0, 1, 2, ...

    `merge` reduces rows of the table's schema to one per key and must be commutative and associative,
    such as a sum or maximum. To avoid the cost of a full rewrite per batch, every second batch is
    compacted with the previous one, every fourth with the previous three, and so on. After n batches,
    both the number of parts and the number of writes per row are at most log2(n) + 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._parts = PartedTable(spark, path, schema)
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. Batches that were already applied are ignored."""
        if batch_id < self.batches():
            return
        parts_to_compact = [
            name
            for name in _list_parts_after_batch(batch_id - 1)
            if name not in _list_parts_after_batch(batch_id)
        ]
        merged_df = self._merge(
            df.select(*self._columns).unionByName(self._parts.read(parts_to_compact))
        )
        self._parts.add(merged_df, format_batch_name(batch_id))

    def read(self) -> DataFrame:
        active_parts = self._in_force()
        stored_df = self._parts.read(active_parts)
        return (
            self._merge(stored_df).select(*self._columns)
            if len(active_parts) > 1
            else stored_df
        )

    def stored_rows(self) -> int:
        """Count the rows in the active parts before merging, as a cheap upper bound on the number of keys."""
        return self._parts.read(self._in_force()).count()

    def batches(self) -> int:
        """Return the number of applied batches."""
        return self._parts.batches()

    def superseded(self) -> list[str]:
        """Return the paths of parts that have been compacted into later ones."""
        committed_parts = self._parts.names()
        active_parts = self._in_force()
        return [
            self._parts.location(name)
            for name in committed_parts
            if name not in active_parts
        ]

    def retire_superseded(self) -> None:
        """Move superseded parts to `_retired`. Call only once reads started before the last upsert have finished."""
        for location in self.superseded():
            files.retire(self._parts.spark, location, self._parts.location("_retired"))

    def _in_force(self) -> list[str]:
        return _list_parts_after_batch(self.batches() - 1)


def _list_parts_after_batch(batch_id: int) -> list[str]:
    """List the active parts of an `UpsertTable` after a batch: one per set bit in the batch count."""
    names, batch_count = [], batch_id + 1
    while batch_count:
        names.append(format_batch_name(batch_count - 1))
        batch_count &= batch_count - 1
    return names

"""Bulk shuffling of hash records.

Some operators shuffle a few numbers for every word in the corpus. One Spark row per record would
cost several times as much space and time as the text itself. Instead, all of a batch's records for
one bucket are packed into the binary columns of a single row (a parcel).
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapcast.llm.arrays import to_binary_array, get_bytes_and_offsets, find_runs
from tapcast.sources.tables import create_local_dataframe

PILE_RECORDS = 2_000_000


class Records(SimpleNamespace):
    """Columnar records stored as named arrays of equal length. Indexing selects the same rows from every array."""

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def __getitem__(self, indices: np.ndarray | slice) -> Records:
        return Records(**{name: column[indices] for name, column in vars(self).items()})

    def replace(self, **columns: np.ndarray | int) -> Records:
        return Records(
            **vars(self)
            | {
                name: np.broadcast_to(value, len(self))
                for name, value in columns.items()
            }
        )

    def followed_by(self, *others: Records) -> Records:
        return Records(
            **{
                name: np.concatenate([vars(part)[name] for part in (self, *others)])
                for name in vars(self)
            }
        )


class RecordLayout:
    """Field names and NumPy dtypes of a record type."""

    def __init__(self, **dtypes: type | tuple) -> None:
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = "bucket int, " + ", ".join(f"{name} binary" for name in dtypes)

    def deal(self, records: Records, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the records into one row per non-empty bucket, preserving their order within each bucket."""
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(buckets, kind="stable")
        starts, _ = find_runs(buckets[order])
        bounds = np.append(starts, len(order))
        columns = {
            name: to_binary_array(
                vars(records)[name].take(order, axis=0).astype(dtype.base, copy=False),
                bounds,
            )
            for name, dtype in self._types.items()
        }
        return pa.record_batch(
            {"bucket": buckets[order[starts]].astype(np.int32), **columns}
        )

    def regroup(self, packed_df: DataFrame, buckets: int) -> DataFrame:
        """Shuffle bucket n to partition n. An empty placeholder row ensures the tasks run even with no records."""
        placeholder_df = create_local_dataframe(
            packed_df.sparkSession, [(0, *[b""] * len(self._types))], self.schema
        )
        return packed_df.union(placeholder_df).repartitionById(buckets, "bucket")

    def gather(
        self,
        batches: Iterable[pa.RecordBatch],
        combine: Callable[[Records], Records] | None = None,
    ) -> Records:
        """Unpack and concatenate all records. `combine` is applied incrementally to merge records with equal keys."""
        accumulated = self._nothing()
        for buffer in self._piles(batches):
            accumulated = accumulated.followed_by(*buffer)
            buffer.clear()
            accumulated = combine(accumulated) if combine else accumulated
        return accumulated

    def gather_shedding(
        self,
        batches: Iterable[pa.RecordBatch],
        flush: Callable[[Records], tuple[Records, pa.RecordBatch]],
    ) -> Generator[pa.RecordBatch, None, Records]:
        """Like `gather`, for records that cannot be merged, without requiring a hot key to fit in memory.

        As records accumulate, `flush` splits them into records to retain and packed rows to yield immediately.
        """
        accumulated = self._nothing()
        for buffer in self._piles(batches):
            if len(accumulated):
                accumulated, flushed_batch = flush(accumulated)
                yield flushed_batch
            accumulated = accumulated.followed_by(*buffer)
            buffer.clear()
        return accumulated

    def _nothing(self) -> Records:
        return Records(
            **{name: np.empty(0, dtype) for name, dtype in self._types.items()}
        )

    def _piles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[Records]]:
        buffer: list[Records] = []
        for batch in batches:
            if sum(map(len, buffer)) >= PILE_RECORDS:
                yield buffer
                buffer = []
            columns = {
                name: np.frombuffer(get_bytes_and_offsets(batch[name])[0], dtype)
                for name, dtype in self._types.items()
            }
            buffer.append(Records(**columns))
        yield buffer

"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.sources.scratch import materialize

_SAMPLES_PER_HOT_KEY = 200
_SINGLE_PARTITION_MAX_ROWS = 5000
# A key that would fill this many tasks is hot, regardless of its share of the rows.
_HOT_TASKS = 2
_known_rows: ContextVar[float] = ContextVar(
    "rows of the largest input", default=math.inf
)


@contextmanager
def counted_input(rows: int) -> Iterator[None]:
    """Declare the block's input row count. Hot key detection is skipped if it is too low for any key to be hot."""
    token = _known_rows.set(rows)
    try:
        yield
    finally:
        _known_rows.reset(token)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition by `keys`, choosing the number of partitions from the estimated row count `size`.

    A very small `counted_input` is coalesced to one partition, which is cheaper than a shuffle.
    """
    if _known_rows.get() <= _SINGLE_PARTITION_MAX_ROWS:
        return rows.coalesce(1)
    num_partitions = settings.compute_required_partitions(rows.sparkSession, size)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1
        else rows.repartition(*keys)
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` whose row counts exceed the target size of a shuffle partition.

    `spreads` maps each hot key's hash to its number of salt buckets (the partitions it would fill), so it has
    no more entries than there are partitions. The object is falsy if no key is hot. `hot_rows` is the estimated
    row count of the hot keys. `other_rows` is the estimate for all other keys, or 0 if negligible.
    """

    keys: Sequence[str]
    spreads: Mapping[int, int]
    other_rows: float = 0
    hot_rows: float = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling the key columns in a single pass.

        The estimate only selects the execution strategy for a key. Every strategy processes all rows
        and returns the same exact result.
        """
        num_partitions = settings.get_shuffle_partitions(rows.sparkSession)
        threshold = settings.get_hot_key_threshold(rows.sparkSession)
        if _known_rows.get() <= threshold:
            return cls(keys, {})
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        sampled_keys = rows.select(F.xxhash64(*keys).alias("key")).sample(
            fraction, seed=0
        )
        # The rollup adds the total sample count under the null key.
        candidates = (
            sampled_keys.rollup("key")
            .count()
            .filter(F.col("count") > threshold * fraction)
        )
        key_counts = dict(
            candidates.orderBy(F.desc("count"), "key")
            .limit(num_partitions + 1)
            .collect()
        )
        total = key_counts.get(None, 0)
        max_size = _HOT_TASKS * settings.get_rows_per_task(rows.sparkSession) * fraction
        target_size = max(threshold * fraction, min(total / num_partitions, max_size))
        if len(key_counts) > num_partitions and min(key_counts.values()) > target_size:
            key_counts = dict(candidates.filter(F.col("count") > target_size).collect())
        hot_counts = {
            key: size
            for key, size in key_counts.items()
            if key is not None and size > target_size
        }
        salt_buckets = {
            key: math.ceil(size / target_size) for key, size in hot_counts.items()
        }
        return cls(
            keys,
            salt_buckets,
            (total - sum(hot_counts.values())) / fraction,
            sum(hot_counts.values()) / fraction,
        )

    def __bool__(self) -> bool:
        return bool(self.spreads)

    def holds(self) -> Column:
        """Return a predicate that is true for hot keys and false otherwise. Null is treated as a regular value."""
        return F.xxhash64(*self.keys).isin(list(self.spreads))

    def spread(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        salt_buckets = F.expr(
            f"map({', '.join(f'{key}L, {buckets}' for key, buckets in self.spreads.items())})"
        )
        return F.when(self.holds(), salt_buckets[F.xxhash64(*self.keys)]).otherwise(1)

    def look_up(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str] = (),
        size: float = 0,
    ) -> DataFrame:
        """Left-join on the keys, salting hot keys in `rows` and replicating their `lookup` rows per salt bucket.

        The salt uses the hash of the `salt_by` columns (all columns by default). If `size`, the estimated row count
        of `rows`, is given, larger inputs get more partitions instead of larger ones.
        """
        return self._salted_join(rows, lookup, salt_by, "left", size)

    def join(
        self, rows: DataFrame, lookup: DataFrame, salt_by: Sequence[str] = ()
    ) -> DataFrame:
        """Inner-join on the keys, salting hot keys as in `look_up`."""
        return self._salted_join(rows, lookup, salt_by, "inner")

    def _salted_join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str,
        size: float = 0,
    ) -> DataFrame:
        keys = list(self.keys)
        if not self:
            return _sized_join(rows, lookup, keys, how, size)
        if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise TypeError(
                f"the keys {keys} are salted by their hash, so they need the same types on both sides"
            )
        # Unlike a random number, the input partition ID keeps the salt deterministic across task retries.
        salt = F.pmod(
            F.spark_partition_id() + F.hash(*salt_by or rows.columns).cast("long"),
            self.spread(),
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), self.spread() - 1))
        )
        return _sized_join(
            rows.withColumn("_salt", salt),
            replicated_lookup,
            [*keys, "_salt"],
            how,
            size,
        ).drop("_salt")


def _sized_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, size: float
) -> DataFrame:
    """Join on `keys`, repartitioning first if an estimated `size` rows need more partitions than the session default."""
    num_partitions = (
        settings.compute_required_partitions(rows.sparkSession, size) if size else 1
    )
    if num_partitions > settings.get_shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys)
    return rows.join(lookup, keys, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its row count is within the broadcast threshold."""
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() <= settings.get_broadcast_threshold(rows.sparkSession)
        else materialized
    )


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int | None = None,
    key_source: DataFrame | None = None,
    row_weight: int = 1,
    size: float = 0,
) -> DataFrame:
    """Left-join a lookup table with one row per key, handling key skew in `rows`.

    A small lookup is broadcast. A large one uses a shuffle join with the hot keys salted.
    Pass `lookup_rows` if the lookup is already materialized and counted. In a chain of joins, pass the
    unjoined input as `key_source` so that hot key detection does not evaluate the chain. A wide lookup row
    counts as `row_weight` rows of a few integers. `size` is the estimated row count of `rows`, if known.
    """
    if lookup_rows is None:
        lookup = materialize(lookup)
        lookup_rows = lookup.count()
    if lookup_rows * row_weight <= settings.get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return HotKeys.of(rows if key_source is None else key_source, keys).look_up(
        rows, lookup, size=size
    )

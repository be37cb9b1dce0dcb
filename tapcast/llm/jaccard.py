"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations (Wang et al., 2016).

Shingles are sorted by corpus frequency, and similar sets must share a shingle in their prefixes.
A frequent shingle would generate many false candidates, so the prefix is extended until similar
sets must share two or three shingles, and those combinations are indexed instead.

To avoid all-pairs comparison within a signature, a few pivots are compared with the members outside
their connected component and then dropped; a signature is resolved once a single component remains.
A cluster of near-duplicates therefore needs a roughly linear number of comparisons, and no edge
that would merge two components is missed. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcast.functions.columns import evaluate_once
from tapcast.llm.arrays import (
    split_batches,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    frequent_value_mask,
    lengths_to_offsets,
    chunk_slices,
    find_runs,
    segment_sums,
)
from tapcast.llm.components import connected_components
from tapcast.llm.frames import (
    select_text_bytes,
    sort_partitions,
    deduplicate_by_id,
    materialize,
    materialize_with_cleanup,
    estimate_num_partitions,
    total_text_bytes,
    wrap_rows,
)
from tapcast.llm.parcels import RecordLayout, Records
from tapcast.llm.words import distinct_per_text, hash_shingles, split_words
from tapcast.operators.skew import HotKeys, look_up

# A document's shingle and its partial frequency. Frequency 0 marks a size record, whose `token` holds the set size.
_TOKENS = RecordLayout(token=np.uint64, doc=np.int64, frequency=np.uint16)
_SATURATED_FREQUENCY = np.iinfo(np.uint16).max
_BYTES_PER_TASK = 6 << 20
_POSTING_SCHEMA = "signature long, doc_id long, size long, reach long"
_SET_SCHEMA = "doc_id long, size long, tokens array<long>, frequencies array<int>, sum long, mixed_sum long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Join settings: two sets of `words`-word shingles match if their Jaccard similarity is at least `percent`%.

    Shingles with a document frequency above `pairs_above` are indexed in pairs, and above `triples_above`
    in triples. These two thresholds only affect performance, never results.
    """

    words: int = 5
    percent: int = 80
    pairs_above: int = 8
    triples_above: int = 64

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.pairs_above <= self.triples_above
        ):
            raise ValueError(f"{self} is out of range")

    def is_met(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def signatures(
        self, size: int, tokens: list[int], frequencies: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (signature, reach) for a set, given the shingles it shares with other sets, rarest first.

        `reach` is an upper bound on the overlap with any set that shares no earlier signature. Shingles are only
        combined within small hash groups, which keeps the signature count linear. A pair is grouped by its smaller
        set size rounded down to a power of two, so each set emits signatures for every level a match could have.
        """
        min_overlap = -(-size * self.percent // 100)
        for level in range(min_overlap.bit_length(), size.bit_length() + 1):
            num_groups = self._groups(1 << level - 1)
            max_overlap = len(tokens)
            seen_by_group = defaultdict(list)
            for token, frequency in zip(tokens, frequencies):
                if max_overlap < min_overlap:
                    break
                num_extra_tokens = (
                    (frequency > self.pairs_above) + (frequency > self.triples_above)
                    if num_groups
                    else 0
                )
                group = (
                    seen_by_group[num_extra_tokens, token % num_groups]
                    if num_extra_tokens
                    else []
                )
                for extra_tokens in combinations(group, num_extra_tokens):
                    yield reduce(xor, extra_tokens, token ^ level), max_overlap
                max_overlap -= len(group) >= num_extra_tokens
                group.append(token)

    def _groups(self, size: int) -> int:
        """Return the number of hash groups: one per two shingles of the base prefix, or 0 to index single shingles.

        Each group extends the prefix by up to three shingles, which may not fit for tiny sets or low thresholds.
        """
        target_groups = -(-size * (100 - self.percent) // 200)
        max_groups = (size * self.percent - 1) // 300
        return min(target_groups, max_groups) if 2 * max_groups >= target_groups else 0


def similarity_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` and `component_id` (the smallest id in its component).

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle counts as a
    single shingle; a null, empty or blank text has no shingles and matches nothing. For duplicate ids,
    the row with the max text is used. Rows with a null id are dropped.
    """
    sets, duplicates, distinct_sets = _build_shingle_sets(docs, similarity)
    components = _find_components(distinct_sets, duplicates, similarity)
    return sets.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return similar document pairs as (doc_id, linked_id, jaccard), where `linked_id` is the smaller id.

    Nulls, blank texts and duplicate ids are handled as in `similarity_components`.
    Documents with identical sets are paired only with the smallest id among them, which represents them all.
    Output is quadratic in the size of a near-duplicate cluster, so use the components for deduplication.
    """
    _, duplicates, distinct_sets = _build_shingle_sets(docs, similarity)
    members = _build_postings(distinct_sets, similarity).withColumns(
        {"component_id": F.col("doc_id"), "is_pivot": F.lit(True)}
    )
    edges = _verify_pairs(
        _candidates(members, HotKeys.of(members, ["signature"]), similarity),
        distinct_sets,
        similarity,
    )
    return edges.union(duplicates.withColumn("jaccard", F.lit(1.0))).withColumnRenamed(
        "pivot", "linked_id"
    )


def deduplicate_by_component(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document of each component, plus any rows with a null id. All columns are preserved."""
    components = materialize_with_cleanup(
        docs.sparkSession, lambda: similarity_components(docs, similarity)
    )
    duplicates = components.filter("component_id < doc_id")
    return (
        wrap_rows(deduplicate_by_id(docs))
        .join(duplicates, "doc_id", "anti")
        .select("row.*")
    )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, exact duplicates as (doc_id, first), and the remaining sets that could have a match."""
    texts = select_text_bytes(deduplicate_by_id(docs)).filter("doc_id IS NOT NULL")
    sets = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_shared_shingles(texts, similarity)
    )
    key_cols = ["size", "sum", "mixed_sum"]
    fingerprints = sets.filter("sum IS NOT NULL").select("doc_id", *key_cols)
    canonical_ids = fingerprints.groupBy(*key_cols).agg(F.min("doc_id").alias("first"))
    duplicates = materialize(
        look_up(fingerprints, canonical_ids, key_cols, row_weight=4)
        .filter("doc_id > first")
        .select("doc_id", "first")
    )
    distinct_sets = materialize(
        sets.filter("size(tokens) > 0").join(duplicates, "doc_id", "anti")
    )
    return sets, duplicates, distinct_sets


def _find_shared_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each set's size and, if it shares enough shingles to match, those shingles in global frequency order."""
    buckets = estimate_num_partitions(texts, total_text_bytes(texts), _BYTES_PER_TASK)
    tokens = sort_partitions(texts).mapInArrow(
        partial(_emit_tokens, similarity, buckets), _TOKENS.schema
    )
    counted = _TOKENS.regroup(tokens, buckets).mapInArrow(
        partial(_count_tokens, buckets), _TOKENS.schema
    )
    return _TOKENS.regroup(materialize(counted), buckets).mapInArrow(
        partial(_order_tokens, similarity), _SET_SCHEMA
    )


def _emit_tokens(
    similarity: SimilaritySettings, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit shingles partitioned by hash for counting.

    To avoid skew, a shingle that is hot within a batch gets the saturated frequency. Only its first
    occurrence is partitioned by hash; the rest are partitioned by document.
    """
    for batch in split_batches(batches):
        words = split_words(*get_bytes_and_offsets(batch["text"]))
        tokens, offsets = distinct_per_text(
            *hash_shingles(words, similarity.words, keep_short=True)
        )
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.diff(offsets)
        is_hot = frequent_value_mask(tokens, similarity.triples_above)
        records = Records(
            token=tokens,
            doc=np.repeat(doc_ids, sizes),
            frequency=np.where(is_hot, _SATURATED_FREQUENCY, 1),
        )
        records = records.followed_by(
            Records(token=sizes.astype(np.uint64), doc=doc_ids).replace(frequency=0)
        )
        partition_by_doc = records.frequency != 1
        partition_by_doc[_firsts(tokens, is_hot)] = False
        partition_keys = records.token.copy()
        partition_keys[partition_by_doc] = mix64(records.doc[partition_by_doc])
        yield _TOKENS.deal(records, partition_keys % buckets)


def _count_tokens(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the shingles that occur in multiple documents with their frequencies, partitioned by document."""

    def flush_hot_tokens(buffered: Records) -> tuple[Records, pa.RecordBatch]:
        flush_mask = (buffered.frequency > 0) & frequent_value_mask(
            buffered.token, _SATURATED_FREQUENCY
        )
        buffered.frequency[flush_mask] = _SATURATED_FREQUENCY
        flush_mask[_firsts(buffered.token, flush_mask)] = False
        return buffered[~flush_mask], _TOKENS.deal(
            buffered[flush_mask], mix64(buffered.doc[flush_mask]) % buckets
        )

    records = yield from _TOKENS.gather_shedding(batches, flush_hot_tokens)
    size_records = records[records.frequency == 0]
    records = records[records.frequency > 0]
    records = records[np.argsort(records.token)]
    starts, counts = find_runs(records.token)
    totals = np.minimum(
        np.add.reduceat(records.frequency, starts, dtype=np.int64), _SATURATED_FREQUENCY
    )
    records = records.replace(frequency=np.repeat(totals.astype(np.uint16), counts))
    records = records[records.frequency > 1].followed_by(size_records)
    records = records[np.argsort(records.doc)]
    yield _TOKENS.deal(records, mix64(records.doc) % buckets)


def _firsts(tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct token selected by `mask`."""
    return np.flatnonzero(mask)[np.unique(tokens[mask], return_index=True)[1]]


def _order_tokens(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = _TOKENS.gather(batches)
    records = records[np.lexsort((records.token, records.frequency, records.doc))]
    starts, counts = find_runs(records.doc)
    sizes = records.token[starts].astype(np.int64)
    can_match = 100 * (counts - 1) >= similarity.percent * sizes
    shared = records[np.repeat(can_match, counts) & (records.frequency > 0)]
    offsets = lengths_to_offsets((counts - 1) * can_match)
    # A set can only be an exact duplicate if all its shingles are shared. Two hash sums serve as its fingerprint.
    skip_fingerprint = (counts - 1 < sizes) | (sizes == 0)
    yield pa.record_batch(
        {
            "doc_id": records.doc[starts],
            "size": sizes,
            "tokens": to_list_array(shared.token.view(np.int64), offsets),
            "frequencies": to_list_array(shared.frequency.astype(np.int32), offsets),
            "sum": pa.array(
                segment_sums(shared.token, offsets).view(np.int64),
                mask=skip_fingerprint,
            ),
            "mixed_sum": pa.array(
                segment_sums(mix64(shared.token), offsets).view(np.int64),
                mask=skip_fingerprint,
            ),
        }
    )


def _emit_signatures(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["size"].to_numpy(), 200_000):
            sets = zip(
                *[
                    column.to_numpy(zero_copy_only=False)
                    for column in batch[chunk].columns
                ]
            )
            postings = [
                (signature, doc_id, size, max_overlap)
                for doc_id, size, tokens, frequencies in sets
                for signature, max_overlap in similarity.signatures(
                    int(size), tokens.tolist(), frequencies.tolist()
                )
            ]
            columns = np.array(postings, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                list(columns), ["signature", "doc_id", "size", "reach"]
            )


def _build_postings(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    projected = sets.select("doc_id", "size", "tokens", "frequencies")
    return materialize(
        projected.mapInArrow(partial(_emit_signatures, similarity), _POSTING_SCHEMA)
    )


def _find_components(
    sets: DataFrame, duplicates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the connected components of the similarity graph, using more pivots per signature on each pass."""
    postings = _build_postings(sets, similarity)
    members = postings.withColumn("component_id", F.col("doc_id"))
    hot_keys = HotKeys.of(postings, ["signature"])
    components = duplicates.toDF("doc_id", "component_id")
    num_pivots = 1
    while not (
        members := materialize(_with_pivots(members, hot_keys, num_pivots, similarity))
    ).isEmpty():
        edges = _verify_pairs(
            _candidates(members, hot_keys, similarity), sets, similarity
        )
        components = connected_components(edges.drop("jaccard").union(components))
        pending = members.filter("NOT is_pivot AND NOT is_last_pass").select(
            *postings.columns
        )
        if pending.isEmpty():
            break
        members = pending.join(components, "doc_id", "left")
        members = members.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        num_pivots = 16 * num_pivots
    return components


def _with_pivots(
    members: DataFrame,
    hot_keys: HotKeys,
    num_pivots: int,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the members of signatures that still span multiple components, flagging about `num_pivots` pivots each.

    The first pivot is the most central member. Later pivots are sampled from outside the largest component,
    since its members never need to be compared with each other.
    """
    centrality = F.xxhash64("doc_id") / 2.0**90 + F.col("reach") / F.col("size")
    agg_exprs = [F.min("size").alias("size"), F.max("centrality").alias("centrality")]
    unresolved_signatures = materialize(
        members.withColumn("centrality", centrality)
        .groupBy("signature", "component_id")
        .agg(F.count("*").alias("members"), *agg_exprs)
        .groupBy("signature")
        .agg(
            F.max_by("component_id", "members"),
            F.sum("members") - F.max("members"),
            *agg_exprs,
        )
        .toDF("signature", "largest", "outsiders", "least_size", "best_centrality")
        .filter("outsiders > 0")
    )
    if num_pivots == 1:
        is_pivot = centrality == F.col("best_centrality")
    else:
        is_sampled = (
            F.pmod(F.xxhash64("doc_id", F.lit(num_pivots)), 1 << 30)
            * F.col("outsiders").cast("double")
            < num_pivots << 30
        )
        is_pivot = (F.col("component_id") != F.col("largest")) & is_sampled
    return (
        hot_keys.join(members, unresolved_signatures)
        .filter(similarity.is_met(F.col("reach"), F.col("size") + F.col("least_size")))
        .select(
            *members.columns,
            is_pivot.alias("is_pivot"),
            (F.col("outsiders") <= num_pivots).alias("is_last_pass"),
        )
    )


def _candidates(
    members: DataFrame, hot_keys: HotKeys, similarity: SimilaritySettings
) -> DataFrame:
    pivots = members.filter("is_pivot").select(
        "signature", "doc_id", "size", "reach", "component_id"
    )
    return (
        hot_keys.join(
            members,
            pivots.toDF(
                "signature", "pivot", "pivot_size", "pivot_reach", "pivot_component"
            ),
        )
        .filter("component_id != pivot_component AND (NOT is_pivot OR pivot < doc_id)")
        .filter(
            similarity.is_met(
                F.least("reach", "pivot_reach"), F.col("size") + F.col("pivot_size")
            )
        )
        .select("doc_id", "pivot")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    # Force a sort-merge join: near-duplicates compress so well that Spark, estimating from file sizes,
    # would broadcast gigabytes of shingle sets.
    pairs = materialize(pairs)
    sets = sets.select("doc_id", "size", "tokens").hint("merge")
    pivot_sets = sets.toDF("pivot", "pivot_size", "pivot_tokens")
    joined = HotKeys.of(pairs, ["pivot"]).join(
        pairs.join(sets, "doc_id"), pivot_sets, salt_by=["doc_id"]
    )
    overlap_expr = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    with_overlap = joined.select("*", evaluate_once(overlap_expr.alias("overlap")))
    overlap = F.col("overlap")
    size_sum = F.col("size") + F.col("pivot_size")
    edges = with_overlap.filter(similarity.is_met(overlap, size_sum))
    return edges.select(
        "doc_id", "pivot", (overlap / (size_sum - overlap)).alias("jaccard")
    )

"""Count corpus n-grams into the arrays of a `language_model.NgramModel`, without pruning or sampling.

N-grams are partitioned by their penultimate token, which is shared by all orders and their contexts,
so a single shuffle counts them all. The n-grams of a hot token are split across several tasks by their
last token, and only its context sums are shuffled again. Each task writes the shard it counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.llm.arrays import split_batches, mix64, sum_by_key
from tapcast.llm.frames import (
    select_text_bytes,
    materialize,
    estimate_num_partitions,
    total_text_bytes,
)
from tapcast.llm.hash_arrays import write_shard
from tapcast.llm.language_model import (
    FIRST_WORD,
    NgramModel,
    ModelReader,
    hash_ngrams,
    distribute_model_files,
    save_model,
    hash_tokens,
)
from tapcast.llm.parcels import RecordLayout, Records
from tapcast.llm.task_files import create_output_folder

_WORD_COUNTS = RecordLayout(key=np.uint64, counts=(np.int64, (1,)))
# Partial sums for a wide (multi-shard) context, a token's suffix count, or an order's counts of counts (1 to 4).
_SUMS = RecordLayout(key=np.uint64, kind=np.uint8, counts=(np.int64, (4,)))
_WIDE_CONTEXT, _ENDINGS = 0, 1
# Kind 0 holds the sums for the empty context; kind n holds the counts of counts (1 to 4) for order n.
_SUMMARY_SCHEMA = "kind long, counts array<long>"

_BYTES_PER_WORD_SHARD = 32 << 20
_TOKENS_PER_SHARD = 1_000_000
# With a million entries per shard, about one lookup in a million hits a hash collision.
_NGRAM_KEY_BITS = 40
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


def train(docs: DataFrame, folder: str, order: int = 3, passes: int = 4) -> NgramModel:
    """Count all n-grams up to `order` and write the model to an empty folder, readable with `load_model`.

    Each of the `passes` rescans the texts and counts a subset of the n-grams, which reduces shuffle
    disk usage without affecting the counts. Every row is used, including duplicates, and null or empty
    text counts as a single end token. A model trained on no rows scores every text as 0.
    """
    if order < 2 or passes < 1:
        raise ValueError("a model needs an order of 2 or more, and at least one pass")
    spark = docs.sparkSession
    texts = select_text_bytes(docs).select("text")
    word_shards = estimate_num_partitions(
        texts, total_text_bytes(texts), _BYTES_PER_WORD_SHARD
    )
    model = NgramModel(
        create_output_folder(spark, folder),
        uuid.uuid4().hex,
        order,
        passes,
        word_shards,
    )
    create_output_folder(spark, model.words_folder)
    create_output_folder(spark, model.grams_folder)

    model = _build_vocabulary(texts, model)
    distribute_model_files(spark, model.words_folder)
    sums = reduce(
        DataFrame.union,
        [
            materialize(_run_count_pass(texts, model, pass_index))
            for pass_index in range(passes)
        ],
    )
    summaries = _SUMS.regroup(sums, word_shards).mapInArrow(
        partial(_write_suffix_shard, model), _SUMMARY_SCHEMA
    )
    totals = dict(
        summaries.groupBy("kind")
        .agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(4)]))
        .collect()
    )
    discounts = [
        estimate_discounts(totals[ngram_order]) for ngram_order in range(1, order + 1)
    ]
    model = replace(model, unigram_context=totals[0], discounts=discounts)
    save_model(spark, model)
    return model


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _build_vocabulary(texts: DataFrame, model: NgramModel) -> NgramModel:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            keys, counts = np.unique(hash_tokens(batch["text"])[0], return_counts=True)
            yield _WORD_COUNTS.deal(
                Records(key=keys, counts=counts[:, None]), keys % model.word_shards
            )

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORD_COUNTS.gather(batches, _sum_counts_by_key)
        write_shard(
            model.words_folder,
            "words",
            TaskContext.get().partitionId(),
            words.key,
            words.counts,
        )
        yield pa.record_batch({"words": [len(words)], "tokens": [words.counts.sum()]})

    word_counts = _WORD_COUNTS.regroup(
        texts.mapInArrow(count_words, _WORD_COUNTS.schema), model.word_shards
    )
    shard_sizes = materialize(
        word_counts.mapInArrow(write_words, "words long, tokens long")
    )
    num_tokens, vocab_size, max_shard_size = shard_sizes.agg(
        F.sum("tokens"), F.sum("words"), F.max("words")
    ).first()
    num_shards = estimate_num_partitions(
        texts, num_tokens // model.passes, _TOKENS_PER_SHARD
    )
    return replace(
        model,
        shards_per_pass=num_shards,
        spread_above=num_tokens // (8 * num_shards * model.passes) + 1,
        id_limit=FIRST_WORD + max_shard_size * model.word_shards,
        tokens=num_tokens,
        vocabulary=vocab_size,
    )


def _run_count_pass(texts: DataFrame, model: NgramModel, pass_index: int) -> DataFrame:
    """Write the shards for one pass and return the partial sums to be aggregated across passes."""
    layout = RecordLayout(
        ids=(np.min_scalar_type(model.id_limit), (model.order,)),
        is_wide=np.bool_,
        counts=np.uint32,
    )
    first_shard = pass_index * model.shards_per_pass
    num_shards = model.shards_per_pass

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ModelReader(model)
        for batch in split_batches(batches, 4 << 20):
            grams, _ = reader.grams(batch["text"], only_pass=pass_index)
            _, shard, is_wide = reader.place(grams)
            grams = _sum_ngram_counts(
                Records(ids=grams.ids, is_wide=is_wide, shard=shard).replace(counts=1)
            )
            yield layout.deal(grams, grams.shard)

    def write_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = first_shard + TaskContext.get().partitionId()
        sums = Records.followed_by(
            *_write_ngram_shards(
                layout.gather(batches, _sum_ngram_counts), model, shard
            )
        )
        yield _SUMS.deal(sums, sums.key % num_shards)

    def write_wide_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _SUMS.gather(batches, _sum_counts_by_key)
        wide_sums = _filter_records(sums, sums.kind == _WIDE_CONTEXT)
        other_sums = _filter_records(sums, sums.kind != _WIDE_CONTEXT)
        shard = first_shard + TaskContext.get().partitionId()
        write_shard(
            model.grams_folder,
            "wide",
            shard,
            wide_sums.key,
            wide_sums.counts,
            _NGRAM_KEY_BITS,
        )
        yield _SUMS.deal(other_sums, other_sums.key % model.word_shards)

    sums = layout.regroup(
        texts.mapInArrow(count_ngrams, layout.schema), num_shards
    ).mapInArrow(write_ngrams, _SUMS.schema)
    return _SUMS.regroup(sums, num_shards).mapInArrow(write_wide_contexts, _SUMS.schema)


def _write_ngram_shards(
    grams: Records, model: NgramModel, shard: int
) -> Iterator[Records]:
    """Write one shard per order, highest first, and yield the partial sums to be aggregated across shards."""
    for order in range(model.order, 1, -1):
        counts = grams.counts
        write_shard(
            model.grams_folder,
            f"grams{order}",
            shard,
            hash_ngrams(grams.ids),
            counts[:, None],
            _NGRAM_KEY_BITS,
        )
        yield Records(
            key=np.uint64([order]),
            kind=np.array([order]),
            counts=_counts_of_counts(counts)[None],
        )
        contexts = _sum_counts_by_key(
            Records(
                key=hash_ngrams(grams.ids[:, :-1]),
                is_wide=grams.is_wide,
                counts=_bucket_counts(counts),
            )
        )
        yield _filter_records(contexts, contexts.is_wide).replace(kind=_WIDE_CONTEXT)
        contexts = _filter_records(contexts, ~contexts.is_wide)
        write_shard(
            model.grams_folder,
            f"contexts{order}",
            shard,
            contexts.key,
            contexts.counts,
            _NGRAM_KEY_BITS,
        )
        grams = _sum_ngram_counts(
            Records(ids=grams.ids[:, 1:], is_wide=grams.is_wide).replace(counts=1)
        )
    suffixes = Records(
        key=mix64(grams.ids[:, 0]),
        counts=np.pad(grams.counts[:, None], ((0, 0), (0, 3))),
    )
    yield suffixes.replace(kind=_ENDINGS)


def _write_suffix_shard(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard of suffix (continuation) counts and yield its contribution to the model summary."""
    sums = _SUMS.gather(batches, _sum_counts_by_key)
    suffixes = sums[sums.kind == _ENDINGS]
    order_stats = sums[sums.kind > _ENDINGS]
    write_shard(
        model.grams_folder,
        "endings",
        TaskContext.get().partitionId(),
        suffixes.key,
        suffixes.counts[:, :1],
    )
    counts = [
        _bucket_counts(suffixes.counts[:, 0]).sum(axis=0),
        _counts_of_counts(suffixes.counts[:, 0]),
        *order_stats.counts,
    ]
    yield pa.record_batch(
        {"kind": [0, 1, *order_stats.kind.tolist()], "counts": counts}
    )


def _filter_records(records: Records, mask: np.ndarray) -> Records:
    """Equivalent to `records[mask]`, but faster for 2-D count arrays."""
    indices = np.flatnonzero(mask)
    return Records(
        **{name: column.take(indices, axis=0) for name, column in vars(records).items()}
    )


def _bucket_counts(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([counts, counts == 1, counts == 2, counts >= 3])


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _sum_counts_by_key(records: Records, keys: np.ndarray | None = None) -> Records:
    """Sum the counts by key and return one record per key, in ascending key order."""
    first_indices, counts = sum_by_key(
        records.key if keys is None else keys, records.counts
    )
    other_columns = {
        name: column.take(first_indices, axis=0)
        for name, column in vars(records).items()
        if name != "counts"
    }
    return Records(**other_columns, counts=counts)


def _sum_ngram_counts(grams: Records) -> Records:
    return _sum_counts_by_key(grams, hash_ngrams(grams.ids))

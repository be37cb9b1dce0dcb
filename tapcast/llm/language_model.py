"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. The initial
context is padded with start tokens. All out-of-vocabulary words map to a single extra unknown token.

The model is a folder of sorted hash arrays written by `ngram_counts.train`:

- `words`: each token's count. Its position in the array determines its token id;
- `endings`: each token's continuation count (the number of distinct tokens that precede it);
- `gramsN`: each n-gram's count at the highest order, or its continuation count at lower orders;
- `contextsN`: the sum of those counts for each context, and how many are 1, 2, and 3 or more;
- `wide`: the same statistics for contexts whose n-grams span multiple shards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches,
    get_bytes_and_offsets,
    mix64,
    approx_unique,
    lengths_to_offsets,
    fast_mod,
)
from tapcast.llm.frames import select_text_bytes
from tapcast.llm.hash_arrays import MemoryMappedTable
from tapcast.llm.parcels import Records
from tapcast.llm.task_files import is_mounted
from tapcast.llm.words import split_words
from tapcast.sources import files
from tapcast.sources.tables import read_table, create_local_dataframe

UNKNOWN, START, FIRST_WORD = range(3)
_END_HASH = np.uint64(0)
_SMOOTHING_COUNT = 0.1
# Chunk sizes (text bytes and n-grams) small enough for repeated operations to stay in the CPU cache.
_CACHED_BYTES, _CACHED_GRAMS = 256 << 10, 16 << 10
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: storage location, sharding layout and summary statistics.

    N-grams with the same last two tokens share a shard. Contexts ending in the first of those two tokens
    are co-located with them, unless that token occurs more than `spread_above` times.
    """

    folder: str
    name: str
    order: int
    passes: int
    word_shards: int
    shards_per_pass: int = 0
    spread_above: int = 0
    id_limit: int = 0
    tokens: int = 0
    vocabulary: int = 0
    unigram_context: list[int] = field(default_factory=list)
    discounts: list[list[float]] = field(default_factory=list)

    @property
    def words_folder(self) -> str:
        return f"{self.folder}/words-{self.name}"

    @property
    def grams_folder(self) -> str:
        return f"{self.folder}/grams-{self.name}"


def save_model(spark: SparkSession, model: NgramModel) -> None:
    create_local_dataframe(
        spark, [(json.dumps(asdict(model)),)], "model string"
    ).write.parquet(f"{model.folder}/_model")


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    metadata = json.loads(
        read_table(spark, f"{folder}/_model", "model string").first()[0]
    )
    return NgramModel(**metadata | {"folder": files.qualify_path(spark, folder)})


def distribute_model_files(spark: SparkSession, folder: str) -> None:
    """Copy `folder` to every executor, unless it is mounted and workers can memory-map it in place."""
    if not is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each input row without a shuffle, returning (doc_id, n_tokens, n_known, base_score, score, perplexity).

    `score` is the log10 probability of the text under the model. `base_score` is a unigram baseline with
    add-0.1 smoothing, which the model should beat. A null or empty text is scored as just the end token.
    Duplicate rows and rows with a null id are scored like any other.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ModelReader(model)
        for batch in split_batches(batches, 4 << 20):
            ngrams, offsets = reader.grams(batch["text"])
            base_probs = (ngrams.count + _SMOOTHING_COUNT) / (
                model.tokens + _SMOOTHING_COUNT * (model.vocabulary + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        ngrams.count > 0, offsets[:-1], dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(np.log10(base_probs), offsets[:-1]),
                    "score": np.add.reduceat(
                        np.log10(reader.probabilities(ngrams)), offsets[:-1]
                    ),
                }
            )

    for folder in (model.words_folder, model.grams_folder):
        distribute_model_files(docs.sparkSession, folder)
    scored = select_text_bytes(docs).mapInArrow(score_batches, _SCORE_SCHEMA)
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the flattened token hashes and per-text offsets."""
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for batch in split_batches([pa.record_batch({"text": texts})], _CACHED_BYTES):
        words = split_words(*get_bytes_and_offsets(batch["text"]))
        hashes.append(np.insert(words.hashes, words.bounds[1:], _END_HASH))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def hash_ngrams(ids: np.ndarray) -> np.ndarray:
    """Hash each row of token ids, seeding with the row length so that different n-gram orders hash differently."""
    keys = np.full(len(ids), ids.shape[1], np.uint64)
    for start in range(0, len(ids), _CACHED_GRAMS):
        chunk = slice(start, start + _CACHED_GRAMS)
        for column in ids[chunk].T:
            keys[chunk] = mix64(keys[chunk] * GOLDEN_GAMMA + column)
    return keys


class ModelReader:
    """Worker-side reader for a model's memory-mapped arrays."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model
        self._tables: dict[str, MemoryMappedTable] = {}

    def grams(
        self, texts: pa.Array, only_pass: int | None = None
    ) -> tuple[Records, np.ndarray]:
        """Return each token's `count`, the `ids` of the n-gram it ends, and the previous token's count (`lead_count`).

        Also returns the per-text offsets. If `only_pass` is set, n-grams for other passes are never built.
        """
        model, (hashes, offsets) = self.model, hash_tokens(texts)
        unique_idx, codes = approx_unique(hashes)
        unique_hashes = hashes.take(unique_idx)
        shards = fast_mod(unique_hashes, model.word_shards)
        counts, positions = self._table("words").look_up(shards, unique_hashes)
        token_ids = np.where(
            counts[:, 0],
            FIRST_WORD + positions * model.word_shards + shards.view(np.int64),
            UNKNOWN,
        )
        # The start token gets the last code. Its count equals that of the end token, which is last in every batch.
        token_ids = np.append(token_ids, START).astype(
            np.min_scalar_type(model.id_limit)
        )
        counts = np.append(counts, counts[codes[-1:]].sum())
        codes = np.insert(codes, offsets[:-1].repeat(model.order - 1), len(unique_idx))
        is_selected = codes != len(unique_idx)
        if only_pass is not None:
            is_selected[1:] &= (
                fast_mod(mix64(token_ids), model.passes) == only_pass
            ).take(codes[:-1])
        end_idx = np.flatnonzero(is_selected)
        columns = [codes.take(end_idx - lag) for lag in reversed(range(model.order))]
        ids = np.column_stack([token_ids.take(column) for column in columns])
        ngrams = Records(
            ids=ids, count=counts.take(columns[-1]), lead_count=counts.take(columns[-2])
        )
        return ngrams, np.searchsorted(
            end_idx, offsets + (model.order - 1) * np.arange(len(offsets))
        )

    def place(self, ngrams: Records) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's pass, its shard within that pass, and whether its context is wide (spans shards)."""
        lead_hashes = mix64(ngrams.ids[:, -2])
        is_wide = ngrams.lead_count >= self.model.spread_above
        shard_keys = lead_hashes >> 16
        wide_idx = np.flatnonzero(is_wide)
        num_salts = (
            ngrams.lead_count.take(wide_idx) // self.model.spread_above + 1
        ).view(np.uint64)
        shard_keys[wide_idx] += mix64(ngrams.ids[wide_idx, -1]) % num_salts
        return (
            fast_mod(lead_hashes, self.model.passes),
            fast_mod(shard_keys, self.model.shards_per_pass),
            is_wide,
        )

    def probabilities(self, ngrams: Records) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolating by order from a uniform distribution."""
        model, keys = self.model, mix64(ngrams.ids[:, -1])
        unique_idx, codes = approx_unique(keys)
        keys = keys.take(unique_idx)
        continuation_counts = self._table("endings").look_up(
            fast_mod(keys, model.word_shards), keys
        )[0][:, 0]
        uniform = np.full(len(keys), 1 / (model.vocabulary + 1))
        sums = _context_sums(np.array([model.unigram_context]), model.discounts[0])
        probs = _interpolate(
            continuation_counts, *sums, model.discounts[0], uniform
        ).take(codes)

        passes, shard, is_wide = self.place(ngrams)
        shard += passes * model.shards_per_pass
        for order in range(2, model.order + 1):
            # Single-token contexts repeat often enough that it pays to deduplicate them before the lookup.
            unique_idx, codes = (
                approx_unique(mix64(ngrams.ids[:, -2]))
                if order == 2
                else (slice(None), slice(None))
            )
            totals, backoff_mass = self._contexts(
                order,
                hash_ngrams(ngrams.ids[unique_idx, -order:-1]),
                shard[unique_idx],
                is_wide[unique_idx],
            )
            search_order, sorted_counts, _ = self._table(f"grams{order}").search(
                shard, hash_ngrams(ngrams.ids[:, -order:])
            )
            counts = np.empty(len(ngrams), np.int64)
            counts[search_order] = sorted_counts[:, 0]
            probs = _interpolate(
                counts,
                totals[codes],
                backoff_mass[codes],
                model.discounts[order - 1],
                probs,
            )
        return probs

    def _contexts(
        self, order: int, keys: np.ndarray, shard: np.ndarray, is_wide: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the `_context_sums` for each context, given the shard of one of its n-grams."""
        per_pass = self.model.shards_per_pass
        wide_idx = np.flatnonzero(is_wide)
        narrow_idx = np.flatnonzero(~is_wide)
        wide_shard = shard.take(wide_idx) // per_pass * per_pass + fast_mod(
            keys.take(wide_idx), per_pass
        )
        totals = np.empty(len(keys))
        backoff_mass = np.empty(len(keys))
        for table, key_idx, shards in (
            (f"contexts{order}", narrow_idx, shard.take(narrow_idx)),
            ("wide", wide_idx, wide_shard),
        ):
            search_order, contexts, _ = self._table(table, 4).search(
                shards, keys.take(key_idx)
            )
            output_idx = key_idx.take(search_order)
            totals[output_idx], backoff_mass[output_idx] = _context_sums(
                contexts, self.model.discounts[order - 1]
            )
        return totals, backoff_mass

    def _table(self, name: str, width: int = 1) -> MemoryMappedTable:
        folder = self.model.words_folder if name == "words" else self.model.grams_folder
        local_path = (
            folder if is_mounted(folder) else SparkFiles.get(folder.rpartition("/")[2])
        )
        return self._tables.setdefault(name, MemoryMappedTable(local_path, name, width))


def _context_sums(
    contexts: np.ndarray, discounts: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and backoff mass (the amount removed by discounting)."""
    return contexts[:, 0], sum(
        contexts[:, count] * discount for count, discount in enumerate(discounts, 1)
    )


def _interpolate(
    counts: np.ndarray,
    totals: np.ndarray,
    backoff_mass: np.ndarray,
    discounts: list[float],
    lower: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probabilities. Unseen contexts back off fully to `lower`."""
    discounted = counts - np.array([0.0, *discounts]).take(counts, mode="clip")
    return np.divide(
        discounted + backoff_mass * lower, totals, out=lower, where=totals > 0
    )

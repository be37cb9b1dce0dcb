"""Store token ids as Arrow stream files that a trainer can memory-map for zero-copy random access.

Each file holds a range of documents, concatenated in ascending `doc_id` order and split into fixed-length rows:

- `input_ids`: a fixed-size list of the smallest unsigned type that fits the vocabulary;
- `attention_mask`: a fixed-size list of booleans, false for the padding at the end of a file's last row;
- `documents`: the id and length of each document that ends in the row. The end-of-sequence (EOS) id may
  also occur as a regular token, so it cannot serve as a document delimiter.

The Parquet table `_manifest` lists the files. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.llm.arrays import (
    to_binary_array,
    split_batches,
    to_list_array,
    lengths_to_offsets,
)
from tapcast.llm.frames import materialize, text_or_empty
from tapcast.llm.shipping import ship_package
from tapcast.llm.task_files import create_output_folder, create, open_file
from tapcast.llm.tokens import Encoder, broadcast_encoder
from tapcast.sources import files
from tapcast.sources.tables import read_table

_FILE_SCHEMA = "file string, n_sequences long, n_tokens long"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, start long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    length: int = 2048,
    shards: int | None = None,
) -> None:
    """Encode the texts with a `tokenizers` file, append `end_id` to each, and write them to an empty directory.

    Writes at most `shards` files, by default one per shuffle partition. Every input row is written: a null
    or empty text becomes just `end_id`, null ids sort first, and rows with the same id are ordered by text.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = create_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, vocabulary, end_id)

    def write_partition(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = _sequence_batches(text_batches, encoder.value, length)
        if (first_batch := next(batches, None)) is None:
            return
        entry = {
            "file": f"tokens-{TaskContext.get().partitionId():08}.arrows",
            "n_sequences": 0,
            "n_tokens": 0,
        }
        with create(f"{folder}/{entry['file']}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                entry["n_sequences"] += batch.num_rows
                entry["n_tokens"] += batch["attention_mask"].values.true_count
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    partitioned = texts.repartitionByRange(
        shards or settings.get_shuffle_partitions(spark), "doc_id"
    )
    manifest = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _FILE_SCHEMA
        )
    )
    # The unpartitioned window is cheap because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{folder}/_manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    ship_package(spark)
    folder = files.qualify_path(spark, folder)
    manifest = read_table(spark, f"{folder}/_manifest", _MANIFEST_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{folder}/{entry['file']}") as source:
                    yield from _reassemble_documents(
                        pa.ipc.open_stream(source), entry["start"]
                    )

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random access to the sequences in a mounted directory: `sequences[n]` returns (input_ids, attention_mask).

    Both are Arrow arrays backed by the memory-mapped file. No Spark session is required.
    """

    def __init__(self, folder: str) -> None:
        manifest = pq.read_table(f"{folder}/_manifest").sort_by("file")
        self._files = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = list(accumulate(manifest["n_sequences"].to_pylist(), initial=0))
        self._mapped: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = bisect_right(self._firsts, index) - 1
        if shard not in self._mapped:
            with pa.memory_map(self._files[shard]) as source:
                self._mapped[shard] = pa.ipc.open_stream(source).read_all()
        table = self._mapped[shard]
        row = index - self._firsts[shard]
        return table["input_ids"][row].values, table["attention_mask"][row].values


def _sequence_batches(
    texts: Iterator[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts and split the token ids into fixed-length rows, carrying the remainder over to the next batch."""
    ids = np.empty(0, np.min_scalar_type(encoder.id_limit - 1))
    documents = pa.array([], pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64()}))
    ends = np.empty(0, np.int64)
    for batch in split_batches(texts, 4 << 20):
        new_ids, offsets = encoder.encode(batch["text"])
        new_docs = pa.StructArray.from_arrays(
            [batch["doc_id"], pa.array(np.diff(offsets))], type=documents.type
        )
        documents = pa.concat_arrays([documents, new_docs])
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids.astype(ids.dtype)])
        if token_cutoff := len(ids) // length * length:
            doc_cutoff = np.searchsorted(ends, token_cutoff, "right")
            yield _build_sequence_batch(
                ids[:token_cutoff], documents[:doc_cutoff], ends[:doc_cutoff], length
            )
            ids = ids[token_cutoff:]
            documents = documents[doc_cutoff:]
            ends = ends[doc_cutoff:] - token_cutoff
    if len(ids):
        yield _build_sequence_batch(ids, documents, ends, length)


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    mask = np.pad(np.ones(len(ids), bool), padding)
    row_offsets = np.arange(0, len(ids) + length, length)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(ids, padding)), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "documents": to_list_array(
                documents, np.searchsorted(ends, row_offsets, "right")
            ),
        }
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, "<u4")
    for batch in batches:
        mask = batch["attention_mask"].values.to_numpy(zero_copy_only=False)
        ids = np.concatenate(
            [ids, batch["input_ids"].values.to_numpy()[mask]], dtype="<u4"
        )
        doc_ids, lengths = batch["documents"].flatten().flatten()
        offsets = lengths_to_offsets(lengths.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(ids, offsets),
            }
        )
        ids = ids[offsets[-1] :]
        start = start + int(offsets[-1])

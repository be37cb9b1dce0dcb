"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit in a sequence but k + 1 do not. A class-k
sequence holds exactly k pieces. There is no search for free space, so each task packs its own documents
in a streaming pass, with one open sequence per class and no shuffle.

Whole documents could leave their slots up to half empty, so a document that underfills its slot is
split at the next smaller slot size and the remainder is packed the same way. Pieces too short for any
class are concatenated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.llm.arrays import split_batches
from tapcast.llm.frames import select_text_bytes, sort_partitions
from tapcast.llm.tokens import Encoder, broadcast_encoder

ID_BYTES = 4
SEQUENCE_SCHEMA = (
    "sequence_id long, size_class int, n_tokens int, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids)


@dataclass(frozen=True)
class HarmonicPacking:
    """`classes` is the size class of all short pieces; a piece is split if it fills less than `min_fill` of its slot."""

    capacity: int = 2048
    classes: int = 12
    min_fill: float = 0.98

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "capacity and classes must be positive, and min_fill a share"
            )

    def cut(self, document: Piece) -> Iterator[Piece]:
        offset = 0
        while offset < document.length:
            length = min(document.length - offset, self.capacity)
            size_class = self.capacity // length
            if size_class < self.classes and length < self.min_fill * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield document.part(offset, length)
            offset += length

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield (size class, pieces) per sequence. Bins still open at the end are packed with the short pieces."""
        open_bins: dict[int, list[Piece]] = {}
        short_pieces: list[Piece] = []
        for document in documents:
            for piece in self.cut(document):
                size_class = self.capacity // piece.length
                if size_class >= self.classes:
                    yield from self._lay_end_to_end(short_pieces, piece)
                    continue
                open_bins.setdefault(size_class, []).append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield size_class, open_bins.pop(size_class)
        for pieces in open_bins.values():
            for piece in pieces:
                yield from self._lay_end_to_end(short_pieces, piece)
        if short_pieces:
            yield self.classes, short_pieces

    def _lay_end_to_end(
        self, sequence: list[Piece], piece: Piece
    ) -> Iterator[tuple[int, list[Piece]]]:
        remaining = self.capacity - sum(packed.length for packed in sequence)
        sequence.append(piece.part(0, remaining))
        if piece.length >= remaining:
            yield self.classes, sequence.copy()
            sequence[:] = (
                [piece.part(remaining, piece.length)]
                if piece.length > remaining
                else []
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: HarmonicPacking = HarmonicPacking(),
    pad_id: int = 0,
) -> DataFrame:
    """Encode the texts with a `tokenizers` file, append `end_id` to each, and return one row per packed sequence.

    `ids` holds little-endian 32-bit token ids, padded to capacity unless `n_tokens` is a power of two.
    `pieces` maps each document span to its offset in the sequence. Sequence ids are unique but not
    consecutive. Packing depends on the input partitioning but not on row order within a partition,
    so a retried task produces the same sequences.

    Every input row is packed, including duplicates and rows with a null id. Null or empty text encodes
    to just the end id, and long text spans as many sequences as needed.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequences = packer.pack(
            _encode_documents(chain([first_batch], batches), encoder.value)
        )
        indexed = enumerate(sequences, first_batch["worker"][0].as_py() << 32)
        rows = (
            _build_sequence_row(sequence_id, *sequence, packer.capacity, pad_id)
            for sequence_id, sequence in indexed
        )
        while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    return (
        sort_partitions(select_text_bytes(docs))
        .withColumn("worker", F.spark_partition_id())
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[Piece]:
    for batch in split_batches(batches, 4 << 20):
        ids, bounds = encoder.encode(batch["text"])
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()
        ):
            yield Piece(
                doc_id,
                0,
                stop - start,
                ids[start:stop].astype("<u4", copy=False).tobytes(),
            )


def _build_sequence_row(
    sequence_id: int, size_class: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    piece_metadata, num_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, num_tokens)
        )
        num_tokens += piece.length
    padding = 0 if num_tokens.bit_count() == 1 else capacity - num_tokens
    ids = (
        b"".join(piece.ids for piece in pieces)
        + pad_id.to_bytes(ID_BYTES, "little") * padding
    )
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": num_tokens,
        "ids": ids,
        "pieces": piece_metadata,
    }

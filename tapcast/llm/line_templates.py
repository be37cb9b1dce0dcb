"""Boilerplate line removal using a log-template parse tree, tolerant of varying names, dates and counters.

As in Drain (He et al., 2017), a fixed-depth tree routes each line by its token count and leading
tokens. Tokens containing a digit, `@`, `/` or `=` are always variable fields. Within a leaf, a token
is also variable if it is much less frequent at its position than most of the line's tokens.
Drain detects these by merging lines sequentially. Counting is order-independent, so a leaf can be
distributed across many tasks and the result does not depend on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    split_batches,
    get_bytes_and_offsets,
    search_sorted,
    mix64,
    concat_ranges,
    segment_sums,
    sum_by_key,
)
from tapcast.llm.frames import (
    select_text_bytes,
    materialize,
    materialize_with_cleanup,
    estimate_num_partitions,
    text_digest,
    text_or_empty,
    total_text_bytes,
    join_findings,
)
from tapcast.llm.parcels import RecordLayout, Records
from tapcast.llm.words import PRESERVE_CASE, split_words
from tapcast.operators.skew import look_up

WILDCARD = b"<*>"
_FIELD_MARKER_TABLE = bytes(byte in b"0123456789@/=" for byte in range(256))
# Frequency of a token at a position in a leaf: per block in requests, corpus-wide in responses.
_COUNTS = RecordLayout(key=np.uint64, block=np.int32, count=np.int64)
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ParseTreeSettings:
    """A template keeps at least `constant_percent` of a line's literal tokens and must occur in `min_documents` or more."""

    leading_tokens: int = 2
    constant_percent: int = 70
    min_documents: int = 10

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.constant_percent <= 100
            or self.min_documents < 2
        ):
            raise ValueError(f"{self} is out of range")


class Boilerplate(NamedTuple):
    """Result of `find_boilerplate`.

    `templates` has columns (template_id, template, documents, first_doc_id), and `lines` has (doc_id,
    digest, line_no, first_doc_id). Line numbers are zero-based.
    """

    templates: DataFrame
    lines: DataFrame


def find_boilerplate(
    docs: DataFrame, tree: ParseTreeSettings = ParseTreeSettings()
) -> Boilerplate:
    """Find recurring templates and the lines that match them. Documents with identical text count once."""
    lines = materialize_with_cleanup(
        docs.sparkSession, lambda: _get_candidate_lines(docs, tree)
    )
    distinct_lines = lines.groupBy("line").agg(
        F.count_distinct("digest").alias("weight"), F.min("text").alias("text")
    )
    parsed = materialize(
        _assign_templates(materialize(distinct_lines), tree).withColumn(
            "template_id", F.xxhash64("template")
        )
    )
    lines = materialize(
        look_up(lines.drop("text"), parsed.drop("template"), ["line"]).dropna(
            subset="template_id"
        )
    )
    recurring = materialize(
        lines.groupBy("template_id")
        .agg(
            F.count_distinct("digest").alias("documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("documents") >= tree.min_documents)
    )
    lines = look_up(lines, recurring, ["template_id"], recurring.count()).filter(
        "documents IS NOT NULL"
    )
    return Boilerplate(
        parsed.select("template_id", "template")
        .distinct()
        .join(recurring, "template_id"),
        lines.select("doc_id", "digest", "line_no", "first_doc_id"),
    )


def remove_boilerplate(
    docs: DataFrame,
    tree: ParseTreeSettings = ParseTreeSettings(),
    keep_first: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, the cleaned `text` and the original `row` struct for each input row.

    With `keep_first`, a template's lines are retained in the document with the smallest id, so no
    template is removed from the corpus entirely.

    Lines are split on line feeds. Blank lines and lines with only variable fields are always kept. Null text
    stays null and, like empty text, has zero lines. Duplicate rows and rows with a null id are cleaned as usual.
    """
    lines = find_boilerplate(docs, tree).lines
    if keep_first:
        lines = lines.filter("NOT doc_id <=> first_doc_id")
    removals_df = lines.groupBy("doc_id", "digest").agg(
        F.collect_set("line_no").alias("removed")
    )
    joined_df = join_findings(docs, removals_df, "left")
    text = text_or_empty("row.text")
    split_df = joined_df.select(
        "*", F.explode(F.array(F.split(text, "\n"))).alias("lines")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return split_df.select(
        "doc_id",
        F.when(text == "", 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(cleaned_text, "row.text").alias("text"),
        "row",
    )


class _ParsedLines(NamedTuple):
    """Leaf hash and token bounds for each line; literal flag (no field marker) and leaf-scoped key for each token."""

    leaves: np.ndarray
    bounds: np.ndarray
    is_plain: np.ndarray
    keys: np.ndarray


def _parse_lines(
    data: np.ndarray, offsets: np.ndarray, tree: ParseTreeSettings
) -> _ParsedLines:
    words = split_words(data, offsets, PRESERVE_CASE)
    marker_offsets = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_FIELD_MARKER_TABLE), bool)
    )
    is_plain = np.ones(len(words.hashes), bool)
    is_plain[np.searchsorted(words.starts, marker_offsets, "right") - 1] = False
    token_counts = np.diff(words.bounds)
    positions = concat_ranges(0, token_counts)
    positional_hashes = mix64(
        words.hashes * is_plain + positions.view(np.uint64) * GOLDEN_GAMMA
    )
    leaves = mix64(
        segment_sums(
            positional_hashes * (positions < tree.leading_tokens), words.bounds
        )
        + token_counts.view(np.uint64)
    )
    return _ParsedLines(
        leaves,
        words.bounds,
        is_plain,
        positional_hashes + np.repeat(leaves, token_counts),
    )


def _assign_leaves(
    tree: ParseTreeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lines containing a literal token, with their leaf and a hash that ignores marked field values."""
    for batch in split_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        line_offsets = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
        line_counts = np.diff(np.searchsorted(line_offsets, offsets))
        parsed = _parse_lines(data, line_offsets, tree)
        row_indices = np.repeat(np.arange(batch.num_rows), line_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "digest": batch["digest"].take(row_indices),
                "line_no": concat_ranges(0, line_counts).astype(np.int32),
                "leaf": parsed.leaves.view(np.int64),
                "line": segment_sums(parsed.keys, parsed.bounds).view(np.int64),
                "text": to_binary_array(data, line_offsets),
            }
        ).filter(segment_sums(parsed.is_plain, parsed.bounds) > 0)


def _get_candidate_lines(docs: DataFrame, tree: ParseTreeSettings) -> DataFrame:
    """Return the lines whose leaf is large enough to contain a recurring template."""
    schema = "doc_id long, digest long, line_no int, leaf long, line long, text binary"
    lines = materialize(
        select_text_bytes(docs, text_digest().alias("digest")).mapInArrow(
            partial(_assign_leaves, tree), schema
        )
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    )
    return (
        look_up(lines, frequent_leaves, ["leaf"])
        .filter("count IS NOT NULL")
        .drop("leaf", "count")
    )


def _assign_templates(lines: DataFrame, tree: ParseTreeSettings) -> DataFrame:
    """Map (line, weight, text) to (line, template). Each block requests the global count once per distinct token key."""
    num_blocks = estimate_num_partitions(lines, total_text_bytes(lines), _BLOCK_BYTES)

    def count_block_tokens(block: pa.Table) -> pa.Table:
        parsed = _parse_lines(
            *get_bytes_and_offsets(block["text"].combine_chunks()), tree
        )
        keys = parsed.keys[parsed.is_plain]
        weights = np.repeat(block["weight"].to_numpy(), np.diff(parsed.bounds))
        first_indices, counts = sum_by_key(keys, weights[parsed.is_plain])
        block_counts = Records(key=keys[first_indices], count=counts).replace(
            block=block["bucket"][0].as_py()
        )
        return pa.table(_COUNTS.deal(block_counts, block_counts.key % num_blocks))

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = _COUNTS.gather(batches)
        _, group_ids = np.unique(block_counts.key, return_inverse=True)
        totals = block_counts.replace(
            count=np.bincount(group_ids, block_counts.count)[group_ids]
        )
        frequent = totals[totals.count >= tree.min_documents]
        yield _COUNTS.deal(frequent, frequent.block)

    by_block = lines.withColumn(
        "bucket", F.pmod("line", F.lit(num_blocks)).cast("int")
    ).groupBy("bucket")
    counts_df = _COUNTS.regroup(
        by_block.applyInArrow(count_block_tokens, _COUNTS.schema), num_blocks
    ).mapInArrow(aggregate_counts, _COUNTS.schema)
    return by_block.cogroup(materialize(counts_df).groupBy("bucket")).applyInArrow(
        lambda block, global_counts: _build_templates(block, global_counts, tree),
        "line long, template string",
    )


def _build_templates(
    block: pa.Table, global_counts: pa.Table, tree: ParseTreeSettings
) -> pa.Table:
    texts = block["text"].combine_chunks()
    frequent = _COUNTS.gather(global_counts.to_batches())
    frequent = frequent[np.argsort(frequent.key)]
    parsed = _parse_lines(*get_bytes_and_offsets(texts), tree)
    indices, is_frequent = search_sorted(frequent.key, parsed.keys)
    counts = np.zeros(len(indices), np.int64)
    counts[is_frequent] = frequent.count[indices[is_frequent]]
    min_constants = -(
        -segment_sums(parsed.is_plain, parsed.bounds) * tree.constant_percent // 100
    )
    line_indices = np.flatnonzero(
        segment_sums(is_frequent, parsed.bounds) >= min_constants
    )

    def build_template(line_index: int) -> str:
        token_counts = counts[parsed.bounds[line_index] : parsed.bounds[line_index + 1]]
        is_constant = (
            3 * token_counts > 2 * np.sort(token_counts)[-min_constants[line_index]]
        )
        tokens = [
            token if keep else WILDCARD
            for token, keep in zip(texts[line_index].as_py().split(), is_constant)
        ]
        return b" ".join(tokens).decode(errors="replace")

    return pa.table(
        {
            "line": block["line"].take(line_indices),
            "template": pa.array(map(build_template, line_indices), pa.string()),
        }
    )

"""Tests for tasks that receive more records than they can buffer. The task code runs without Spark, using tiny buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tapcast.llm import jaccard, parcels, suffix_dedup
from tapcast.llm.arrays import sum_by_key
from tapcast.llm.parcels import RecordLayout, Records
from tests.llm.corpora import generate_text


@pytest.fixture(autouse=True)
def tiny_piles(monkeypatch):
    monkeypatch.setattr(parcels, "PILE_RECORDS", 10)


def test_records_are_combined_incrementally():
    layout = RecordLayout(key=np.uint64, count=np.int64)
    buffer_sizes = []

    def combine(records):
        buffer_sizes.append(len(records))
        first_indices, counts = sum_by_key(records.key, records.count)
        return records[first_indices].replace(count=counts)

    batch = layout.deal(Records(key=np.arange(5), count=np.arange(5)), np.arange(5) % 2)
    assert layout.gather([batch] * 99, combine).count.tolist() == [0, 99, 198, 297, 396]
    assert max(buffer_sizes) == 15


def test_hot_shingle_is_flushed_early_without_losing_documents():
    def make_batch(first_doc_id):
        tokens = np.append(np.full(29_999, 77), 88)
        records = Records(token=tokens, doc=first_doc_id + np.arange(30_000)).replace(
            frequency=1
        )
        return jaccard._TOKENS.deal(records, np.zeros(30_000, int))

    output_batches = list(
        jaccard._count_tokens(1, map(make_batch, range(0, 150_000, 30_000)))
    )
    token_counts = jaccard._TOKENS.gather(output_batches)
    assert sorted(token_counts.doc) == list(range(150_000))
    assert set(zip(token_counts.token.tolist(), token_counts.frequency.tolist())) == {
        (77, 65_535),
        (88, 5),
    }
    assert len(jaccard._TOKENS.gather(output_batches[-1:])) < 65_535


def test_each_duplicate_of_hot_window_is_grouped_with_earlier_occurrence():
    mapper = suffix_dedup._AnchorMapper(window=50, anchor=50, crowd=1, buckets=1)
    text = generate_text(1, 40).encode()[:50]
    doc_ids = np.random.default_rng(0).permutation(100).tolist()
    candidates = mapper.propose(
        pa.record_batch({"doc_id": [doc_id], "start": [0], "text": [text]})
        for doc_id in doc_ids
    )
    (occurrences,) = mapper.assemble(mapper.settle(candidates))
    groups = occurrences.to_pandas().groupby("home")["doc_id"].agg(sorted)
    assert len(groups) > 1 and {
        doc_id for group in groups for doc_id in group[1:]
    } == set(range(1, 100))

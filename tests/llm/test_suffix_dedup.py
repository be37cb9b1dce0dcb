from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapcast.llm import burrows_wheeler, queries, suffix_dedup
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, session_settings


def reference_deduplicate(rows, length):
    """Deduplicate using a dictionary of all windows, yielding (doc_id, byte count, removed span count, kept bytes)."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = b"x" * length
        yield doc_id, len(text), len(re.findall(b"x+", removed_mask)), bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab\x00é", min_size=1, max_size=80).map(str.encode), st.integers(1, 30))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = burrows_wheeler.build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert (
        burrows_wheeler.compute_lcp_array(data[suffix_array - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize(("length", "crowd"), [(50, 64), (50, 2), (7, 5), (1, 64)])
def test_matches_brute_force_on_edge_cases_duplicates_and_shared_passages(
    spark, length, crowd, large_scale_route
):
    rng = random.Random(1)
    passage = generate_text(10, 30)
    original = generate_text(11, 200)
    rows = make_edge_case_rows() + [
        (
            100 + n,
            f"{generate_text(100 + n, n % 9)} {passage[n % 5 :]} {generate_text(900 + n, 12)}",
        )
        for n in range(150)
    ]
    rows += [(300 + n, apply_random_edits(original, n, n % 4)) for n in range(90)]
    rows += [(400 + n, "".join(rng.choices("ab", [9, 1], k=120))) for n in range(40)]
    rows += [
        (500, "x" * 25),
        (501, "y" * 25),
        (502, "x" * 25 + "y" * 25),
        (503, "a" * 49),
        (504, "a" * 50),
        (0, "ab " * 20),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        result_df = suffix_dedup.remove_duplicate_substrings(
            make_documents_df(spark, rows), length, crowd
        )
        assert_same_rows(
            result_df.withColumn("spans", F.size("spans")),
            reference_deduplicate(rows, length),
        )


def test_query_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, num_spans, kept_bytes in reference_deduplicate(
            read_sample_rows(sample_tables), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)


def test_empty_table_returns_no_rows(spark):
    assert (
        suffix_dedup.remove_duplicate_substrings(make_documents_df(spark, [])).collect()
        == []
    )

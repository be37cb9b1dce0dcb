"""Tests for PII detection. All addresses and numbers are synthetic or are published examples that belong to nobody."""

from __future__ import annotations

import hashlib
import random
import re

from tapcast.llm import pii, queries
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PII_DETECTORS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def detect_pii_spans(spark, texts):
    rows = (
        pii.detect_pii(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_spans_match_regex_reference(spark, sample_tables, tmp_path):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3.4",
        "😀",
        "é",
        "(",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-0199", "000000000000"]
    rng = random.Random(0)
    rows = make_edge_case_rows() + read_sample_rows(sample_tables)
    rows += [(1000 + n, "".join(rng.choices(parts, k=25))) for n in range(500)]
    rows += [
        (2000, "7" * 3000 + " 1" * 50_000),
        (2001, "a@b" + ".c" * 50_000),
        (2002, "😀 10.0.0.1, " * 20_000),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.personal_data(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("spans"), [reference_pii_summary(*row) for row in rows]
    )
    assert "Python" not in get_physical_plan(result_df)


def test_validates_matches_by_checksum(spark):
    assert detect_pii_spans(
        spark,
        [
            "x GB82 WEST 1234 5698 7654 32 y DE89370400440532013000.",
            "x GB82 WEST 1234 5698 7654 33 y DE88370400440532013000.",
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            "routing 123456780, routing 123456781",
        ],
    ) == [
        [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8),
            ("iban", "DE89370400440532013000", 0.8),
        ],
        [],
        [("card", "4111-1111-1111-1111", 0.8)],
        [("routing", "123456780", 0.6)],
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "078-05-1120",
        "my SSN is 078-05-1120",
        "SSN" + " and so on" * 5 + " 078-05-1120",
        "ssn 666-05-1120",
    ]
    texts += ["1.2.3.4", "client 1.2.3.4", "version 1.2.3.4"]
    scores = [
        [score for _, _, score in spans] for spans in detect_pii_spans(spark, texts)
    ]
    assert scores == [[], [0.7], [], [], [0.7], [1.0], [0.55]]


def test_empty_table_returns_no_rows(spark):
    assert detect_pii_spans(spark, []) == []

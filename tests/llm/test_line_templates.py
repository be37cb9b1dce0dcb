"""Tests for boilerplate line removal. All names and addresses are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tapcast.llm import line_templates, queries
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows


def reference_remove_templates(rows, tree_settings, keep_first=False):
    def mask_variables(line):
        return tuple(
            None if re.search("[0-9@/=]", token) else token
            for token in split_words(line)
        )

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[: tree_settings.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    counts = Counter()
    for text in {text or "" for _, text in rows}:
        counts.update(
            key
            for tokens in set(map(mask_variables, text.split("\n")))
            for key in get_token_keys(tokens)
            if key[3]
        )

    def get_template(line):
        tokens = mask_variables(line)
        token_counts = [
            counts[key] * (counts[key] >= tree_settings.min_documents)
            for key in get_token_keys(tokens)
        ]
        min_constants = -(
            -sum(map(bool, tokens)) * tree_settings.constant_percent // 100
        )
        baseline_count = min_constants and sorted(token_counts)[-min_constants]
        return baseline_count and " ".join(
            token if 3 * count > 2 * baseline_count else "<*>"
            for token, count in zip(tokens, token_counts)
        )

    docs_by_template = defaultdict(set)
    for doc_id, text in rows:
        for template in filter(None, map(get_template, (text or "").split("\n"))):
            docs_by_template[template].add((doc_id, text))
    first_doc_ids = {
        template: min(doc_id for doc_id, _ in docs if doc_id is not None)
        for template, docs in docs_by_template.items()
        if len({text for _, text in docs}) >= tree_settings.min_documents
    }
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        kept_lines = [
            line
            for line in lines
            if get_template(line) not in first_doc_ids
            or keep_first
            and first_doc_ids[get_template(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def make_page(page_id):
    author = generate_text(page_id, 1, 10**6)
    topic = ("sports", "music", "travel")[page_id % 3]
    return "\n".join(
        [
            f"This story was posted by {author} in the {topic} section of our site",
            generate_text(1000 + page_id, 60, line_words=12),
            "",
            f"{page_id} {page_id + 1}",
            f"Updated 2024-01-{page_id} by {author}@mail.example",
            "All rights reserved.",
        ]
    )


def test_templates_mask_variable_fields_and_exclude_prose(spark):
    rows = [(n, make_page(n)) for n in range(45)] + [
        (100 + n, "A page\nand its copies") for n in range(30)
    ]
    assert_same_rows(
        line_templates.find_boilerplate(
            make_documents_df(spark, rows)
        ).templates.select("template", "documents"),
        [
            ("This story was posted by <*> in the <*> section of our site", 45),
            ("Updated <*> by <*>", 45),
            ("All rights reserved.", 45),
        ],
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_brute_force_on_edge_cases_and_large_leaves(
    spark, keep_first, large_scale_route
):
    rows = (
        make_edge_case_rows()
        + [(100 + n, make_page(n) + "\n" * (n % 3)) for n in range(40)]
        + [(None, make_page(50)), (100, make_page(0))]
    )
    rows += [
        (200 + n, generate_text(n, 40, vocabulary=3 + n % 4, line_words=1 + n % 6))
        for n in range(150)
    ]
    rows += [(6, "All  rights\treserved.\r\nAll rights reserved.")]
    tree_settings = line_templates.ParseTreeSettings(min_documents=4)
    result_df = line_templates.remove_boilerplate(
        make_documents_df(spark, rows), tree_settings, keep_first
    )
    assert_same_rows(
        result_df.drop("row"),
        reference_remove_templates(rows, tree_settings, keep_first),
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = list(
        reference_remove_templates(
            read_sample_rows(sample_tables), line_templates.ParseTreeSettings()
        )
    )
    assert any(row[2] for row in expected)
    assert_same_rows(queries.boilerplate_lines(spark, sample_tables), expected)


def test_empty_table_returns_no_rows(spark):
    assert (
        line_templates.remove_boilerplate(make_documents_df(spark, [])).collect() == []
    )

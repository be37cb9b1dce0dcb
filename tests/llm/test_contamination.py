from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tapcast.llm import contamination, queries
from tapcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def shingles_of(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_contamination(rows, items):
    items = [
        (item_id, shingles_of(text))
        for item_id, text in items
        if item_id is not None and shingles_of(text)
    ]
    for doc_id, text in rows:
        doc_shingles = shingles_of(text)
        matches = {
            n: len(item & doc_shingles) / len(item)
            for n, item in items
            if 2 * len(item & doc_shingles) >= len(item)
        }
        yield doc_id, bool(matches), str(sorted(matches)), max(
            matches.values(), default=0.0
        )


def stringify_item_ids(flagged_df):
    return flagged_df.withColumn("item_ids", F.col("item_ids").cast("string"))


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_detects_items_of_all_sizes_in_short_and_long_documents(spark, block_bytes):
    items = [(n, generate_text(500 + n, 5 + n * n // 8)) for n in range(40)]
    rows = make_edge_case_rows()
    for n, item in items:
        words = item.split(" ")
        quoted_uppercase = "“" + item.upper().replace(" ", ", ") + "”"
        variants = [
            item,
            quoted_uppercase,
            apply_random_edits(item, n, 1),
            " ".join(words[: len(words) // 2]),
        ]
        rows += [
            (
                1000 + 4 * n + k,
                f"{generate_text(n, n**2)} {variant}\n{generate_text(k, 7 * k)}",
            )
            for k, variant in enumerate(variants)
        ]
    rows += [
        (None, items[9][1]),
        (6, f"{items[3][1]} {generate_text(7, 50_000)} {items[30][1]}"),
    ]
    items += [
        items[5],
        (50, None),
        (51, ""),
        (52, "One"),
        (None, generate_text(2, 70)),
        (53, "ab " * 9),
    ]
    expected = list(reference_contamination(rows, items))
    assert 90 < sum(row[1] for row in expected) < 130
    flagged_df = contamination.flag_contaminated(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert_same_rows(stringify_item_ids(flagged_df), expected)


def test_query_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = list(
        reference_contamination(
            read_sample_rows(sample_tables),
            read_sample_rows(sample_tables, "benchmark", ("item_id", "text")),
        )
    )
    assert any(row[1] for row in expected)
    assert_same_rows(
        stringify_item_ids(queries.benchmark_contamination(spark, sample_tables)),
        expected,
    )


def test_handles_empty_tables_and_empty_texts(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    items_df = create_local_dataframe(spark, [(1, generate_text(1, 20))], ITEM_SCHEMA)
    clean_df = contamination.drop_contaminated(docs_df, items_df.limit(0))
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(
        make_edge_case_rows()
    )
    assert (
        contamination.flag_contaminated(
            make_documents_df(spark, []), items_df
        ).collect()
        == []
    )
    assert (
        contamination.drop_contaminated(
            make_documents_df(spark, [(1, None), (2, "")]), items_df
        ).count()
        == 2
    )

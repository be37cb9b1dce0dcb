from __future__ import annotations

from collections import Counter

from tapcast.llm import quality, queries
from tapcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed, seed, vocabulary=4, line_words=2))
        for seed in range(70)
    ]
    rows += [(200, "x x x x"), (201, "a\n \n \na\r\na\n#<b>|"), (202, "ab c d a bc d")]
    assert_same_rows(
        quality.evaluate_quality(make_documents_df(spark, rows)).select(*COUNT_COLUMNS),
        [counted(*row) for row in rows],
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, sample_tables
):
    quality_df = queries.host_quality_rules(spark, sample_tables)
    assert_same_rows(
        quality_df.select(*COUNT_COLUMNS),
        [counted(*row) for row in read_sample_rows(sample_tables)],
    )
    high_quality_ids = {
        doc_id
        for doc_id, label in read_sample_rows(
            sample_tables, "labels", ("doc_id", "quality")
        )
        if label
    }
    assert all(
        row.kept != row.base_failed
        for row in quality_df.collect()
        if row.doc_id in high_quality_ids
    )
    assert "Python" not in get_physical_plan(quality_df)


def test_drops_passing_page_only_for_large_low_quality_host(spark, any_route):
    def make_pages(host, num_passing, num_failing):
        return [(generate_text(seed, 80), host) for seed in range(num_passing)] + [
            ("too short", host)
        ] * num_failing

    rows = [
        page for n in range(30) for page in make_pages(f"fine{n}.example", 9, n % 3)
    ]
    rows += make_pages("https://WWW.Spam.example/a?b", 1, 20) + make_pages(
        "spam.example", 0, 20
    )
    rows += make_pages("small.example", 1, 2) + make_pages(None, 1, 40)
    docs_df = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    passed_by_host = {
        row.host: row
        for row in quality.evaluate_quality(docs_df).filter("NOT failed").collect()
    }
    assert [host for host, row in passed_by_host.items() if not row.kept] == [
        "spam.example"
    ]
    assert (
        passed_by_host["fine0.example"].host_failure_rate > 0
        and passed_by_host["small.example"].host_failure_rate < 0.5
    )
    assert passed_by_host[None].host_failure_rate is None


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (4, 4, 5, 6, 6, None, 9)],
    )


def test_empty_table_returns_no_rows(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).collect() == []

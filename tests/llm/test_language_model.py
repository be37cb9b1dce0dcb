from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tapcast.llm import language_model, ngram_counts, queries
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_table

END, START = " end", " start"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_scores(train_texts, rows, order):
    counts = {
        order: Counter(
            ngram for text in train_texts for ngram in extract_ngrams(text, order)
        )
    }
    for length in range(order, 1, -1):
        counts[length - 1] = Counter(ngram[1:] for ngram in counts[length])
    unigram_counts = Counter(
        ngram[0] for text in train_texts for ngram in extract_ngrams(text, 1)
    )
    ngram_discounts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order_counts in counts.values():
        counts_of_counts = Counter(order_counts.values())
        discounts = ngram_counts.estimate_discounts(
            [counts_of_counts[count] for count in (1, 2, 3, 4)]
        )
        for ngram, count in order_counts.items():
            ngram_discounts[ngram] = discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += ngram_discounts[ngram]

    def compute_probability(ngram):
        backoff_prob = (
            compute_probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(unigram_counts) + 1)
        )
        if not context_totals[ngram[:-1]]:
            return backoff_prob
        return (
            counts[len(ngram)][ngram]
            - ngram_discounts.get(ngram, 0)
            + backoff_mass[ngram[:-1]] * backoff_prob
        ) / context_totals[ngram[:-1]]

    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "n_tokens": len(ngrams := extract_ngrams(text, order)),
                "n_known": sum(ngram[-1] in unigram_counts for ngram in ngrams),
                "base_score": sum(
                    math.log10((unigram_counts[ngram[-1]] + 0.1) / smoothed_total)
                    for ngram in ngrams
                ),
                "score": sum(
                    math.log10(compute_probability(ngram)) for ngram in ngrams
                ),
            }
            for doc_id, text in rows
        ]
    )


def test_estimates_discounts_from_counts_of_counts():
    assert ngram_counts.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    for degenerate_counts in ([100, 0, 20, 10], [9, 1, 90, 1]):
        assert ngram_counts.estimate_discounts(degenerate_counts) == [0.5, 1, 1.5]


@pytest.mark.parametrize(("order", "passes"), [(2, 1), (3, 3), (5, 2)])
def test_scores_match_reference_on_edge_cases(spark, tmp_path, order, passes):
    train_rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, n, vocabulary=5 + n)) for n in range(80)
    ]
    rows = train_rows + [
        (200 + n, generate_text(900 + n, 30, vocabulary=150) + " Unheard of")
        for n in range(20)
    ]
    ngram_counts.train(
        make_documents_df(spark, train_rows), f"{tmp_path}/model", order, passes
    )
    scored_df = language_model.score_documents(
        make_documents_df(spark, rows),
        language_model.load_model(spark, f"{tmp_path}/model"),
    )
    assert_same_table(
        scored_df.drop("perplexity"),
        reference_scores([text for _, text in train_rows], rows, order),
    )


def test_probabilities_sum_to_one_for_any_context(spark, tmp_path):
    train_rows = [(n, generate_text(n, 25, vocabulary=12 + n)) for n in range(60)]
    reader = language_model.ModelReader(
        ngram_counts.train(
            make_documents_df(spark, train_rows), str(tmp_path), passes=1
        )
    )
    next_words = [
        *{word for _, text in train_rows for word in split_words(text)},
        "unknown",
        "",
    ]
    for context in ([], ["a"], split_words(train_rows[0][1])[:2], ["never", "seen"]):
        ngrams, offsets = reader.grams(
            pa.array([" ".join([*context, word]) for word in next_words])
        )
        assert reader.probabilities(ngrams)[
            offsets[:-1] + len(context)
        ].sum() == pytest.approx(1)


def test_each_pass_builds_only_its_assigned_ngrams(spark, tmp_path, monkeypatch):
    texts = [generate_text(n, n, vocabulary=12 + n) for n in range(40)]
    reader = language_model.ModelReader(
        ngram_counts.train(
            make_documents_df(spark, list(enumerate(texts))), str(tmp_path), passes=2
        )
    )
    all_ngrams, _ = reader.grams(pa.array(texts))
    monkeypatch.setattr(language_model, "_CACHED_BYTES", 50)
    for pass_index in range(2):
        pass_ngrams, offsets = reader.grams(pa.array(texts), only_pass=pass_index)
        assert 0 < len(pass_ngrams) == offsets[-1] < len(all_ngrams)
        assert (
            pass_ngrams.ids.tolist()
            == all_ngrams.ids[reader.place(all_ngrams)[0] == pass_index].tolist()
        )


def test_query_beats_unigram_baseline_on_ten_percent_holdout(spark, sample_tables):
    rows = read_sample_rows(sample_tables)
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_df = queries.kneser_ney_scores(spark, sample_tables)
    expected = reference_scores(train_texts, rows, 3)
    assert_same_table(scored_df.select(*expected.column_names), expected)
    held_out = scored_df.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_texts)
    assert held_out[0].train_tokens == sum(
        len(extract_ngrams(text, 1)) for text in train_texts
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_handles_empty_tables(spark, tmp_path):
    model = ngram_counts.train(make_documents_df(spark, []), str(tmp_path), passes=1)
    assert (
        language_model.score_documents(make_documents_df(spark, []), model).collect()
        == []
    )
    assert language_model.score_documents(
        make_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]

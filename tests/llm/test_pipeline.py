from __future__ import annotations

import corpus_pipeline
from tapcast.llm.frames import materialize
from tapcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_text(30, 25)
    footer = "Subscribe to our newsletter today"
    create_local_dataframe(
        spark, [(1, item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = make_edge_case_rows() + [
        (100 + n, f"{generate_text(100 + n, 200)}\n{footer}") for n in range(12)
    ]
    rows += [
        (200, apply_random_edits(generate_text(100, 200), 0, 2)),
        (201, f"{generate_text(31, 80)} {item}"),
        (202, "### " * 80),
    ]
    rows += [(300 + n, generate_text(32, 60) + f" {n}") for n in range(12)]
    docs_df = input_df = make_documents_df(spark, rows)
    stage_texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        stage_texts[name] = {row.doc_id: row.text for row in docs_df.collect()}

    assert dict(rows).keys() - stage_texts["quality_rules"].keys() == {
        1,
        2,
        3,
        -7,
        8,
        10,
        2**62,
        202,
    }
    assert stage_texts["quality_rules"].keys() - stage_texts[
        "line_dedup"
    ].keys() == set(range(301, 312))
    assert [
        doc_id for doc_id, text in stage_texts["line_dedup"].items() if footer in text
    ] == [100]
    assert stage_texts["line_dedup"].keys() - stage_texts["near_duplicates"].keys() == {
        5,
        200,
    }
    assert stage_texts["near_duplicates"].keys() - stage_texts[
        "decontamination"
    ].keys() == {201}
    assert docs_df.count() == len(stage_texts["decontamination"])
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, "").collect()
    } == stage_texts["decontamination"].keys()


def test_deduplicates_and_packs_sample_documents(spark, sample_tables):
    texts = dict(read_sample_rows(sample_tables))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_tables).collect()
    }
    assert (
        len(texts) / 2
        < len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        < len(texts)
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_dataframe(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

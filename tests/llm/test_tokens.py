from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tapcast.llm import packing, queries, token_files, tokens
from tapcast.llm.tokens import Encoder, get_vocabulary_path
from tapcast.sources.tables import create_local_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0    　́aéΣ1'😀", "'s", "  ", "<|endoftext|>"]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), 1)


def encode_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode_token_ids(name, text, 1) for text in texts
    ]


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    prefix_tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTES))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(prefix_tokenizer.to_str(), 1).encode(pa.array(["one\ntwo three"]))
    assert ids[:-1].tolist() == prefix_tokenizer.encode("one\ntwo three").ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_alphabetic_words_use_model_fast_path_and_are_cached(name):
    fresh_encoder = Encoder(tokenizer(name).to_str(), 1)
    fresh_encoder._tokenizer = tokenizer_spy = Mock(wraps=fresh_encoder._tokenizer)
    text = " Straße, Straße. Straße été; ΟΔΟΣ слово x2 İ end"
    for _ in range(2):
        assert fresh_encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(
            name, text, 1
        )
    assert {
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    } - set(",.;") == {" x2", " İ"}
    assert tokenizer_spy.model.tokenize.call_count == 5


def test_word_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokens, "hash_ranges", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    fresh_encoder = Encoder(tokenizer(WORDS).to_str(), 1)
    for text in ("one two six ten", "ten six two one red"):
        assert fresh_encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(
            WORDS, text, 1
        )


def test_applies_multi_character_normalizers_and_added_tokens():
    with_normalizer, with_added_token = (
        Tokenizer.from_file(get_vocabulary_path(BYTES)) for _ in range(2)
    )
    with_normalizer.normalizer = normalizers.Replace("ph", "f")
    with_added_token.add_tokens(["otog"])
    for custom_tokenizer in (with_normalizer, with_added_token):
        ids, _ = Encoder(custom_tokenizer.to_str(), 1).encode(
            pa.array(["a photograph, twice"])
        )
        assert ids[:-1].tolist() == custom_tokenizer.encode("a photograph, twice").ids


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=60), st.integers(1, 128), st.integers(1, 14)
)
def test_harmonic_packing_is_lossless_with_fixed_piece_count_per_class(
    lengths, capacity, num_classes
):
    documents = [
        packing.Piece(doc_id, 0, size, np.arange(size, dtype="<u4").tobytes())
        for doc_id, size in enumerate(lengths)
    ]
    pieces_by_doc = defaultdict(list)
    for size_class, pieces in packing.HarmonicPacking(capacity, num_classes).pack(
        documents
    ):
        assert 0 < sum(piece.length for piece in pieces) <= capacity
        if size_class < num_classes:
            assert [capacity // piece.length for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            pieces_by_doc[piece.doc_id].append(piece)
    assert [
        b"".join(p.ids for p in sorted(pieces_by_doc[doc.doc_id])) for doc in documents
    ] == [doc.ids for doc in documents]


def test_packed_sample_documents_are_complete_contiguous_and_dense(
    spark, sample_tables
):
    expected = {
        doc_id: encode_token_ids(BYTES, text, 1)
        for doc_id, text in read_sample_rows(sample_tables)
    }
    pieces = queries.harmonic_packing(spark, sample_tables).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_rows_are_packed_and_padded(spark):
    strategy = packing.HarmonicPacking(capacity=100)
    actual = Counter()
    for row in packing.pack_documents(
        make_documents_df(spark, make_edge_case_rows()),
        get_vocabulary_path(BYTES),
        1,
        strategy,
        9,
    ).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (100 - row.n_tokens)
        )
        actual.update(
            (p.doc_id, p.start + i, ids[p.offset + i])
            for p in row.pieces
            for i in range(p.length)
        )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in make_edge_case_rows()
        for token in enumerate(encode_token_ids(BYTES, text, 1))
    )


def test_sequence_ids_are_unique_after_coalesce(spark):
    packed_df = packing.pack_documents(
        make_documents_df(spark, make_edge_case_rows()), get_vocabulary_path(BYTES), 1
    ).select("sequence_id")
    assert max(Counter(packed_df.coalesce(1).collect()).values()) == 1


def test_packing_is_independent_of_row_order_within_partition(spark):
    def pack_rows(rows):
        docs_df = create_local_dataframe(
            spark, rows, "doc_id long, text string"
        ).coalesce(1)
        return packing.pack_documents(docs_df, get_vocabulary_path(BYTES), 1).collect()

    assert pack_rows(make_edge_case_rows()) == pack_rows(make_edge_case_rows()[::-1])


def test_token_files_round_trip_sample_documents(spark, sample_tables):
    encoded = [
        (doc_id, encode_token_ids(WORDS, text, 2))
        for doc_id, text in sorted(read_sample_rows(sample_tables))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert_same_rows(queries.arrow_token_files(spark, sample_tables), expected)


def test_token_files_round_trip_edge_cases_with_zero_copy_random_access(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/token files"
    token_files.write_token_files(
        make_documents_df(spark, make_edge_case_rows()),
        output_dir,
        get_vocabulary_path(WORDS),
        2,
        length=64,
        shards=4,
    )
    sorted_docs = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    expected = [
        (doc_id, encode_token_ids(WORDS, text, 2)) for doc_id, text in sorted_docs
    ]
    actual = token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected

    sequences = token_files.TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    rows = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(ids) for ids, _ in rows} == {64}
    assert [
        token_id for ids, mask in rows for token_id in ids.filter(mask).to_pylist()
    ] == [token_id for _, ids in expected for token_id in ids]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, []), output_dir, get_vocabulary_path(WORDS), 2
        )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), get_vocabulary_path(BYTES), 1
        ).collect()
        == []
    )
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_vocabulary_path(WORDS), 2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    assert len(token_files.TokenSequences(str(tmp_path))) == 0

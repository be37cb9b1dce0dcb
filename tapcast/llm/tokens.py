"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    search_sorted,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
)
from tapcast.llm.words import hash_ranges

_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 16 << 10
# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = (
    "It's 12 o'clock.\nTwo  spaces,\ta tab;\n\n \nnäive\u00a0 CAFE\u0301 (x) , \r\n"
)
# Latin, Greek and Cyrillic letters that remain a single letter after Unicode composition or lowercasing.
_LETTERS = [
    letter
    for letter in map(chr, [*range(0x250), *range(0x386, 0x482)])
    if letter.lower().isalpha()
]
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(256)])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# This UTF-8 lead byte starts an accented letter, except for the multiplication and division signs.
_ACCENTED, _SIGNS = 0xC3, (0x97, 0xB7)


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, vocabulary: str, end_id: int) -> Broadcast:
    """Broadcast an `Encoder`. It is the size of the vocabulary, and workers reuse it across tasks."""
    return spark.sparkContext.broadcast(
        Encoder(Path(vocabulary).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Encodes each text to the same ids as the tokenizer, without special tokens, and appends `end_id`.

    Most tokenizers never merge across word boundaries, so texts are split into words and the ids of
    previously seen words come from a cache. If splitting changes the encoding of a probe text, texts
    are encoded whole instead.

    On a cache miss, normalization and pre-tokenization cost more than the subword merges. Alphabetic words
    skip both: they are mapped through an equivalent translation table and passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.id_limit = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._spelling = _spelling(
            self._tokenizer, json.loads(tokenizer_json)["normalizer"] or {}
        )
        prefixes, letters = (
            "".join(filter(predicate, map(chr, self._spelling)))
            for predicate in (str.isspace, str.isalpha)
        )
        self._plain_word = re.compile(
            f"[{prefixes}]?[{letters}]+" if self._spelling else "(?!)"
        )
        self._by_word = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word = (
            probe_ids[:-1].tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            word_ends = _find_word_ends(data)
            is_boundary[word_ends] = True
            if self._spelling:
                is_boundary[_find_trailing_punctuation(data, word_ends)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return np.insert(
            ids.values.to_numpy(), id_offsets[1:], self.end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing any cache misses.

        Hash matches are verified against the cached bytes to guard against collisions.
        """
        data, offsets = get_bytes_and_offsets(words)
        hashes = hash_ranges(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        positions, is_cached = search_sorted(self._hashes, hashes[order])
        entries = self._entries[positions[is_cached]]
        is_equal = pc.equal(
            self._words.take(entries), words.take(order[is_cached])
        ).to_numpy(zero_copy_only=False)
        is_cached[np.flatnonzero(is_cached)] = is_equal
        hits, misses = order[is_cached], order[~is_cached]
        new_words = words.take(misses)
        new_ids = [
            self._tokenize(new_words[chunk])
            for chunk in chunk_slices(np.diff(offsets)[misses], _BYTES_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.take(entries[is_equal]), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, positions, hashes[misses])
            self._entries = np.insert(
                self._entries, positions, len(self._words) + np.arange(len(misses))
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        inverse_order = np.empty(len(words), np.intp)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(words))
        return ids.take(inverse_order)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        is_alphabetic = np.fromiter(
            map(self._plain_word.fullmatch, texts), bool, len(texts)
        )
        alphabetic = np.flatnonzero(is_alphabetic)
        others = np.flatnonzero(~is_alphabetic)
        ids = [
            self._merge([texts[i] for i in alphabetic.tolist()]),
            self._encode([texts[i] for i in others.tolist()]),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([alphabetic, others]))
        )

    def _merge(self, words: list[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(char_map))]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), np.array(offsets))

    def _encode(self, texts: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _spelling(tokenizer: Tokenizer, normalizer: dict) -> dict[int, str]:
    """Build a translation table that reproduces normalization and pre-tokenization for letters and leading whitespace.

    The table is empty unless the tokenizer keeps runs of letters together, transforms each letter
    independently, and splits off trailing punctuation.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text) if normalizer else text
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    patterns = [
        step.get("pattern", step.get("normalizers"))
        for step in normalizer.get("normalizers", [normalizer])
    ]
    added_tokens = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        tokenizer.pre_tokenizer is None
        or any(pattern not in (None, {"Regex": r"\s+"}) for pattern in patterns)
        or any(
            not token or token.isalpha() or set(token) & set(_PUNCTUATION)
            for token in added_tokens
        )
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    prefixes = " \n" if len(pre_tokenize("\na")) == 1 else " "
    char_map |= {
        ord(prefix): "".join(pre_tokenize(f"{prefix}a")).removesuffix(
            char_map[ord("a")]
        )
        for prefix in prefixes
    }
    probe_words = [
        "".join(_LETTERS),
        *[
            f"{prefix}{letter}a{letter}{letter}"
            for prefix in prefixes
            for letter in _LETTERS
        ],
    ]
    preserves_words = all(
        pre_tokenize(word) == [word.translate(char_map)] for word in probe_words
    )
    splits_punctuation = all(
        pre_tokenize(letter + punct) == pre_tokenize(letter) + pre_tokenize(punct)
        for letter in "aZé"
        for punct in _PUNCTUATION
    )
    return char_map if preserves_words and splits_punctuation else {}


def _find_trailing_punctuation(data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Return the byte offsets of punctuation marks that follow a Latin letter and end a word."""
    offsets = word_ends[_IS_PUNCTUATION.take(data.take(word_ends - 1))] - 1
    offsets = offsets[offsets >= 2]
    prev_bytes = data.take(offsets - 1)
    return offsets[
        _IS_ASCII_LETTER.take(prev_bytes)
        | (data.take(offsets - 2) == _ACCENTED) & ~np.isin(prev_bytes, _SIGNS)
    ]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    ends = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    return ends[
        (data[ends - 1] < 0x80) | ~np.isin(data[ends - 2], _UNICODE_SPACE_BYTES)
    ]

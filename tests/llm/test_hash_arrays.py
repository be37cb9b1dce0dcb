from __future__ import annotations

import numpy as np
import pytest

from tapcast.llm.arrays import mix64, approx_unique
from tapcast.llm.hash_arrays import MemoryMappedTable, write_shard

KEY_DISTRIBUTIONS = {
    "evenly spread": np.sort(mix64(np.arange(100_000))),
    "crowded, with shared high parts": np.arange(1, 50_000, dtype=np.uint64) << 30,
    "both ends": np.array([0, 2**64 - 1], np.uint64),
    "none": np.zeros(0, np.uint64),
}


def make_mapped_table(directory, keys):
    for shard in range(3):
        write_shard(
            str(directory),
            "words",
            shard,
            keys,
            np.arange(len(keys))[:, None] % 9 + shard + 1,
        )
    return MemoryMappedTable(str(directory), "words", 1)


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_lookup_finds_exactly_the_stored_keys(tmp_path, keys):
    rng = np.random.default_rng(0)
    lookup_keys = rng.permutation(
        np.concatenate([keys, keys[::7], keys + 1, KEY_DISTRIBUTIONS["both ends"]])
    )
    shards = rng.integers(3, size=len(lookup_keys), dtype=np.uint64)
    counts, indices = make_mapped_table(tmp_path, keys).look_up(shards, lookup_keys)
    index_by_key = {key: i for i, key in enumerate(keys.tolist())}
    expected = [
        index_by_key[key] % 9 + shard + 1 if key in index_by_key else 0
        for shard, key in zip(shards, lookup_keys.tolist())
    ]
    assert counts[:, 0].tolist() == expected
    assert indices.tolist() == [
        index_by_key.get(key, 0) for key in lookup_keys.tolist()
    ]


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_approx_unique_keeps_colliding_keys_distinct(keys):
    repeated_keys = np.tile(keys, 3)
    indices, codes = approx_unique(repeated_keys)
    assert np.array_equal(repeated_keys[indices][codes], repeated_keys)


def test_uniform_keys_rarely_need_binary_search(tmp_path, monkeypatch):
    keys = KEY_DISTRIBUTIONS["evenly spread"]
    searched_keys = []
    original_search = np.searchsorted
    table = make_mapped_table(tmp_path, keys)
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda hashes, targets: searched_keys.extend(targets)
        or original_search(hashes, targets),
    )
    assert table.look_up(keys % 3, keys)[1].tolist() == list(range(len(keys)))
    assert len(searched_keys) < len(keys) / 20

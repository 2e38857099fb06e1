"""The hash table against a dictionary, and the memory that it takes beside its keys."""

import numpy as np
import pytest

from learnmart.llm.lookup import Lookup


@pytest.mark.parametrize("size", [0, 1, 5, 8, 3000])
def test_finds_what_a_dictionary_finds(size):
    rng = np.random.default_rng(size)
    keys = rng.permutation(np.unique(np.append(rng.integers(0, 1 << 63, size, dtype=np.uint64), np.arange(size, dtype=np.uint64))))[:size]
    asked = np.concatenate([keys, keys + np.uint64(1), np.array([0, (1 << 64) - 1], dtype=np.uint64)])
    places = {key: i for i, key in enumerate(keys.tolist())}
    assert Lookup(keys).find(asked).tolist() == [places.get(key, -1) for key in asked.tolist()]


def test_keys_are_held_once():
    keys = np.arange(1 << 16, dtype=np.uint64)
    table = Lookup(keys)
    assert sum(v.nbytes for v in vars(table).values() if v is not keys) <= 16 * len(keys) + 16

"""How shingle sets are turned into join keys."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm.ngram_join import sketch_keys


@pytest.mark.parametrize("size", [4, 40, 68, 120, 300, 5000, 60000])
def test_few_keys_find_every_pair_at_the_threshold(size):
    rng = np.random.default_rng(size)
    for own in (0, 1, size // 8, size // 4):
        union = rng.integers(0, 1 << 52, size).astype(np.uint64)
        apart = size // 4
        a, b = np.sort(union[min(own, apart) :]), np.sort(np.concatenate([union[: min(own, apart)], union[apart:]]))
        keys, rows = sketch_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert np.isin(keys[rows == 0], keys[rows == 1]).any()
        assert np.bincount(rows).max() <= 100

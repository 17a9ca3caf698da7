"""Test the array helpers against their plain NumPy equivalents."""

import numpy as np
import pytest

from rowtide.llm.arrays import sort_with_indices


@pytest.mark.parametrize("size", [0, 1, 1024])
@pytest.mark.parametrize("bits", [3, 52, 53, 62])
def test_sort_with_indices_matches_stable_argsort(size, bits):
    keys = np.random.default_rng(bits).integers(0, 1 << bits, size)
    sorted_keys, indices = sort_with_indices(keys)
    assert indices.tolist() == np.argsort(keys, kind="stable").tolist()
    assert sorted_keys.tolist() == sorted(keys)

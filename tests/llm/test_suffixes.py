"""Suffix arrays and window searches against sorting and comparing everything."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import suffixes


@given(st.lists(st.integers(0, 3), max_size=60))
@settings(max_examples=300, deadline=None)
def test_suffix_array(values):
    want = sorted(range(len(values)), key=lambda i: values[i:])
    assert suffixes.suffix_array(np.array(values, np.int64)).tolist() == want


@pytest.mark.parametrize("search", [suffixes.repeated_by_sorting, suffixes.repeated_by_index])
@given(st.lists(st.lists(st.integers(1, 3), min_size=4, max_size=30), min_size=1, max_size=6), st.integers(1, 4))
@settings(max_examples=150, deadline=None)
def test_repeated_windows(search, texts, size):
    values = np.array([x for t in texts for x in [*t, 0]], np.int64)
    order = np.random.default_rng(len(values)).integers(0, 5, len(values))
    windows = np.array([i for i in range(len(values) - size) if 0 not in values[i : i + size]], np.int64)
    seen = {}
    for i in windows.tolist():
        key = tuple(values[i : i + size].tolist())
        seen[key] = min(seen.get(key, 9), order[i])
    want = [seen[tuple(values[i : i + size].tolist())] < order[i] for i in windows.tolist()]
    assert search(values, windows, order, size).tolist() == want

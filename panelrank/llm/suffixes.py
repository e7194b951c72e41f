"""Suffix arrays by the difference-cover algorithm, and a compressed FM-index, in numpy.

Both work on sequences of positive numbers (bytes or word numbers) in which zero separates
texts, and serve one shard of a corpus at a time.
"""

from __future__ import annotations

import numpy as np

from panelrank.llm.words import SpanHash


def _keys(*parts: np.ndarray) -> np.ndarray:
    """One number for each row of some columns of numbers from zero up, in the order of the rows."""
    out = parts[0]
    for part in parts[1:]:
        width = int(part.max()) + 1
        if (int(out.max()) + 1) * width >= 1 << 63:
            out = np.unique(out, return_inverse=True)[1].astype(np.int64)
        out = out * width + part
    return out


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys``, numbers from zero up, in ascending order of the keys."""
    bits = len(keys).bit_length()
    if int(keys.max()) >= 1 << (63 - bits):
        return np.argsort(keys)
    # Plain sorting takes a third of the time of sorting places.
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The start of every suffix in ascending order of the suffixes; values are zero or more.

    Suffixes at positions not divisible by three are sorted first: their triples get names in
    sorted order, and while names repeat, the sequence of names is sorted the same way.  The
    other suffixes are sorted by their first value and the rank after it, then merged in.
    """
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    s = np.concatenate([values.astype(np.int64) + 1, np.zeros(3, np.int64)])
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _keys(s[sampled], s[sampled + 1], s[sampled + 2])
    order = _order(triples)
    new = np.diff(triples[order]) != 0
    if not new.all():
        names = np.zeros(len(sampled), np.int64)
        names[order[1:]] = np.cumsum(new)
        order = suffix_array(names)
    sampled = sampled[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    rest = rest[_order(_keys(s[rest], rank[rest + 1]))]
    # A suffix at 3k meets one at 3k+1 after one value and one at 3k+2 after two, at ranks that are known.
    before = np.arange(len(rest))
    for after in (1, 2):
        others = sampled[sampled % 3 == after]
        both = np.concatenate([others, rest])
        keys = _keys(*[s[both + i] for i in range(after)], rank[both + after])
        before += np.searchsorted(keys[: len(others)], keys[len(others) :])
    out = np.empty(n, np.int64)
    out[before] = rest
    free = np.ones(n, bool)
    free[before] = False
    out[free] = sampled
    return out


def repeated_by_sorting(values: np.ndarray, windows: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each window start, whether the same ``size`` values also start at a place of lower ``order``.

    Equal windows are neighbours in the suffix array; neighbours' prefixes are compared.
    """
    is_window = np.zeros(len(values), bool)
    is_window[windows] = True
    sorted_ = suffix_array(values)
    sorted_ = sorted_[is_window[sorted_]]
    prefix = SpanHash(values).of(sorted_, sorted_ + size)
    first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    least = np.repeat(np.minimum.reduceat(order[sorted_], first), np.diff(first, append=len(sorted_)))
    out = np.zeros(len(values), bool)
    out[sorted_] = least < order[sorted_]
    return out[windows]


class FMIndex:
    """A compressed full-text index: the Burrows-Wheeler transform in a wavelet matrix of packed bits."""

    def __init__(self, values: np.ndarray):
        self.alphabet, symbols = np.unique(values, return_inverse=True)
        self.suffixes = suffix_array(values)
        transform = symbols[self.suffixes - 1]
        self.before = np.searchsorted(symbols[self.suffixes], np.arange(len(self.alphabet)))
        self.levels = []
        for level in range(max(1, int(len(self.alphabet) - 1).bit_length()) - 1, -1, -1):
            bits = (transform >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, counts, int(len(bits) - bits.sum())))
            transform = np.concatenate([transform[~bits], transform[bits]])
        every = np.arange(len(self.alphabet))
        self.origin = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, counts, zeros in self.levels:
            inside = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[at >> 6] + np.bitwise_count(inside)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the matches ``[lo, hi)`` with one more symbol in front."""
        shift = self.before[symbols] - self.origin[symbols]
        return shift + self._descend(symbols, lo), shift + self._descend(symbols, hi)


def repeated_by_index(values: np.ndarray, windows: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """As ``repeated_by_sorting``, by backward search of every window in an FM-index of the values.

    A window whose match has only one place left occurs nowhere else and is searched no further.
    """
    index = FMIndex(values)
    symbols = np.searchsorted(index.alphabet, values)
    lo, hi, at = np.zeros(len(windows), np.int64), np.full(len(windows), len(values)), np.arange(len(windows))
    for step in range(size - 1, -1, -1):
        lo, hi = index.extend(symbols[windows[at] + step], lo, hi)
        several = hi - lo > 1
        lo, hi, at = lo[several], hi[several], at[several]
    out = np.zeros(len(windows), bool)
    if len(at):
        ranges, which = np.unique(lo, return_index=True)
        sorted_ = np.append(order[index.suffixes], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(sorted_, np.stack([ranges, hi[which]], 1).ravel())[::2]
        out[at] = least[np.searchsorted(ranges, lo)] < order[windows[at]]
    return out

"""Words of whole Arrow batches, found and hashed with numpy on the UTF-8 bytes.

Text columns arrive in tasks as Arrow buffers, so the words of thousands of documents
are found with a few array operations instead of a Python loop over each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds the memory of a task whatever a batch holds.
# A single longer document is handled alone.
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(inside: bytes | Iterable[int]) -> np.ndarray:
    """A lookup table of 256 flags, set for the given byte values."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


# Everything but the ASCII white space 0x20 and 0x09-0x0D.
NOT_WHITE = byte_class(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
# ASCII digits and small letters, and all bytes of characters beyond ASCII.
ALPHANUMERIC = byte_class(b for b in range(256) if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
# Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


@dataclass
class Piece:
    """Some rows of a batch with the bytes of their texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        return (raw[a:b] for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut batches into pieces of about ``most`` bytes of text, keeping every row whole.

    After the last one, Arrow's free memory goes back to the system: a Python worker outlives its
    task, and would hold that memory while other jobs need it.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        begin, n = 0, len(batch)
        while begin < n:
            end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
            end = min(max(end, begin + 1), n)
            cut = offsets[begin : end + 1]
            yield Piece(batch.slice(begin, end - begin), data[cut[0] : cut[-1]], cut - cut[0])
            begin = end
    batch = data = offsets = cut = None
    pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more entry than texts)."""
    word = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | border[1:-1]
    ends[:-1] &= ~word[1:] | border[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


class SpanHash:
    """64-bit hashes of any spans of a sequence, in constant time each after one pass."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(max(int(len(values)).bit_length(), 16))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def runs(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` values, as ``of`` gives them."""
        sums = self._sums[size:] - self._sums[:-size]
        sums *= self._down[: len(sums)]
        sums += np.uint64(size)
        return mixed(sums)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A flag for each of ``size`` positions, set where a span ``[start, end)`` lies over it."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set among each text's entries."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]

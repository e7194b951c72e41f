"""A static range asymmetric numeral system over token ids, vectorised with numpy.

All data shares one frequency table.  Tokens are laid out in segments of ``STEPS`` rows of
``LANES`` tokens; each lane of a segment has its own coder state, and the lanes of a segment
write to one stream of 32-bit words.  The states and the stream position at the start of a
segment are its checkpoint, from which it is decoded without any other segment, so all
segments of a block are coded at once.
"""

from __future__ import annotations

import numpy as np

STEPS, LANES = 256, 256
SEGMENT = STEPS * LANES
# States lie in [2^31, 2^63) and move 32 bits at a time.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies that add up to a power of two, at least one for every token that occurs."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, counts = tokens[order].astype(np.uint32), counts[order].astype(np.float64)
        self.bits = int(min(24, max(16, int(np.ceil(np.log2(max(1, len(tokens))))) + 3)))
        total = 1 << self.bits
        share = np.maximum(1, np.floor(counts / max(1.0, counts.sum()) * total)).astype(np.int64)
        if len(share):
            # Rounding is evened out over the most frequent tokens, which lose least by it.
            largest = np.argsort(-share, kind="stable")
            missing = total - int(share.sum())
            for i in largest:
                change = missing if missing > 0 else max(missing, -(int(share[i]) // 2))
                share[i] += change
                missing -= change
                if not missing:
                    break
        self.frequency = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(share)), share)
        self.place = np.zeros(int(self.tokens[-1]) + 1 if len(tokens) else 0, np.int64)
        self.place[self.tokens] = np.arange(len(tokens))


def encode(tokens: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The final states of every segment's lanes, the number of words of each segment, and all words."""
    segments = -(-len(tokens) // SEGMENT)
    symbols = np.zeros(segments * SEGMENT, np.int64)
    symbols[: len(tokens)] = table.place[tokens]
    symbols = symbols.reshape(segments, STEPS, LANES)
    # Only the last segment can have places without a token.
    used = len(tokens) - (segments - 1) * SEGMENT
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full((segments, LANES), _LOW, np.uint64)
    written: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(STEPS - 1, -1, -1):
        now = symbols[:, step]
        f, c = table.frequency[now], table.start[now]
        active = np.ones(state.shape, bool)
        active[-1] = step * LANES + np.arange(LANES) < used
        full = active & (state >= f << limit)
        written.append((np.nonzero(full)[0], state[full].astype(np.uint32)))
        state = np.where(full, state >> _WORD, state)
        turns = state // f
        state = np.where(active, (turns << bits) + (state - turns * f) + c, state)
    written.reverse()
    owner = np.concatenate([w[0] for w in written])
    words = np.concatenate([w[1] for w in written])
    return state, np.bincount(owner, minlength=segments), words[np.argsort(owner, kind="stable")]


def decode(n: int, state: np.ndarray, counts: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """The ``n`` tokens of some segments, given their states, word counts and words."""
    segments = len(counts)
    out = np.zeros((segments, STEPS, LANES), np.uint32)
    used = n - (segments - 1) * SEGMENT
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    at = np.cumsum(counts) - counts
    state = state.copy()
    for step in range(STEPS):
        slot = state & mask
        symbol = table.symbol[slot.astype(np.int64)]
        active = np.ones(state.shape, bool)
        active[-1] = step * LANES + np.arange(LANES) < used
        out[:, step] = table.tokens[symbol]
        state = np.where(active, table.frequency[symbol] * (state >> bits) + slot - table.start[symbol], state)
        empty = active & (state < _LOW)
        rank = np.cumsum(empty, axis=1)
        place = (at[:, None] + rank - 1)[empty]
        state[empty] = (state[empty] << _WORD) | words[place]
        at = at + rank[:, -1]
    return out.reshape(-1)[:n]

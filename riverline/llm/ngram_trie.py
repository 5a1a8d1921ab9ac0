"""The nodes of a trie in little memory: sorted keys, cut in two as in Elias-Fano coding."""

from __future__ import annotations

import numpy as np


class SortedKeys:
    """Growing 64-bit keys without repeats.  The low bits are stored in whole
    bytes, the rest as the number of keys below each high part."""

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.first = keys[0] if n else np.uint64(0)
        keys = keys - self.first
        top = int(keys[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        self.shift, self.mask, self.top = np.uint64(bits), np.uint64((1 << bits) - 1), np.uint64(top)
        self.low = np.ascontiguousarray((keys & self.mask).astype("<u8").view(np.uint8).reshape(n, 8)[:, : -(-bits // 8)])
        high = (keys >> self.shift).astype(np.int64)
        self.starts = np.append(0, np.cumsum(np.bincount(high, minlength=1))).astype(np.uint32)  # keys below each high part

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1: from the first key with its high part on to the first that isn't smaller."""
        out = np.full(len(keys), -1, np.int64)
        rows = np.flatnonzero((keys >= self.first) & (keys - self.first <= self.top)) if len(self.low) else np.zeros(0, np.int64)
        keys = keys[rows] - self.first
        high, want = (keys >> self.shift).astype(np.int64), keys & self.mask
        at, end = self.starts[high].astype(np.int64), self.starts[high + 1].astype(np.int64)
        while len(rows):
            inside = at < end
            rows, at, end, want = rows[inside], at[inside], end[inside], want[inside]
            here = np.zeros(len(rows), np.uint64)
            for j in range(self.low.shape[1]):
                here |= self.low[at, j].astype(np.uint64) << np.uint64(8 * j)
            same, on = here == want, here < want
            out[rows[same]] = at[same]
            rows, at, end, want = rows[on], at[on] + 1, end[on], want[on]
        return out

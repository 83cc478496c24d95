"""Content ranks of byte strings.

Prefix doubling ranks every suffix by its first ``h`` bytes, then by pairs of
ranks ``h`` apart. Here a rank is a 64-bit fingerprint of the bytes, so equal
strings have equal ranks in every task and any length is ranked without
ranking shorter ones first.
"""

from __future__ import annotations

import numpy as np
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LETTERS = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
POSITION_BITS = np.uint64((1 << 24) - 1)

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, BASE)])
        _inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, BASE_INVERSE)])


class Ranks:
    """Ranks of the substrings of one text."""

    def __init__(self, data: np.ndarray):
        _grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[data] * _powers[: len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """The ranks of all substrings of one length, by start."""
        count = len(self.sums) - length
        return self._mixed((self.sums[length:] - self.sums[:count]) * _inverses[:count])

    def some(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[starts + lengths] - self.sums[starts]) * _inverses[starts])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * BASE
        return x ^ (x >> np.uint64(29))


def window_owners(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` ranks, the position of its smallest rank (the first of equal ones)."""
    n = len(ranks)
    tagged = (ranks & ~POSITION_BITS) | np.arange(n, dtype=np.uint64)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[:n] = tagged
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & POSITION_BITS).astype(np.int64)

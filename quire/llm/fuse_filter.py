"""Static set filters: a binary fuse filter says "absent" for sure, and "present" with one error in 256.

Each key owns three cells in neighbouring segments of a table, and its
fingerprint is the exclusive or of them.  Building peels off keys that are alone
in a cell, in waves, and fills the cells in the reverse order.  A filter takes
about nine bits a key and is never changed (Graf and Lemire, 2022).
"""

from __future__ import annotations

import math

import numpy as np

from quire.llm.common import mix

TRIES = 100  # seeds; a build succeeds with the first in most cases


def _cells(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each key, one column each."""
    start = ((hashes >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)).astype(np.int64)
    low = (hashes & np.uint64((1 << 32) - 1)).astype(np.int64)
    return np.stack([start, (start + segment) ^ (low >> 14 & segment - 1), (start + 2 * segment) ^ (low & segment - 1)], axis=1)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)).astype(np.uint8)


def _peeled(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (keys, the cell that each had to itself), or None if some keys never come free."""
    count = np.bincount(cells.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # exclusive or of the keys in a cell
    for column in cells.T:
        np.bitwise_xor.at(owner, column, np.arange(len(cells)))
    waves, left, free = [], len(cells), np.flatnonzero(count == 1)
    while len(free):
        keys, at = np.unique(owner[free], return_index=True)
        waves.append((keys, free[at]))
        left -= len(keys)
        touched = cells[keys]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owner, touched.ravel(), np.repeat(keys, 3))
        free = np.unique(touched[count[touched] == 1])
    return waves if not left else None


class FuseFilter:
    """``build`` makes a filter from distinct 64-bit keys; ``may_hold`` asks it."""

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        n = max(len(keys), 2)
        segment = 1 << min(14, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(room / segment) - 2)
        for seed in range(TRIES):
            hashes = mix(keys + np.uint64(seed))
            places = _cells(hashes, segment, segments)
            waves = _peeled(places, (segments + 2) * segment)
            if waves is not None:
                break
        else:
            raise ValueError("keys of a filter must be distinct")
        marks, cells = _fingerprints(hashes), np.zeros((segments + 2) * segment, np.uint8)
        for own, at in reversed(waves):
            cells[at] = marks[own] ^ np.bitwise_xor.reduce(cells[places[own]], axis=1)
        return cls(seed, segment, cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that the filter was not built from."""
        hashes = mix(keys + np.uint64(self.seed))
        places = _cells(hashes, self.segment, len(self.cells) // self.segment - 2)
        return np.bitwise_xor.reduce(self.cells[places], axis=1) == _fingerprints(hashes)

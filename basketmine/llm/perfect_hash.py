"""Minimal perfect hashes of strings: n keys get the numbers 0 to n - 1.

Keys are spread over a bit array.  Those that meet no other get its bits, the rest
go on to a smaller array, until none is left.  A key's number is the count of bits
before its own.  The keys are kept in that order, so a string that isn't one of
them is recognised.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketmine.llm.text import SpanHasher, column_bytes, mix

LEVELS, ROOM = 32, 1.5


def string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = column_bytes(strings)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    return SpanHasher(data)(offsets[:-1], offsets[1:])


def _level_size(keys: int) -> int:
    return 64 * (1 + int(ROOM * keys) // 64)


@dataclasses.dataclass
class PerfectHash:
    """``sizes`` of the bit arrays, their ``bits`` one after another, and the ``keys`` by number."""

    sizes: np.ndarray
    bits: np.ndarray
    keys: pa.Array

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes) - self.sizes
        ranks = np.cumsum(np.append(0, np.bitwise_count(self.bits)))
        self.before, self.placed = ranks[:-1].astype(np.int64), int(ranks[-1])

    @classmethod
    def build(cls, keys: pa.Array) -> PerfectHash:
        """The hash of distinct ``keys``."""
        hashes = string_hashes(keys)
        left, sizes, arrays, owners = np.arange(len(keys)), [], [], []
        while len(left) and len(sizes) < LEVELS:
            size = _level_size(len(left))
            place = _places(hashes[left], len(sizes), size)
            single = np.bincount(place, minlength=size) == 1
            alone = single[place]
            owners.append(left[alone][np.argsort(place[alone])])
            arrays.append(np.packbits(single, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone]
        order = np.concatenate([np.zeros(0, np.int64), *owners, left])
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *arrays]), keys.take(pa.array(order)))

    def numbers(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each string, -1 for strings that are no key."""
        found, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (size, start) in enumerate(zip(self.sizes.tolist(), self.starts.tolist(), strict=True)):
            place = start + _places(hashes[left], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[place >> 6] + below)[here]
            left = left[~here]
        if self.placed < len(self.keys) and len(left):
            last = pc.index_in(strings.take(pa.array(left)), value_set=self.keys.slice(self.placed))
            found[left] = np.asarray(pc.fill_null(last, -1 - self.placed)) + self.placed
        some = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[some])), strings.take(pa.array(some)))
        found[some[~np.asarray(same.fill_null(False))]] = -1
        return found


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

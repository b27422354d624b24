"""Whole text columns as numpy arrays: words, lines and 64-bit hashes of spans.

Inside a task a batch of texts is one UTF-8 byte buffer with an offset per
document.  Batches are worked through in slices of a few megabytes, so the
temporary arrays stay small whatever the batch holds; a longer document is a
slice of its own.  Words are runs of bytes other than space and U+0009 to
U+000D, all of which are single bytes in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20

# Slices whose distinct words are worked on together.
CORPUS_BYTES = 32 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column has it (case ignored)."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = "_" + name
    return name


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``len + 1`` offsets; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first document, end document, bytes, offsets)`` of slices of about
    ``limit`` bytes and at most 65536 documents."""
    data, at = column_bytes(column)
    lo = 0
    while lo < len(column):
        hi = min(lo + (1 << 16), max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1))
        yield lo, hi, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between consecutive ``offsets``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_table(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words:
    """The words of a slice: byte ``starts`` and ``ends``, and per document the
    index ``first`` of its first word (with one more entry for the end).

    Words are runs of bytes other than white space, or those that ``inside`` marks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None):
        inside = ~IS_SPACE[data] if inside is None else inside
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        full = offsets[1:] > offsets[:-1]
        heads, tails = offsets[:-1][full], offsets[1:][full] - 1
        begin[heads], end[tails] = inside[heads], inside[tails]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, data: np.ndarray) -> pa.Array:
        """Every word as a string."""
        bounds = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(self.ends - self.starts, out=bounds[1:])
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(bounds), pa.py_buffer(data[self.inside]))


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case; other letters stay as they are."""
    return data + (((data >= 0x41) & (data <= 0x5A)) * np.uint8(0x20))


def windows(hashes: np.ndarray, documents: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``width`` words inside one document."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(width):
        key = key * _WORD_BASE + hashes[j : j + n]
    at = np.flatnonzero(documents[:n] == documents[width - 1 :])
    return at, mix(key[at])


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``width`` that begins at one of the distinct ``starts``."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


class Units:
    """The distinct units of a slice, and which of them make up each document.

    Documents are cut before every space, or before spaces only that follow a
    character which is surely no white space.  With ``lines``, line feeds cut as
    well.  Joined in turn, the units of a document are its whole text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lines: bool):
        cut = data == 0x20
        if lines:
            cut |= data == 0x0A
        else:
            last = data[:-1]
            solid = (last < 0x80) & ~IS_SPACE[last]
            # Two-byte characters from U+00C0 on.
            solid[1:] |= (last[1:] >= 0x80) & (last[:-1] >= 0xC3) & (last[:-1] < 0xE0)
            cut[1:] &= solid
        cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int32)
        units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        coded = units.dictionary_encode()
        self.values: list[str] = coded.dictionary.to_pylist()
        self.codes = np.asarray(coded.indices)
        self.first = np.searchsorted(starts, offsets)

    def join(self, ids: list[bytes]) -> Iterator[memoryview]:
        """Per document the ids (unsigned 32-bit) of its units in turn; ``ids`` are those of ``values``."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, heads = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        for lo in range(0, len(self.first) - 1, 500):
            first = self.first[lo : lo + 501]
            codes = self.codes[first[0] : first[-1]]
            own = lengths[codes]
            ends = np.append(0, np.cumsum(own))
            at = np.repeat(heads[codes] - ends[:-1], own) + np.arange(ends[-1])
            joined = memoryview(flat[at]).cast("B") if len(at) else memoryview(b"")
            bounds = (4 * ends[first - first[0]]).tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield joined[a:b]

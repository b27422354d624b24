"""Byte-level BPE by replaying the merges over a corpus of distinct pieces.

Every batch of texts is taken as a corpus: its distinct pieces are laid out in
one array of symbols, with an inverted index from each mergeable pair's rank to
the positions holding it.  Merges are applied in rank order, each at all its
positions at once, and only pairs next to a merged symbol are looked at again.
The ids of a text are then those of its pieces in turn.

Nothing is shuffled, and memory is bounded by a batch's distinct pieces.

Defined results: a null text is empty and has no ids; rows keep their order and
number, repeated ones included; further columns are left out.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.text import Units, read_table, slices

BYTE_RANKS = "byte_bpe_50k.tiktoken"

# The split pattern of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int64(1 << 40)

# Texts whose distinct pieces are merged together.
CORPUS_BYTES = 8 << 20

DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class MergeReplay:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        import regex

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.find_pieces = regex.compile(pattern).findall
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {
            ranks[token[:cut]] * self.width + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], _NONE)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each non-empty piece as little-endian unsigned 32-bit bytes."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(lengths.sum())
        # One more symbol behind the last ends every chain.
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        heads = np.cumsum(lengths) - lengths
        before[heads], after[heads + lengths - 1] = n, n
        rank = np.full(n + 1, _NONE)
        inner = np.flatnonzero(after[:n] < n)
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])

        holders: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(positions: np.ndarray) -> None:
            positions = positions[rank[positions] < _NONE]
            if not len(positions):
                return
            own = rank[positions]
            order = np.argsort(own, kind="stable")
            positions, own = positions[order], own[order]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            lo = 0
            for hi in (*cuts.tolist(), len(own)):
                merge = int(own[lo])
                if merge not in holders:
                    holders[merge] = []
                    heapq.heappush(waiting, merge)
                holders[merge].append(positions[lo:hi])
                lo = hi

        index(inner)
        while waiting:
            merge = heapq.heappop(waiting)
            found = holders.pop(merge)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[rank[at] == merge]
            if len(at) > 1:
                at = np.unique(at)
                touching = after[at[:-1]] == at[1:]
                if touching.any():  # of overlapping pairs, every other one merges, from the left
                    nth = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(False, touching), 0, nth))
                    at = at[(nth - run) % 2 == 0]
            elif not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            after[at], before[follower] = follower, at
            symbol[at], symbol[gone], rank[gone] = merge, -1, _NONE
            leader = np.where(before[at] < n, before[at], at)
            touched = np.concatenate([at, leader])
            ahead = after[touched]
            rank[touched] = np.where(ahead < n, self._rank(symbol[touched], symbol[ahead]), _NONE)
            index(touched)

        alive = symbol[:n] >= 0
        ids = symbol[:n][alive].astype("<u4").tobytes()
        counts = np.add.reduceat(alive, heads, dtype=np.int64) if n else np.zeros(0, np.int64)
        ends = (np.cumsum(counts) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: pa.Array) -> Iterator[memoryview]:
        """The ids of each text, as bytes."""
        for _, _, data, offsets in slices(texts, CORPUS_BYTES):
            # No piece of the pattern reaches from other characters into white space.
            units = Units(data, offsets, lines=False)
            found = [self.find_pieces(unit) for unit in units.values]
            places: dict[str, int] = {}
            numbers = [[places.setdefault(piece, len(places)) for piece in own] for own in found]
            del found
            ids = self.encode_pieces([piece.encode() for piece in places]) if places else []
            yield from units.join([ids[own[0]] if len(own) == 1 else b"".join([ids[i] for i in own]) for own in numbers])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=1)
def merge_replay(ranks_file: str) -> MergeReplay:
    return MergeReplay(ranks_file)


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [bytes(own) for own in merge_replay(ranks_file).encode(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _digest_batches(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    decode, sha = merge_replay(ranks_file).decode, hashlib.sha256
    for batch in batches:
        ids = [i.as_buffer() for i in batch.column(1)]
        columns = [
            batch.column(0),
            pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array([sha(i).hexdigest() for i in ids], pa.string()),
            pa.array([sha(decode(i.to_pybytes())).hexdigest() for i in ids], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document its ids (binary, little-endian unsigned 32-bit)."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: _encode_batches(batches, ranks_file), "doc_id bigint, ids binary")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode in one worker: the number of ids of each document, and
    SHA-256 of the ids and of the decoded bytes."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: _digest_batches(_encode_batches(batches, ranks_file), ranks_file), DIGESTS)


def byte_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    return round_trip(read_table(spark, tables_dir, "documents"), ranks_file)

"""Removal of passages that an earlier document already holds.

A passage is a run of ``width`` words.  Two equal runs need not begin at the same
place modulo the period, but a difference cover of the period ensures that both
have an anchor (a shorter run) at the same distance from their start whose
places are both in the cover.  So only anchors at cover places are compared
across the corpus; around anchors that two documents share, whole passages are
hashed and compared.  Every occurrence but those in the document with the
smallest id is removed.

Defined results: a null text has no words and stays null; a null id counts as
larger than any other; rows with the same id don't take passages from each
other; an empty table gives an empty table; further columns stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.llm.lookups import NO_ID, QUESTIONS, Distinct, answered, answers_to, ask, held_by_two, in_chunks, key_ranges
from basketmine.llm.text import IS_SPACE, SpanHasher, Words, covered, free_name, per_document, read_table, slices, windows

WIDTH = 13

# Every difference modulo 7 is a difference of two of these places.
PERIOD, COVER = 7, (0, 1, 3)


class _Chunk:
    """Word hashes of a chunk, and the anchors and passages that are asked about."""

    def __init__(self, texts: pa.Array, ids: pa.Array, width: int):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in slices(texts):
            words = Words(data, offsets)
            hashes.append(SpanHasher(data)(words.starts, words.ends))
            counts.append(words.counts)
        self.width = width
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ids = np.asarray(pc.fill_null(ids.cast(pa.int64()), NO_ID))
        at, keys = windows(self.hashes, self.document, width - PERIOD + 1)
        place = at - (np.cumsum(self.counts) - self.counts)[self.document[at]]
        chosen = np.isin(place % PERIOD, COVER)
        self.anchor_at, self.anchors = at[chosen], Distinct(keys[chosen])

    def passages(self, elsewhere: np.ndarray) -> None:
        """Find passages with a shared anchor, given which anchors other chunks hold."""
        own, anchors = self.document[self.anchor_at][self.anchors.order], self.anchors
        shared = elsewhere.astype(bool)
        if len(own):
            shared |= own[anchors.heads] != own[np.append(anchors.heads[1:], len(own)) - 1]
        seen = np.zeros(len(self.hashes) + 1, np.int64)
        seen[self.anchor_at[shared[anchors.inverse]] + 1] = 1
        np.cumsum(seen, out=seen)
        at, keys = windows(self.hashes, self.document, self.width)
        near = seen[at + PERIOD] > seen[at]
        self.at, self.windows = at[near], Distinct(keys[near])
        self.owner = self.ids[self.document[self.at]]
        self.first_owner = np.minimum.reduceat(self.owner[self.windows.order], self.windows.heads) if len(self.at) else self.owner

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Which words go, given which passages an earlier document of another chunk holds."""
        gone = (self.first_owner[self.windows.inverse] < self.owner) | earlier.astype(bool)[self.windows.inverse]
        return covered(self.at[gone], self.width, len(self.hashes))


def _held_earlier(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    distinct = Distinct(keys)
    first = np.minimum.reduceat(owners[distinct.order], distinct.heads)
    return first[distinct.inverse] < owners


def _cut(texts: pa.Array, removed: np.ndarray, joined: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the removed words, and per text its words and removed words."""
    parts, bounds, counts, gone, done = [], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for _, _, data, offsets in slices(texts):
        words = Words(data, offsets)
        out = removed[done : done + len(words.starts)]
        done += len(words.starts)
        counts.append(words.counts)
        gone.append(per_document(out, words.first))
        change = np.zeros(len(data) + 1, np.int8)
        if joined:  # kept words, each but a document's last with the space behind it
            at, document = np.flatnonzero(~out), words.documents()[~out]
            follows = np.zeros(len(at), bool)
            follows[:-1] = document[1:] == document[:-1]
            np.add.at(change, words.starts[at], 1)
            np.add.at(change, words.ends[at] + follows, -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) > 0
            data = np.where(IS_SPACE[data], np.uint8(0x20), data)
        else:  # all but the removed words and the white space behind them
            last = np.append(words.starts[1:], len(data))[: len(words.starts)]
            last = np.minimum(last, offsets[1:][words.documents()])
            np.add.at(change, words.starts[out], 1)
            np.add.at(change, last[out], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
        parts.append(data[keep].tobytes())
        bounds.append(bounds[-1][-1] + np.cumsum(per_document(keep, offsets)))
    ends = np.concatenate(bounds)
    kept = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(b"".join(parts))).cast(pa.string())
    return kept, np.concatenate(counts), np.concatenate(gone)


def cut_repeated_passages(docs: DataFrame, width: int = WIDTH, joined: bool = False, counted: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and any more) without passages that a document with a smaller id holds.

    With ``joined`` the kept words stand one space apart, otherwise as they
    stood.  With ``counted``, ``n_words`` and ``n_removed`` are added.
    """
    if width < 2 * PERIOD - 1:
        raise ValueError(f"a passage needs at least {2 * PERIOD - 1} words")
    chunk, parts = free_name(docs.columns, "chunk"), key_ranges(docs)
    dealt = in_chunks(docs, chunk)
    more = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())] if counted else []
    schema = T.StructType([*docs.schema.fields, *more])
    names = docs.columns

    def read(table: pa.Table) -> _Chunk:
        columns = (table.column(names.index(c)).combine_chunks() for c in ("text", "doc_id"))
        return _Chunk(*columns, width)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        keys = read(table).anchors.values
        return ask(key[0].as_py(), keys, np.zeros(len(keys), np.int64), parts)

    def ask_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(table)
        own.passages(answers_to(own.anchors.values, answers, 1, parts))
        return ask(key[0].as_py(), own.windows.values, own.first_owner, parts)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(table)
        own.passages(answers_to(own.anchors.values, answers, 1, parts))
        texts = table.column(names.index("text")).combine_chunks()
        kept, counts, gone = _cut(texts, own.removed(answers_to(own.windows.values, answers, 2, parts)), joined)
        kept = pc.if_else(pc.is_valid(texts), kept, pa.scalar(None, pa.string()))
        columns = [kept if c == "text" else table.column(i) for i, c in enumerate(names)]
        return pa.table([*columns, *([pa.array(counts), pa.array(gone)] if counted else [])], names=schema.names)

    first = answered(dealt.groupBy(chunk).applyInArrow(ask_anchors, QUESTIONS), 1, held_by_two, np.int64)
    asked = dealt.groupBy(chunk).cogroup(first.groupBy("asker")).applyInArrow(ask_passages, QUESTIONS)
    second = answered(asked, 2, _held_earlier, np.int64)
    return dealt.groupBy(chunk).cogroup(first.unionByName(second).groupBy("asker")).applyInArrow(cut, schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages of earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = cut_repeated_passages(docs, joined=True, counted=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date, where there is one, and drop texts without words."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))

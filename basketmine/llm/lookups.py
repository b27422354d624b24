"""Questions that chunks of documents ask about keys held by all other chunks.

Documents are dealt into chunks by a hash, so one shuffle of the texts serves
every step of a job.  In a step, each chunk sends its distinct keys, gathered
into one binary value for each range of keys; the task that owns a range
compares what all chunks hold and answers with one byte per key, in the order
asked.  A key travels once per chunk, however many documents share it, so very
common passages neither grow the exchange nor gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "asker bigint, part bigint, keys binary, notes binary"
ANSWERS = "asker bigint, part bigint, step int, answers binary"

NO_ID = np.iinfo(np.int64).max


def in_chunks(docs: DataFrame, chunk: str) -> DataFrame:
    """Add the number of each row's chunk: two chunks for every shuffle partition."""
    return docs.withColumn(chunk, F.pmod(F.xxhash64("doc_id", "text"), F.lit(2 * partitions(docs))))


def partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_ranges(docs: DataFrame) -> int:
    """One range of keys for two partitions: keys take less room than texts, and
    each chunk sends a row to each range."""
    return max(1, partitions(docs) // 2)


class Distinct:
    """The distinct ``values`` of some keys; ``order`` sorts the keys and ``heads``
    are the places in it where each value begins.  Equal keys keep their order."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        ordered = keys[self.order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.heads = np.flatnonzero(new)
        self.values = ordered[self.heads]
        self.inverse = np.empty(len(keys), np.int64)
        self.inverse[self.order] = np.cumsum(new) - 1
        self.counts = np.diff(np.append(self.heads, len(keys)))


def _deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    part = (keys % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def ask(asker: int, keys: np.ndarray, notes: np.ndarray, parts: int) -> pa.Table:
    """Rows of QUESTIONS about distinct ``keys``, with one 64-bit note for each."""
    order, bounds = _deal(keys, parts)
    keys, notes = keys[order], notes[order]
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    spans = [(int(bounds[p]), int(bounds[p + 1])) for p in full]
    return pa.table(
        {
            "asker": pa.array(np.full(len(full), asker, np.int64)),
            "part": pa.array(full.astype(np.int64)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "notes": pa.array([notes[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def answers_to(keys: np.ndarray, answers: pa.Table, step: int, parts: int) -> np.ndarray:
    """What was answered in ``step`` to :func:`ask` with the same keys."""
    found = np.zeros(len(keys), np.uint8)
    rows = sorted((p, a) for p, s, a in zip(*(answers[c].to_pylist() for c in ("part", "step", "answers")), strict=True) if s == step)
    found[_deal(keys, parts)[0]] = np.frombuffer(b"".join(a for _, a in rows), np.uint8)
    return found


def answered(questions: DataFrame, step: int, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], notes_type: type) -> DataFrame:
    """Rows of ANSWERS: ``answer`` gets all keys of a range with their notes, in
    the order of the askers, and returns a byte for each."""

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("asker")
        keys = table["keys"].to_pylist()
        bounds = np.cumsum([0, *(len(k) // 8 for k in keys)])
        replies = answer(np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(table["notes"].to_pylist()), notes_type))
        data = replies.astype(np.uint8)
        return pa.table(
            {
                "asker": table["asker"],
                "part": table["part"],
                "step": pa.array(np.full(len(keys), step, np.int32)),
                "answers": pa.array([data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            }
        )

    return questions.groupBy("part").applyInArrow(reply, ANSWERS)


def held_by_two(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """An answer: whether more than one chunk holds the key."""
    distinct = Distinct(keys)
    return (distinct.counts > 1)[distinct.inverse]

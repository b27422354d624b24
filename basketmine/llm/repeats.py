"""Removal of every byte that lies in a string found more than once.

Each window of ``width`` bytes picks the smallest hash among the shorter strings
inside it.  Equal windows pick equal strings at the same distance, so windows
can only repeat where their picks do.  Neighbouring windows mostly share a pick:
such a run is compared as a whole first, by the string its windows span.  Only
where one pick has several surroundings are single windows compared.

Defined results: a null text is empty; repeated rows repeat each other, so all
of their windows go; matches never cross documents; a text shorter than
``width`` stays whole; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.lookups import QUESTIONS, Distinct, answered, answers_to, ask, held_by_two, in_chunks, key_ranges
from basketmine.llm.text import SpanHasher, covered, mix, per_document, read_table, slices

WIDTH = 200
PICKED = 80

ELSEWHERE, COMPARE = 1, 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Slice:
    """Runs of windows with one pick: first and last start, picked string, and surroundings."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int, picked: int):
        self.data, self.offsets, self.width = data, offsets, width
        n = len(data)
        self.span_hash = SpanHasher(data)
        self.first = self.last = np.zeros(0, np.int64)
        self.picks = self.spans = np.zeros(0, np.uint64)
        if n < width:
            return
        at = np.arange(n - picked + 1)
        strings = self.span_hash(at, at + picked)
        # Where hashes tie, the leftmost string is picked.
        bits = np.uint64(max(1, n.bit_length()))
        pick = _least(strings >> bits << bits | at.astype(np.uint64), width - picked + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        inside = np.zeros(n + 1, np.int8)
        long = offsets[1:] - offsets[:-1] >= width
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - width + 1, -1)
        start = np.flatnonzero(np.cumsum(inside[: n - width + 1], dtype=np.int8))
        pick = pick[start].astype(np.int64)
        new = np.ones(len(start), bool)
        new[1:] = (pick[1:] != pick[:-1]) | (start[1:] != start[:-1] + 1)
        heads = np.flatnonzero(new)
        self.first, self.last = start[heads], start[np.append(heads[1:], len(start)) - 1] if len(start) else start
        self.picks = strings[pick[heads]]
        around = self.span_hash(self.first, self.last + width) + (pick[heads] - self.first).astype(np.uint64)
        self.spans = mix(mix(around) ^ self.picks)

    def starts(self, runs: np.ndarray) -> np.ndarray:
        """All window starts of the given runs."""
        lengths = self.last[runs] - self.first[runs] + 1
        return np.repeat(self.first[runs] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class _Chunk:
    def __init__(self, texts: pa.Array, width: int, picked: int):
        self.texts, self.width, self.picked = texts, width, picked
        runs = [(s.picks, s.spans) for s in self.slices()] or [(np.zeros(0, np.uint64),) * 2]
        picks, spans = (np.concatenate(c) for c in zip(*runs, strict=True))
        self.spans = Distinct(spans)
        self.picks = picks[self.spans.order[self.spans.heads]]

    def slices(self):
        return (_Slice(data, offsets, self.width, self.picked) for _, _, data, offsets in slices(self.texts))

    def compared(self, answers: np.ndarray) -> Distinct:
        """The single windows of those runs that were answered with COMPARE."""
        chosen = np.zeros(len(self.spans.inverse), bool)
        chosen[self.spans.order[self.spans.heads[answers & COMPARE > 0]]] = True
        keys, done = [np.zeros(0, np.uint64)], 0
        self.chosen = chosen
        for s in self.slices():
            at = s.starts(np.flatnonzero(chosen[done : done + len(s.first)]))
            keys.append(s.span_hash(at, at + self.width))
            done += len(s.first)
        return Distinct(np.concatenate(keys))


def _compare_spans(picks: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """ELSEWHERE: another chunk has the same run.  COMPARE, for the first asker of
    each run: the picked string also has other surroundings."""
    order = np.lexsort((spans, picks))
    picks, spans = picks[order], spans[order]
    new_pick, new_span = np.ones(len(picks), bool), np.ones(len(picks), bool)
    new_pick[1:] = picks[1:] != picks[:-1]
    new_span[1:] = new_pick[1:] | (spans[1:] != spans[:-1])
    held = np.diff(np.append(np.flatnonzero(new_span), len(picks)))[np.cumsum(new_span) - 1] > 1
    group = np.cumsum(new_pick) - 1
    several = np.bincount(group, weights=new_span)[group] > 1
    answers = np.zeros(len(picks), np.uint8)
    answers[order] = ELSEWHERE * held + COMPARE * (several & new_span)
    return answers


def cut_repeated_bytes(docs: DataFrame, width: int = WIDTH, picked: int = PICKED) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_bytes, n_spans (removed runs) and ``kept`` (binary)."""
    dealt, parts = in_chunks(docs.select("doc_id", "text"), "chunk"), key_ranges(docs)

    def read(table: pa.Table) -> _Chunk:
        return _Chunk(table["text"].combine_chunks(), width, picked)

    def ask_runs(key: tuple, table: pa.Table) -> pa.Table:
        own = read(table)
        return ask(key[0].as_py(), own.picks, own.spans.values, parts)

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(table)
        keys = own.compared(answers_to(own.picks, answers, 1, parts)).values
        return ask(key[0].as_py(), keys, np.zeros(len(keys), np.int64), parts)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(table)
        runs = answers_to(own.picks, answers, 1, parts)
        keys = own.compared(runs)
        repeated_run = ((own.spans.counts > 1) | (runs & ELSEWHERE > 0))[own.spans.inverse]
        repeated_key = ((keys.counts > 1) | (answers_to(keys.values, answers, 2, parts) > 0))[keys.inverse]
        kept, n_spans, done, asked = [], [np.zeros(0, np.int64)], 0, 0
        for s in own.slices():
            runs_here = slice(done, done + len(s.first))
            single = s.starts(np.flatnonzero(own.chosen[runs_here]))
            starts = np.zeros(len(s.data), bool)
            starts[s.starts(np.flatnonzero(repeated_run[runs_here]))] = True
            starts[single[repeated_key[asked : asked + len(single)]]] = True
            done, asked = done + len(s.first), asked + len(single)
            gone = covered(np.flatnonzero(starts), width, len(s.data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = s.offsets[:-1][s.offsets[1:] > s.offsets[:-1]]
            begins[heads] = gone[heads]
            n_spans.append(per_document(begins, s.offsets))
            data, ends = s.data[~gone].tobytes(), np.append(0, np.cumsum(per_document(~gone, s.offsets))).tolist()
            kept += [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        texts = table["text"].combine_chunks()
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array([d for _, _, _, offsets in slices(texts) for d in np.diff(offsets).tolist()], pa.int64()),
                "n_spans": pa.array(np.concatenate(n_spans)),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    first = answered(dealt.groupBy("chunk").applyInArrow(ask_runs, QUESTIONS), 1, _compare_spans, np.uint64)
    asked = dealt.groupBy("chunk").cogroup(first.groupBy("asker")).applyInArrow(ask_windows, QUESTIONS)
    second = answered(asked, 2, held_by_two, np.int64)
    both = first.unionByName(second).groupBy("asker")
    return dealt.groupBy("chunk").cogroup(both).applyInArrow(cut, "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without strings of 200 bytes found elsewhere."""
    cut = cut_repeated_bytes(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

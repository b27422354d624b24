"""Best-fit packing of token pieces into training sequences.

Pieces go in supersteps from the longest length to the shortest.  In a step all
pieces of one length meet the open gaps, smallest sufficient gap first; pieces
and gaps are matched by rank, so no two compete, and the gaps shrink for the
next step.  That is best-fit decreasing, taken a whole length at a time.

A length is at most the sequence capacity, so the sweep itself runs over counts
per length, and its plan has a size bounded by the capacity, not by the data.
Ranking the pieces and looking up their places is spread over the executors;
a length shared by very many pieces is ranked in parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.llm.text import free_name, read_table
from basketmine.llm.tokens import END_ID, default_vocabulary, word_encoder
from basketmine.runtime import materialize

CAPACITY = 4096

# Pieces of one length that are ranked together.
RANKED_TOGETHER = 1000

_RANK_BITS = 44


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of (key, first sequence, pieces per sequence, offset, length): the row
    with the largest key up to ``length << 44 | rank`` holds a piece's place.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0

        def put(first: int, sequences: int, gap: int, each: int) -> None:
            nonlocal left, rank
            places.append((length << _RANK_BITS | rank, first, each, capacity - gap, length))
            gaps[gap - each * length].append((first, sequences))
            rank += sequences * each
            left -= sequences * each

        for gap in range(length, capacity + 1):
            waiting = gaps[gap]
            while waiting and left:
                first, sequences = waiting.pop()
                each = gap // length
                filled = min(sequences, left // each)
                if filled:
                    put(first, filled, gap, each)
                if filled < sequences and left:
                    put(first + filled, 1, gap, left)
                    filled += 1
                if filled < sequences:
                    waiting.append((first + filled, sequences - filled))
        each = capacity // length
        if left >= each:
            new = left // each
            used += new
            put(used - new, new, capacity, each)
        if left:
            used += 1
            put(used - 1, 1, capacity, left)
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length``.

    ``pieces`` is read several times, so it should be a written table.  ``order``
    names columns that tell pieces of one length apart; equal rows may swap
    places.  Lengths outside 1 to ``capacity`` raise an error; an empty table
    stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = plan_places(counts, capacity)
    spark = pieces.sparkSession
    names = ("part", "parts", "of_length", "rank", "base", "in_length", "in_part")
    part, parts, of_length, rank, base, in_length, in_part = (free_name(pieces.columns, c) for c in names)

    parts_of = spark.createDataFrame([(n, 1 + c // RANKED_TOGETHER) for n, c in counts.items()], f"{of_length} bigint, {parts} bigint")
    dealt = pieces.join(F.broadcast(parts_of), F.col("length") == F.col(of_length)).withColumn(
        part, F.pmod(F.xxhash64(*order), F.col(parts))
    ).drop(of_length, parts)
    before = Window.partitionBy(in_length).orderBy(in_part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy(F.col("length").alias(in_length), F.col(part).alias(in_part))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(in_length, in_part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(base))
    )
    ranked = (
        dealt.withColumn(rank, F.row_number().over(Window.partitionBy("length", part).orderBy(*order)) - 1)
        .join(bases, (F.col("length") == F.col(in_length)) & (F.col(part) == F.col(in_part)))
        .select(*(F.col(f"`{c}`") for c in pieces.columns), (F.col(rank) + F.col(base)).alias(rank))
    )
    at_length, n = pieces.columns.index("length"), len(pieces.columns)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = np.asarray(batch.column(at_length)).astype(np.int64), np.asarray(batch.column(n)).astype(np.int64)
            key = length << _RANK_BITS | rank
            row = places[np.searchsorted(places[:, 0], key, "right") - 1]
            nth = key - row[:, 0]
            columns = [*batch.columns[:n], pa.array(row[:, 1] + nth // row[:, 2]), pa.array(row[:, 3] + nth % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ranked.mapInArrow(place, schema) if counts else spark.createDataFrame([], schema)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts (null: empty), append the end token, and cut only what
    exceeds ``capacity``: doc_id, piece, start, length, and a CRC-32 of the ids."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = memoryview(bytes(own) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every text of ``docs`` with their sequence and offset."""
    pieces = materialize(token_pieces(docs, vocabulary or default_vocabulary(), capacity))
    return pack(pieces.withColumn("piece", F.col("piece").cast("int")), ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))

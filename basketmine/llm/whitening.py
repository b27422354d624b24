"""Whitening of embeddings along their main directions.

Entries are first made integers, so sums and deviations are exact.  Every batch of
centred rows is reduced to a triangle by a QR factorisation; triangles are stacked
and reduced again, sixty-four at a time, until one is left.  It has the singular
values of all rows together, which :mod:`basketmine.llm.bidiagonal` finds without
ever forming a covariance matrix.  Only triangles, whose size depends on the length
of a vector alone, are shuffled or sent to the driver.

Defined results: rows whose vector is null or empty, holds null or non-finite
entries or has another than the most frequent length take no part; an entry over
2**40 in size counts as 2**40; repeated rows and ids each count; a component without
variance has no whitened value (null), and a deviation beyond 64 bits is null; an
empty table gives an empty table; further columns are left out.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.bidiagonal import EPS, bidiagonalise, right_vectors, squared_singular_values
from basketmine.llm.text import read_table
from basketmine.llm.vectors import as_matrix, whole_vectors
from basketmine.runtime import materialize_counted

SCALE, OFFSET, LARGEST = 1024, 100_000, 2**40
STACKED = 64
TRIANGLES = "part bigint, triangle binary"
RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclasses.dataclass
class Centre:
    """The number of vectors and the exact sum of their integers in every dimension."""

    n: int
    sums: list[int]

    def __post_init__(self):
        self.mean = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.float64) / self.n
        self.wrapped = np.array([s % 2**64 for s in self.sums], np.uint64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the difference is taken before anything is rounded."""
        return (x - self.mean) - self.rest

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Per row the sum of ``(n * x - sum) ** 2``: exact, as 64-bit arithmetic only
        loses multiples of 2**64, and null where it does."""
        apart = x.astype(np.uint64) * np.uint64(self.n) - self.wrapped
        exact = (apart * apart).sum(axis=1, dtype=np.uint64)
        about = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        return pa.array(exact.astype(np.int64), mask=(about > 1.5 * 2.0**63) | (exact >= np.uint64(2**63)))


def _integers(column: pa.Array, width: int) -> np.ndarray:
    scaled = np.floor(as_matrix(column, width).astype(np.float64) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _centre(vectors: DataFrame, width: int) -> Centre | None:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(_integers(batch.column(1), width).sum(axis=0), len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], names=["place", "part"])

    sums = vectors.mapInArrow(add, "place bigint, part bigint").groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum"))
    totals = [int(r["sum"]) for r in sums.orderBy("place").collect()]  # a row for every dimension
    return Centre(totals[-1], totals[:-1]) if totals and totals[-1] else None


def _stack(triangles: list[np.ndarray]) -> bytes:
    stacked = np.concatenate(triangles)
    missing = stacked.shape[1] - len(stacked)
    if missing > 0:
        stacked = np.pad(stacked, ((0, missing), (0, 0)))
    return np.linalg.qr(stacked, "r").tobytes()


def _triangle(vectors: DataFrame, centre: Centre, width: int) -> np.ndarray:
    """R of a QR factorisation of all centred rows."""

    def square(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(width, width)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            rows = centre.centred(_integers(batch.column(1), width))
            own = _stack([rows] if own is None else [square(own), rows])
        if own is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "triangle": [own]})

    def reduce_triangles(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"part": [key[0].as_py()], "triangle": [_stack([square(t) for t in table["triangle"].to_pylist()])]})

    triangles, count = materialize_counted(vectors.mapInArrow(reduce_rows, TRIANGLES))
    while count > 1:
        higher = F.floor(F.col("part") / STACKED).alias("higher")
        triangles, count = materialize_counted(triangles.groupBy(higher).applyInArrow(reduce_triangles, TRIANGLES))
    return square(bytes(triangles.first()["triangle"]))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding) and component, from the largest
    variance down: the row's exact deviation from the mean, its whitened value, the
    component's share of all variance, and how far the covariance of the whitened
    values is from the identity, measured over all rows."""
    spark = vectors.sparkSession
    usable, width = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    centre = _centre(usable, width) if width else None
    if centre is None:
        return spark.createDataFrame([], RESULT)
    diagonal, above, basis = bidiagonalise(_triangle(usable, centre, width))
    squares = squared_singular_values(diagonal, above)
    top = squares[: min(components, width)]
    varied = top > top[0] * width * EPS
    explained = top / squares.sum() if top[0] else np.zeros(len(top))
    projection = basis @ right_vectors(diagonal, above, top)[:, varied] / np.sqrt(top[varied] / centre.n)
    n_varied, n_top = int(varied.sum()), len(top)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = centre.centred(_integers(batch.column(1), width)) @ projection
            sums = np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "part"])

    error = 0.0
    if n_varied:
        sums = usable.mapInArrow(products, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("sum"))
        means = np.array([r["sum"] for r in sums.orderBy("place").collect()]) / centre.n
        second, first = means[: n_varied**2].reshape(n_varied, n_varied), means[n_varied**2 :]
        error = float(np.abs(second - np.outer(first, first) - np.eye(n_varied)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(1), width)
            white = np.full((len(x), n_top), np.nan)
            white[:, varied] = centre.centred(x) @ projection
            rows = pa.array(np.repeat(np.arange(len(x)), n_top))
            columns = [
                batch.column(0).take(rows),
                pa.array(np.tile(np.arange(1, n_top + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), centre.n)),
                centre.deviations(x).take(rows),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` along their eight main directions."""
    return whiten(read_table(spark, tables_dir, "embeddings"))

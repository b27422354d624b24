"""Exact top-k inner-product search as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  A cell's summary (pivot,
largest distance from it, number of vectors) bounds the inner product of a query
q with any member x: <q, x> lies within |q| * radius of <q, pivot>.  From the
summaries alone each query gets a floor that its k-th best score reaches for
certain; it is then sent only to cells whose upper bound reaches that floor, and
every cell is solved locally.  A cell with many vectors, such as copies of one
vector, or with many queries is split into blocks of both, and every pair of blocks
is a task's work.

Vectors hold integers, so scores are exact; ties go to the smaller id.

Defined results: vectors that are null or empty, hold null or non-finite components
or have another than the most frequent length take no part; a row is
never its own neighbour, nor is another row with the same id; a query with fewer
than k candidates returns all; an empty table returns no rows; further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.llm.text import read_table
from basketmine.llm.vectors import as_matrix, whole_vectors
from basketmine.runtime import materialize

PIVOTS = 128

# Vectors and queries solved together; cells with more are split.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 16384
QUERY_ROWS = 1024


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``v``: each component x as floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return whole_vectors(vectors)[0].select(F.col("vec_id").cast("long"), scaled.alias("v"))


def _nearest(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and the distance from it."""
    apart = (x * x).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(axis=1)
    cell = apart.argmin(axis=1)
    return cell, np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` largest inner products of each of ``queries`` with ``vectors``
    (both vec_id and ``v``, of one length): query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    result = "query_id bigint, vec_id bigint, score bigint"
    chosen = [r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = len(chosen[0])
    centres = np.unique(np.array(chosen), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = _nearest(as_matrix(batch.column(1), width), centres)
            columns = [*batch.columns, pa.array(cell), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "v", "cell", "distance"])

    dealt = materialize(vectors.mapInArrow(assign, "vec_id bigint, v array<double>, cell bigint, distance double"))
    # At most one row per pivot.
    cells = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()
    held = np.array([r["cell"] for r in cells], np.int64)
    sizes, radii = np.array([r["n"] for r in cells], np.int64), np.array([r["radius"] for r in cells])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(lo, QUERY_ROWS)
                q = as_matrix(part.column(1), width)
                middle, reach = q @ centres[held].T, np.sqrt((q * q).sum(axis=1))[:, None] * radii * (1 + 1e-9) + 1e-6
                # Count cells from the best lower bound down until k vectors besides the query are certain.
                low = middle - reach
                order = np.argsort(-low, axis=1)
                enough = np.cumsum(sizes[order], axis=1) > k
                floor = np.where(
                    enough[:, -1], np.take_along_axis(low, np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1), 1)[:, 0], -np.inf
                )
                at, cell = np.nonzero(middle + reach >= floor[:, None])
                columns = [part.column(0).take(pa.array(at)), part.column(1).take(pa.array(at)), pa.array(held[cell])]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "q", "cell"])

    def solve(key: tuple, asked: pa.Table, data: pa.Table) -> pa.Table:
        if not (asked.num_rows and data.num_rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, x = np.asarray(data["vec_id"]), as_matrix(data["v"], width)
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        found = []
        for lo in range(0, asked.num_rows, QUERY_ROWS):
            part = asked.slice(lo, QUERY_ROWS)
            own = np.asarray(part["query_id"])
            score = as_matrix(part["q"], width) @ x.T
            score[own[:, None] == ids] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(own)), best.shape[1])
            top = score[row, best.ravel()]
            real = np.isfinite(top)
            found.append((own[row][real], ids[best.ravel()][real], top[real].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    routed = materialize(queries.mapInArrow(route, "query_id bigint, q array<double>, cell bigint"))
    arrived = {r["cell"]: r["count"] for r in routed.groupBy("cell").count().collect()}
    blocks = [(int(c), 1 + int(n) // BLOCK_VECTORS, 1 + arrived[c] // BLOCK_QUERIES) for c, n in zip(held, sizes, strict=True) if c in arrived]

    def dealt_into(rows: DataFrame, row_id: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        split = spark.createDataFrame(blocks, "cell bigint, blocks int, query_blocks int")
        placed = rows.join(F.broadcast(split), "cell").withColumn(own, F.pmod(F.xxhash64(row_id), F.col(own_blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))

    data = dealt_into(dealt.drop("distance"), "vec_id", "block", "blocks", "query_block", "query_blocks")
    asked = dealt_into(routed, "query_id", "query_block", "query_blocks", "block", "blocks")
    keys = ["cell", "block", "query_block"]
    local = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every row whose id is divisible by 50."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)

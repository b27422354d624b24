"""Which rows of a vector column can be worked with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector is neither null nor empty, holds no null or non-finite
    entry and has the most frequent length (of equally frequent ones, the
    smallest), and that length; 0 if there are none."""
    whole = vectors.where(
        (F.size(column) > 0) & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    width = lengths[0]["length"] if lengths else 0
    return whole.where(F.size(column) == width), width


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(-1, width)

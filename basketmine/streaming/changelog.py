"""Exactly-once stream sinks built from ``foreachBatch`` and per-batch folders.

Each micro-batch writes its rows to ``<root>/batch_id=<n>`` with overwrite.
Structured Streaming replays an uncommitted batch with the same id and the
same rows, so a replay rewrites the same folder and a restart never adds a
row twice.  Readers see the folders as one table with a ``batch_id`` column:

* append sinks (every row once): read all batches;
* upsert sinks (a row per key, updated over time): keep, per key, the row of
  the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.runtime import work_dir


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def multi_writer(writers: Sequence[tuple[Callable[[DataFrame], DataFrame], str]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function sending derived tables to several sinks."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(writers) > 1:
            batch.persist()
        try:
            for derive, root in writers:
                derive(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every row written by an append sink (the batch id dropped)."""
    try:
        return spark.read.parquet(root).drop("batch_id")
    except Exception:
        if has_batches(spark, root):
            raise
        return spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, root: str, keys: Sequence[str], schema) -> DataFrame:
    """Per key, the row from the latest batch that wrote it."""
    if not has_batches(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(root)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The batches that a sink has folders for, in order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))


def has_batches(spark: SparkSession, root: str) -> bool:
    return bool(batch_ids(spark, root))


def stream_folders(spark: SparkSession, name: str, key: str) -> tuple[str, str]:
    """Stable ``(checkpoint, output)`` folders of one named stream."""
    root = work_dir(spark, f"streams/{name}", key=key)
    return f"{root}/checkpoint", f"{root}/output"


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can list: folders as they are, a single
    file as a one-file glob (the source lists folders or glob matches)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return path

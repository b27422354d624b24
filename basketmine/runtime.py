"""Session-level helpers shared by every job.

Three concerns live here:

* where durable intermediate data goes (the session's ``spark.checkpoint.dir``,
  a folder every executor can reach),
* how an intermediate result is materialised so that later stages do not
  recompute it and a lost executor does not lose it,
* when a side of a join is small enough to broadcast.  Broadcasting is only
  ever decided from an exact row count of an already materialised table, never
  from a guess.
"""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest row count of a candidate or frequent-set table that is shipped to
# every task.  Rows hold an array of a few longs, so this stays in the tens of
# megabytes; beyond it the joins fall back to shuffles.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` or, where a session has
    none, one beside the tables in its warehouse: both are places that every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")


def input_key(tables_dir: str) -> str:
    """A folder name for outputs that belong to one folder of tables."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def work_dir(spark: SparkSession, name: str, key: str | None = None) -> str:
    """A folder under the shared checkpoint root for one job's durable state.

    With ``key`` the folder is stable across runs (so a job can resume);
    without it a fresh, unique folder is returned.
    """
    leaf = key if key is not None else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/basketmine/{name}/{leaf}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it as a Parquet table in the shared
    checkpoint folder; return a DataFrame reading that table.

    The lineage is cut (later plans start from the files), a lost executor
    cannot lose the data, and loops that build on it do not grow their plans.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` plus the number of rows written.

    The count is observed while writing, so it costs no extra job.  After a
    task retry it can only be too high, never too low; callers use it for
    emptiness tests and broadcast bounds, where that errs on the safe side.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables")
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count (exact, or a proven upper
    bound) is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def fraction_threshold(fraction: float, n: int) -> int:
    """``ceil(fraction * n)`` as an absolute support, at least 1."""
    return max(1, math.ceil(round(fraction * n, 9)))


def check_support(s) -> int:
    if not isinstance(s, (int, float)) or isinstance(s, bool) or int(s) != s or int(s) < 1:
        raise ValueError(f"support must be an integer >= 1, got {s!r}")
    return int(s)


def check_positive(name: str, value) -> int:
    if not isinstance(value, (int, float)) or isinstance(value, bool) or int(value) != value or int(value) < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {value!r}")
    return int(value)

"""The first case as a two-pass job that can stop between passes and resume.

State lives in a run folder under the session's shared checkpoint folder:

* ``candidates``: pass 1's merged chunk-local sets,
* ``result``: pass 2's verified sets.

A pass is finished when its folder holds Spark's ``_SUCCESS`` marker, which a
write commits last.  A restart skips finished passes and reruns an unfinished
one from its inputs (overwriting any partial output), so a stop at any point
never adds, loses or repeats a row, and the result is written once.

The run folder is keyed by the tables folder, the parameters and the inputs'
file sizes and modification times, so changed inputs start a new run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators.mining import count_candidates, merge_candidates, mine_chunks
from basketmine.plans.cases import FIRST_CASE_SHARE, movie_memberships, resolve_support
from basketmine.runtime import check_positive, check_support, materialize, work_dir
from basketmine.sources.tables import table_path

PASS_ONE = "candidates"
PASS_TWO = "result"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def finished(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of every file under ``paths``."""
    parts = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def run_folder(spark: SparkSession, tables_dir: str, s, chunks: int, folder: str | None = None) -> str:
    """The folder of one run, under ``folder`` or the shared one.  Other
    parameters or inputs have another folder, so no run reads another's passes."""
    inputs = [table_path(tables_dir, "viewers"), table_path(tables_dir, "ratings")]
    key = hashlib.sha256(f"{tables_dir}|{s}|{chunks}|{input_fingerprint(spark, inputs)}".encode()).hexdigest()[:24]
    return f"{folder.rstrip('/')}/{key}" if folder else work_dir(spark, "resumable_movie_sets", key=key)


def resumable_movie_sets(
    spark: SparkSession,
    tables_dir: str,
    s: int | None = None,
    chunks: int = 4,
    stop_after: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Frequent film sets of male viewers, by SON with durable passes.

    ``stop_after="candidates"`` ends the run after pass 1 (as a stop would)
    and returns the candidates; calling again resumes with pass 2.
    """
    if s is not None:
        check_support(s)
    check_positive("chunks", chunks)
    if stop_after not in (None, PASS_ONE):
        raise ValueError(f"stop_after must be None or {PASS_ONE!r}")
    folder = run_folder(spark, tables_dir, s, chunks, folder)
    if stop_after is None and finished(spark, f"{folder}/{PASS_TWO}"):
        return spark.read.parquet(f"{folder}/{PASS_TWO}").select("itemset", "k", "support")
    m = materialize(movie_memberships(spark, tables_dir))
    s_abs = resolve_support(m, s, FIRST_CASE_SHARE)
    cand_dir, result_dir = f"{folder}/{PASS_ONE}", f"{folder}/{PASS_TWO}"
    if not finished(spark, cand_dir):
        local = mine_chunks(m, s_abs, chunks, distinct=True)
        merge_candidates(local).write.mode("overwrite").parquet(cand_dir)
    if stop_after == PASS_ONE:
        return spark.read.parquet(cand_dir)
    if not finished(spark, result_dir):
        candidates = spark.read.parquet(cand_dir)
        verified = count_candidates(m, candidates).where(F.col("support") >= F.lit(s_abs))
        verified.write.mode("overwrite").parquet(result_dir)
    return spark.read.parquet(result_dir).select("itemset", "k", "support")

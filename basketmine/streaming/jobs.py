"""Streaming jobs over the rating and delivery tables.

Every job reads its table as a file stream, in batches of about ``BATCH_BYTES``
or of ``max_files_per_trigger`` files, keeps progress and state in a checkpoint folder, writes through
an exactly-once ``foreachBatch`` sink, runs until the available input is
consumed (``availableNow``), and returns the sink's current table.  Running a
job again resumes from its checkpoint: consumed input is not read twice.

``source``, ``checkpoint`` and ``output`` default to the tables folder and to
stable folders under the session's shared checkpoint folder; pass them to
stream from a landing folder or to keep several independent runs.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.functions.times import older_than, utc_date
from basketmine.operators import baskets as B
from basketmine.plans.cases import MALE
from basketmine.sources import lines as L
from basketmine.sources import tables
from basketmine.streaming.changelog import (
    batch_writer,
    multi_writer,
    read_appended,
    read_upserted,
    source_path,
    stream_folders,
)

LATE_AFTER_DAYS = 2

# A batch costs seconds however small it is, so its size must not depend on how many files
# the input is dealt over.
BATCH_BYTES = 1 << 30


def _key(*parts) -> str:
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:24]


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_path(spark, path))


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB: it may outgrow the memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _folders(spark, name, tables_dir, source, checkpoint, output):
    src = source or tables.table_path(tables_dir, "rating_lines" if name == "rating_ingest" else "ratings")
    default_cp, default_out = stream_folders(spark, name, _key(tables_dir, src))
    return src, checkpoint or default_cp, output or default_out


PARSED_RATINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)
REJECTED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def streaming_rating_ingest(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered rating lines parsed continuously; bad lines quarantined.

    Writes ``<output>/parsed`` and ``<output>/rejected``; returns the parsed
    rows (each line once, whatever the batch sizes and restarts).
    """
    src, cp, out = _folders(spark, "rating_ingest", tables_dir, source, checkpoint, output)
    raw = _stream(spark, src, tables.LINES, max_files_per_trigger)
    writer = multi_writer(
        [(L.parse_rating_lines, f"{out}/parsed"), (L.rejected_rating_lines, f"{out}/rejected")]
    )
    _run(raw.writeStream.foreachBatch(writer), cp)
    return read_appended(spark, f"{out}/parsed", PARSED_RATINGS)


def streaming_rejected_rating_lines(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine written by :func:`streaming_rating_ingest`."""
    return read_appended(spark, f"{output}/rejected", REJECTED)


def _cohort_pairs(spark: SparkSession, tables_dir: str, stream: DataFrame) -> DataFrame:
    users = B.cohort_members(tables.viewers(spark, tables_dir), MALE)
    return stream.where(F.col("movie_id").isNotNull()).join(users, "user_id", "left_semi")


SUPPORT = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("support", T.LongType())])


def streaming_movie_support(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct male raters per film, kept current as ratings stream in.

    State: the distinct (viewer, film) pairs seen (deduplication) and one
    count per film; each batch upserts the films whose count changed.
    """
    src, cp, out = _folders(spark, "movie_support", tables_dir, source, checkpoint, output)
    ratings = _stream(spark, src, tables.RATINGS, max_files_per_trigger)
    counts = (
        _cohort_pairs(spark, tables_dir, ratings)
        .select("user_id", "movie_id")
        .dropDuplicates(["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    with _state_on_disk(spark):
        _run(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)), cp)
    return read_upserted(spark, out, ["movie_id"], SUPPORT)


POPULARITY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("ratings", T.LongType()),
    ]
)


def windowed_movie_popularity(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ratings per film per UTC day of rating, from the rating stream.

    Rows received more than 2 days after they were rated are dropped by rule.
    Every batch writes its own counts by day, which are added up when read: no
    state is held, and files may arrive in any order.
    """
    src, cp, out = _folders(spark, "movie_popularity", tables_dir, source, checkpoint, output)
    ratings = _stream(spark, src, tables.RATINGS, max_files_per_trigger)
    kept = ratings.where(
        F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & ~older_than(F.col("received_at"), F.col("rated_at"), LATE_AFTER_DAYS)
    )

    def daily(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_date(F.col("rated_at")).alias("day"), "movie_id").agg(F.count(F.lit(1)).alias("ratings"))

    _run(kept.writeStream.foreachBatch(multi_writer([(daily, out)])), cp)
    counts = read_appended(spark, out, POPULARITY)
    return counts.groupBy("day", "movie_id").agg(F.sum("ratings").cast("long").alias("ratings"))


BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("width", T.IntegerType()),
    ]
)


def streaming_viewer_baskets(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """First-case baskets maintained as ratings stream in; each batch upserts
    the baskets that changed."""
    src, cp, out = _folders(spark, "viewer_baskets", tables_dir, source, checkpoint, output)
    ratings = _stream(spark, src, tables.RATINGS, max_files_per_trigger)
    baskets = (
        _cohort_pairs(spark, tables_dir, ratings)
        .groupBy(F.col("user_id").alias("basket_id"))
        .agg(F.collect_set("movie_id").alias("_items"))
        .select("basket_id", F.array_sort("_items").alias("items"), F.size("_items").cast("int").alias("width"))
    )
    _run(baskets.writeStream.outputMode("update").foreachBatch(batch_writer(out)), cp)
    return read_upserted(spark, out, ["basket_id"], BASKETS)

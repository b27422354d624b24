"""Viewing sessions cut from the rating stream.

A batch is first summed up by viewer and short stretches of time, which can't hold a
session's end, so an account with a large share of all ratings is spread over all tasks
and reaches the ordering with few rows.  What is left are *pieces* of sessions.  Pieces
that later ratings may still join stay open and are merged with the next batch; the
others are written once and given up.  Reading merges all pieces, so late or unordered
batches can't part a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.functions.times import MICROS_PER_DAY, older_than
from basketmine.plans.resumable import finished
from basketmine.sources import tables
from basketmine.streaming.changelog import batch_ids
from basketmine.streaming.jobs import LATE_AFTER_DAYS, _folders, _run, _stream

GAP = 6 * 3_600_000_000
STRETCH = GAP // 2

# Times are microseconds; ``movies`` are the distinct films.
PIECES = "user_id bigint, first bigint, last bigint, ratings bigint, movies array<bigint>"


def session_pieces(ratings: DataFrame) -> DataFrame:
    """Ratings with a time, unless they arrived too late, summed up by viewer and stretch of time."""
    at = F.unix_micros("rated_at")
    kept = ratings.where(F.col("rated_at").isNotNull() & ~older_than(F.col("received_at"), F.col("rated_at"), LATE_AFTER_DAYS))
    return kept.groupBy("user_id", F.floor(at / STRETCH).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("ratings"), F.collect_set("movie_id").alias("movies")
    ).drop("stretch")


def merged_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces less than ``GAP`` apart, made one."""
    in_turn = Window.partitionBy("user_id").orderBy("first", "last")
    before = F.max("last").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") - before < GAP, 0).otherwise(1)
    numbered = pieces.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    # Most pieces are a session of their own and stay as they are.
    alone = (F.col("begins") == 1) & (F.lead("begins", 1, 1).over(in_turn) == 1)
    numbered = numbered.withColumn("alone", alone)
    # A row for each film, so that repeats go before the films of a session are gathered.
    films = numbered.where("not alone").select("user_id", "session", "first", "last", "ratings", F.posexplode_outer("movies").alias("place", "movie_id"))
    once = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("ratings")).otherwise(0)
    joined = films.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum(once).alias("ratings"), F.collect_set("movie_id").alias("movies")
    ).drop("session")
    return numbered.where("alone").select(*joined.columns).unionByName(joined)


def _open_pieces(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    path = f"{output}/open/batch_id={batch_id}"
    return spark.read.schema(PIECES).parquet(path) if finished(spark, path) else spark.createDataFrame([], PIECES)


def viewing_sessions(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """When each viewer sat down to rate, until when, and how many ratings and films.

    A session ends where no rating follows for six hours.  Ratings received more than
    two days after they were given are dropped.
    """
    src, cp, out = _folders(spark, "viewing_sessions", tables_dir, source, checkpoint, output)

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        received = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        pieces = merged_pieces(session_pieces(batch).unionByName(_open_pieces(session, out, batch_id - 1))).persist()
        try:
            # Later ratings are received later, and at most two days after they were given.
            final = F.col("last") + GAP <= (received or 0) - LATE_AFTER_DAYS * MICROS_PER_DAY
            pieces.where(final).write.mode("overwrite").parquet(f"{out}/closed/batch_id={batch_id}")
            pieces.where(~final).write.mode("overwrite").parquet(f"{out}/open/batch_id={batch_id}")
        finally:
            pieces.unpersist()

    _run(_stream(spark, src, tables.RATINGS, max_files_per_trigger).writeStream.foreachBatch(add), cp)
    batches = batch_ids(spark, f"{out}/open")
    pieces = _open_pieces(spark, out, batches[-1] if batches else -1)
    if batches:
        pieces = pieces.unionByName(spark.read.schema(PIECES).parquet(*(f"{out}/closed/batch_id={b}" for b in batches)))
    return merged_pieces(pieces).select(
        "user_id",
        F.timestamp_micros("first").alias("started_at"),
        F.timestamp_micros("last").alias("ended_at"),
        "ratings",
        F.size("movies").cast("bigint").alias("movies"),
    )

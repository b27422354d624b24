"""Audits of the loaded tables: repeats, nulls, orphans, conflicts, lateness.

Each audit is one or two aggregations over the rating or viewer table, with
membership tests against the other tables done as joins against their
distinct keys (never by collecting keys to the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.times import older_than, utc_date
from basketmine.sources import tables

LATE_AFTER_DAYS = 2


def _flag_known(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings with ``_known_user`` and ``_known_movie`` flags.

    Ids without a viewer or film are found among the distinct ids first.  They
    are few, and joining them leaves an account with very many ratings spread
    over all tasks.
    """
    flagged = ratings
    for key, known, flag in (("user_id", viewers, "_known_user"), ("movie_id", films, "_known_movie")):
        missing = ratings.select(key).distinct().join(known.select(key), key, "left_anti").where(F.col(key).isNotNull())
        flagged = flagged.join(missing.withColumn(flag, F.lit(False)), key, "left").fillna(True, subset=[flag])
    return flagged.withColumn("_known_movie", F.col("_known_movie") & F.col("movie_id").isNotNull()).select(
        *ratings.columns, "_known_user", "_known_movie"
    )


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting repeated, null, orphaned, out-of-range, late and early
    rating rows."""
    ratings = tables.ratings(spark, tables_dir)
    flagged = _flag_known(ratings, tables.viewers(spark, tables_dir), tables.films(spark, tables_dir))
    late = older_than(F.col("received_at"), F.col("rated_at"), LATE_AFTER_DAYS)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("movie_id").isNull(), 1)).alias("null_movie_rows"),
        F.count(F.when(F.col("movie_id").isNotNull() & ~F.col("_known_movie"), 1)).alias("unknown_movie_rows"),
        F.count(F.when(~F.col("_known_user"), 1)).alias("orphan_user_rows"),
        F.count(F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), 1)).alias("bad_rating_rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating_rows"),
        F.count(F.when(F.col("rated_at").isNull(), 1)).alias("null_rated_at_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("received_at") < F.col("rated_at"), 1)).alias("early_rows"),
        # a struct is never null, so rows with null fields count, nulls equal
        F.count_distinct(F.struct(*[F.col(c) for c in ratings.columns])).alias("_distinct"),
    )
    return counts.select(
        F.col("total_rows").cast("bigint"),
        (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("repeat_rows"),
        *[
            F.col(c).cast("bigint")
            for c in (
                "null_movie_rows",
                "unknown_movie_rows",
                "orphan_user_rows",
                "bad_rating_rows",
                "null_rating_rows",
                "null_rated_at_rows",
                "late_rows",
                "early_rows",
            )
        ],
    )


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows with no registered viewer, or with a film missing from the
    catalogue, with the reason; repeats kept."""
    ratings = tables.ratings(spark, tables_dir)
    flagged = _flag_known(ratings, tables.viewers(spark, tables_dir), tables.films(spark, tables_dir))
    reason = F.when(~F.col("_known_user"), F.lit("unknown_user")).when(
        F.col("movie_id").isNotNull() & ~F.col("_known_movie"), F.lit("unknown_movie")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("user_id", "movie_id", "rating", "rated_at", "received_at", "reason")
    )


def viewer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers with at least two distinct account rows."""
    viewers = tables.viewers(spark, tables_dir)
    row = F.struct("gender", "age", "occupation", "zip")
    return (
        viewers.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(row).alias("variants"),
            F.array_sort(F.collect_set("gender")).alias("genders"),
        )
        .where(F.col("variants") >= 2)
        .select("user_id", F.col("rows").cast("bigint"), F.col("variants").cast("bigint"), "genders")
    )


def repeated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(viewer, film) pairs rated more than once, with the spread of stars and times."""
    ratings = tables.ratings(spark, tables_dir).where(F.col("movie_id").isNotNull())
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(F.col("rows") > 1)
        .select(
            "user_id",
            "movie_id",
            F.col("rows").cast("bigint"),
            F.col("distinct_ratings").cast("bigint"),
            "first_rated_at",
            "last_rated_at",
        )
    )


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating per (viewer, film): latest rated_at (null earliest),
    then latest received_at, then highest stars (null lowest).

    ``max_by`` over a struct key is a partial aggregate, so a viewer who rated
    one film thousands of times is reduced map-side before the shuffle.
    """
    ratings = tables.ratings(spark, tables_dir).where(F.col("movie_id").isNotNull())
    key = F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at"),
        F.col("received_at"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.col("rating"),
    )
    best = ratings.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct("rating", "rated_at", "received_at"), key).alias("_row")
    )
    return best.select("user_id", "movie_id", "_row.rating", "_row.rated_at", "_row.received_at")


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows received and how many arrived late."""
    ratings = tables.ratings(spark, tables_dir)
    late = older_than(F.col("received_at"), F.col("rated_at"), LATE_AFTER_DAYS)
    return ratings.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
    )

"""Ratings beside what was known about the viewer, and the part of them worth learning from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.plans.deliveries import merge_rating_deliveries
from basketmine.runtime import check_positive, materialize, materialize_counted
from basketmine.sources import lines as L
from basketmine.sources import tables

ACCOUNT = ("gender", "age", "occupation", "zip")


def account_periods(parsed_lines: DataFrame) -> DataFrame:
    """Each valid viewer line with the time ``until`` which it is the latest (null: still).

    Of lines delivered together the one with the greatest ``line_id`` counts."""
    latest = parsed_lines.groupBy("user_id", "delivered_at").agg(F.max_by(F.struct("line_id", *ACCOUNT), "line_id").alias("line"))
    following = F.lead("delivered_at").over(Window.partitionBy("user_id").orderBy("delivered_at"))
    return latest.select("user_id", F.col("delivered_at").alias("valid_from"), following.alias("until"), "line.*")


def agreed_accounts(viewers: DataFrame) -> DataFrame:
    """Per user the values in which all their ``viewers`` rows agree; null elsewhere."""

    def agreed(c: str):
        everywhere = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        return F.when(everywhere, F.min(c)).alias(f"agreed_{c}")

    return viewers.groupBy("user_id").agg(*map(agreed, ACCOUNT))


def ratings_with_account_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating, delivered ones included, with the viewer's account data as known when
    it arrived; before the first delivery about a viewer, what the loaded rows agree on.

    Every line is valid for one period, and a user's periods don't overlap, so the join
    finds one line at most.  A user has few lines, however many ratings: an account with
    a large share of all ratings is a skewed join that Spark splits, and not a sort of all
    its rows in one task.
    """
    ratings = merge_rating_deliveries(spark, tables_dir)
    periods = materialize(account_periods(L.parse_viewer_lines(tables.viewer_lines(spark, tables_dir))))
    period = periods.withColumnRenamed("user_id", "line_user")
    at_the_time = (F.col("user_id") == F.col("line_user")) & (F.col("received_at") >= F.col("valid_from")) & (
        F.col("until").isNull() | (F.col("received_at") < F.col("until"))
    )
    known = ratings.join(period, at_the_time, "left").join(agreed_accounts(tables.viewers(spark, tables_dir)), "user_id", "left")
    account = [F.when(F.col("line_id").isNull(), F.col(f"agreed_{c}")).otherwise(F.col(c)).alias(c) for c in ACCOUNT]
    return known.select("user_id", "movie_id", "rating", "rated_at", "received_at", "line_id", *account)


def dense_rating_core(spark: SparkSession, tables_dir: str, q: int = 10) -> DataFrame:
    """The largest set of viewer-film pairs in which every viewer has ``q`` films or more
    and every film ``q`` viewers.

    Films and viewers with too few partners are removed in turn until none is left.  The
    pairs are written after each round, so plans don't grow and nothing is computed twice.
    """
    q = check_positive("q", q)
    pairs = tables.ratings(spark, tables_dir).where("movie_id is not null").select("user_id", "movie_id").distinct()
    pairs, rows = materialize_counted(pairs)
    while True:
        before = rows
        for side in ("movie_id", "user_id"):
            enough = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") >= q)
            pairs = pairs.join(enough.select(side), side, "left_semi")
        pairs, rows = materialize_counted(pairs)
        if rows == before:
            break
    for side, name in (("user_id", "user_movies"), ("movie_id", "movie_users")):
        pairs = pairs.join(pairs.groupBy(side).agg(F.count(F.lit(1)).alias(name)), side)
    return pairs.select("user_id", "movie_id", "user_movies", "movie_users")

"""What viewers rated first and what they rated next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import baskets as B
from basketmine.operators import rules as R
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.runs import mine_runs
from basketmine.operators.suggestions import suggest
from basketmine.plans.cases import FIRST_CASE_SHARE, MALE, resolve_support
from basketmine.plans.rules import DEFAULT_CONFIDENCE
from basketmine.runtime import check_positive, check_support, materialize, materialize_counted
from basketmine.sources import tables

SEQUENCE_SHARE = 0.1
RUN_SHARE = 0.05
RUN_GAP = dt.timedelta(days=30)
CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def first_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``basket_id, item, rated_at``: when each male viewer first rated each film."""
    rated = tables.ratings(spark, tables_dir).where("movie_id is not null and rated_at is not null")
    first = rated.groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("rated_at"))
    male = first.join(B.cohort_members(tables.viewers(spark, tables_dir), MALE), "user_id", "left_semi")
    return male.select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"), "rated_at")


def frequent_movie_sequences(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Films that at least ``s`` male viewers rated in the same order.

    Other films may lie between; films rated at the same moment have no order.
    ``s`` defaults to a tenth of the viewers.
    """
    if s is not None:
        check_support(s)
    m = materialize(first_ratings(spark, tables_dir))
    found = mine_levelwise(m, resolve_support(m, s, SEQUENCE_SHARE), distinct=True, order="rated_at")
    return found.withColumnRenamed("itemset", "sequence")


def movie_runs(spark: SparkSession, tables_dir: str, s: int | None = None, g: dt.timedelta = RUN_GAP) -> DataFrame:
    """Films that at least ``s`` male viewers rated one after another, each within ``g``
    of the one before.

    Every rating of a film counts, not just the first; other films may lie between.
    ``s`` defaults to a twentieth of the viewers.
    """
    if s is not None:
        check_support(s)
    rated = B.rated_pairs(tables.ratings(spark, tables_dir).where("rated_at is not null"), "rated_at")
    male = rated.join(B.cohort_members(tables.viewers(spark, tables_dir), MALE), "user_id", "left_semi")
    events = materialize(male.select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"), F.col("rated_at").alias("at")))
    return mine_runs(events, resolve_support(events, s, RUN_SHARE), g, distinct=True)


def movie_rules_backtest(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF, s: int | None = None, c: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """How often rules drawn from ratings before ``cutoff`` name a film rated later.

    One row for each film that the rules suggest to a viewer who went on rating:
    ``precision`` is the share of those viewers who then rated it, ``base_rate``
    that share among all viewers who went on and had not rated it before.
    """
    if not 0 < c <= 1:
        raise ValueError("c must be in (0, 1]")
    if s is not None:
        check_support(s)
    rated = materialize(first_ratings(spark, tables_dir))
    m = rated.where(F.col("rated_at") < F.lit(cutoff)).select("basket_id", "item")
    later = rated.where(F.col("rated_at") >= F.lit(cutoff)).select("basket_id", "item")
    frequent = materialize(mine_levelwise(m, resolve_support(m, s, FIRST_CASE_SHARE), distinct=True))
    rules, rows = materialize_counted(R.association_rules(frequent, m.select("basket_id").distinct().count(), c))

    tested = materialize(later.select("basket_id").distinct().join(m, "basket_id", "left_semi"))
    known, next_films = (df.join(tested, "basket_id", "left_semi") for df in (m, later))
    suggested = R.recommend(known, rules, rows).select("basket_id", "item")
    films = (
        suggested.join(later.withColumn("hit", F.lit(1)), ["basket_id", "item"], "left")
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("suggested"), F.count("hit").alias("hits"))
        .join(B.item_support(known).withColumnRenamed("support", "had"), "item", "left")
        .join(B.item_support(next_films).withColumnRenamed("support", "rated_next"), "item", "left")
        .fillna(0, ["had", "rated_next"])
    )
    return films.select(
        F.col("item").alias("movie_id"), "suggested", "hits", (F.col("hits") / F.col("suggested")).alias("precision"),
        (F.col("rated_next") / (F.lit(tested.count()) - F.col("had"))).alias("base_rate"),
    )


def movie_recommendations(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF, n: int = 10) -> DataFrame:
    """The ``n`` films to suggest to each viewer, learned from all ratings before ``cutoff``.

    Films that other viewers rated along with the viewer's own come first.  Nobody is left
    out: who rated little is mostly shown popular films.  Run with an earlier ``cutoff``,
    the suggestions can be held against what viewers rated next.
    """
    n = check_positive("n", n)
    before = tables.ratings(spark, tables_dir).where(F.col("rated_at") < F.lit(cutoff))
    found = suggest(materialize(B.key_by_user(B.rated_pairs(before))), n)
    return found.select(F.col("basket_id").alias("user_id"), "rank", F.col("item").alias("movie_id"), "score")

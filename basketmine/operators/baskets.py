"""From viewers and ratings to baskets.

A *membership* is one distinct ``(basket_id, item)`` pair; a *basket* is the
sorted array of a basket's items.  The first case keys baskets by viewer (films
are items), the second by film (viewers are items).  Both come from the same
ratings joined to a cohort, read from opposite sides.

Scale notes:

* the cohort is applied as a left-semi join, so repeated viewer rows never
  multiply ratings and the ratings side is never deduplicated on a wide key;
* memberships are deduplicated on both ids before the cohort join, with a
  partial aggregate on the map side, so a hot account spreads over all reducers
  and reaches the join with at most one row for each film.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cohort_members(viewers: DataFrame, value: str = "M", column: str = "gender") -> DataFrame:
    """User ids of viewers rows whose ``column`` equals ``value`` exactly (case,
    blanks and Unicode form matter; null never matches); a user may repeat.
    Enough for semi joins, which never multiply rows."""
    return viewers.where(F.col(column) == F.lit(value)).select("user_id")


def cohort_users(viewers: DataFrame, value: str = "M", column: str = "gender") -> DataFrame:
    """Distinct user ids having at least one viewers row whose ``column``
    equals ``value`` exactly."""
    return cohort_members(viewers, value, column).distinct()


def cohort_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows of cohort users with a film, restricted to the two mined
    fields.  Repeated rating rows stay; repeated viewer rows never multiply."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .join(users.select("user_id"), "user_id", "left_semi")
        .select("user_id", "movie_id")
    )


def key_by_user(pairs: DataFrame) -> DataFrame:
    """Viewer as basket, film as item (first case)."""
    return pairs.select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"))


def key_by_item(pairs: DataFrame) -> DataFrame:
    """Film as basket, viewer as item (second case)."""
    return pairs.select(F.col("movie_id").alias("basket_id"), F.col("user_id").alias("item"))


def baskets_from_memberships(memberships: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per basket: ``items`` ascending without repeats and ``width``."""
    return (
        memberships.groupBy(*group_cols, "basket_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .withColumn("width", F.size("items"))
    )


def item_support(memberships: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of baskets holding each item (memberships must be distinct)."""
    return memberships.groupBy(*group_cols, "item").agg(F.count(F.lit(1)).alias("support"))


def basket_count(memberships: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of baskets per group."""
    return memberships.groupBy(*group_cols).agg(F.countDistinct("basket_id").alias("baskets"))


def width_profile(baskets: DataFrame) -> DataFrame:
    """How many baskets have each width."""
    return baskets.groupBy(F.col("width").cast("int").alias("width")).agg(F.count(F.lit(1)).alias("baskets"))


def rated_pairs(ratings: DataFrame, *more: str) -> DataFrame:
    """Distinct ``user_id, movie_id`` (and ``more``) without nulls.

    The shuffle is on both ids, so an account with a large share of all ratings is down
    to one row for each film before anything is joined on ``user_id``."""
    return ratings.where("user_id is not null and movie_id is not null").select("user_id", "movie_id", *more).distinct()


def ratings_memberships(
    ratings: DataFrame,
    viewers: DataFrame,
    cohort: str,
    by: str = "user",
    extra_filter: Column | None = None,
) -> DataFrame:
    """Distinct memberships of one cohort, baskets keyed ``by`` user or item."""
    rows = ratings if extra_filter is None else ratings.where(extra_filter)
    pairs = rated_pairs(rows).join(cohort_members(viewers, cohort), "user_id", "left_semi")
    return key_by_user(pairs) if by == "user" else key_by_item(pairs)

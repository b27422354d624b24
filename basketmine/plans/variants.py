"""The first case asked differently: per age band, per month, over liked
films only, over the catalogue's genres, for both cohorts at once, and over
the most recent 30 days.

Grouped variants mine every group in one run: the group is a column of the
memberships, thresholds are a per-group table (``ceil(share * baskets)`` of
that group), and every level handles all groups in the same jobs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.times import utc_month
from basketmine.operators import baskets as B
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.weighted import mine_valued
from basketmine.plans.cases import FIRST_CASE_SHARE, FEMALE, MALE, resolve_support
from basketmine.plans.quality import latest_ratings
from basketmine.runtime import check_support, materialize
from basketmine.sources import tables

GENRE_SHARE = 0.01
NO_GENRES = "(no genres listed)"
RECENT_DAYS = 30
MOST_STARS = 5
OCCUPATION_SHARE = 0.5

# Fewest baskets that make a set frequent in an age band or an occupation.
LEAST_SUPPORT = 5


def share_thresholds(memberships: DataFrame, group_cols, share: float, least: int = 1) -> DataFrame:
    """``group..., min_support``: ``ceil(share * baskets of the group)``, or ``least`` if larger."""
    counts = B.basket_count(memberships, group_cols)
    return counts.select(*group_cols, share_of_baskets(share, least).alias("min_support"))


def share_of_baskets(share: float, least: int = 1) -> Column:
    """``ceil(share * baskets)``, or ``least`` if larger.

    The ceiling is taken on an exact decimal product, so ``0.3 * 10`` is 3.
    """
    product = F.col("baskets").cast("decimal(38,0)") * F.lit(share).cast("decimal(10,6)")
    return F.greatest(F.ceil(product), F.lit(least)).cast("bigint")


def frequent_sets_by_age(spark: SparkSession, tables_dir: str, share: float = FIRST_CASE_SHARE) -> DataFrame:
    """Film sets frequent among the viewers of each age band.

    A viewer belongs to every band named by one of its rows; gender does not
    matter.  Each band's support is ``ceil(share * baskets in the band)``, but at
    least 5, as sets held by fewer viewers say little about a band.
    """
    bands = tables.viewers(spark, tables_dir).where(F.col("age").isNotNull()).select("user_id", "age").distinct()
    rated = B.rated_pairs(tables.ratings(spark, tables_dir))
    m = materialize(rated.join(bands, "user_id").select("age", F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item")))
    out = mine_levelwise(m, share_thresholds(m, ["age"], share, LEAST_SUPPORT), ["age"], distinct=True)
    return out.select(F.col("age").cast("int").alias("age"), "itemset", "k", "support")


def frequent_movie_sets_by_occupation(spark: SparkSession, tables_dir: str, p: float = OCCUPATION_SHARE) -> DataFrame:
    """Film sets held by a share ``p`` of an occupation's male viewers, and at least 5."""
    if not 0 < p <= 1:
        raise ValueError("p must be in (0, 1]")
    male = tables.viewers(spark, tables_dir).where((F.col("gender") == MALE) & F.col("occupation").isNotNull())
    rated = B.rated_pairs(tables.ratings(spark, tables_dir))
    m = materialize(
        rated.join(male.select("user_id", "occupation").distinct(), "user_id").select(
            "occupation", F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item")
        )
    )
    out = mine_levelwise(m, share_thresholds(m, ["occupation"], p, LEAST_SUPPORT), ["occupation"], distinct=True)
    return out.select(F.col("occupation").cast("int").alias("occupation"), "itemset", "k", "support")


def monthly_movie_sets(spark: SparkSession, tables_dir: str, share: float = FIRST_CASE_SHARE) -> DataFrame:
    """Film sets rated by many male viewers within the same calendar month.

    A basket is one (viewer, month); ``month`` is rated_at's UTC ``YYYY-MM``.
    """
    users = B.cohort_members(tables.viewers(spark, tables_dir), MALE)
    dated = tables.ratings(spark, tables_dir).where("rated_at is not null").withColumn("month", utc_month(F.col("rated_at")))
    rated = B.rated_pairs(dated, "month").join(users, "user_id", "left_semi")
    m = materialize(rated.select("month", F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item")))
    out = mine_levelwise(m, share_thresholds(m, ["month"], share), ["month"], distinct=True)
    return out.select("month", "itemset", "k", "support")


def liked_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Film sets that at least ``s`` male viewers rated four or five stars."""
    if s is not None:
        check_support(s)
    m = materialize(
        B.ratings_memberships(
            tables.ratings(spark, tables_dir),
            tables.viewers(spark, tables_dir),
            MALE,
            by="user",
            extra_filter=F.col("rating").isin(4, 5),
        )
    )
    return mine_levelwise(m, resolve_support(m, s, FIRST_CASE_SHARE), distinct=True)


def genre_memberships(films: DataFrame) -> DataFrame:
    """Distinct (film, genre) pairs: genres split on ``|``, trimmed of blanks,
    empty names and the no-genre marker dropped, case kept."""
    names = F.transform(F.split(F.col("genres"), r"\|", -1), lambda g: F.trim(g))
    return (
        films.where(F.col("genres").isNotNull())
        .select(F.col("movie_id").alias("basket_id"), F.explode(names).alias("item"))
        .where((F.col("item") != "") & (F.col("item") != NO_GENRES))
        .distinct()
    )


def frequent_genre_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Genre combinations shared by at least ``s`` films of the catalogue."""
    if s is not None:
        check_support(s)
    m = materialize(genre_memberships(tables.films(spark, tables_dir)))
    return mine_levelwise(m, resolve_support(m, s, GENRE_SHARE), distinct=True)


def cohort_shared_sets(spark: SparkSession, tables_dir: str, share: float = FIRST_CASE_SHARE) -> DataFrame:
    """Film sets frequent among male and among female viewers alike.

    Both cohorts are mined in one run, the cohort being the group column with
    its own threshold; the two results are then joined on the itemset.
    """
    viewers = tables.viewers(spark, tables_dir)
    rated = B.rated_pairs(tables.ratings(spark, tables_dir))
    members = viewers.where(F.col("gender").isin(MALE, FEMALE)).select("user_id", F.col("gender").alias("cohort")).distinct()
    m = materialize(
        rated.join(members, "user_id").select("cohort", F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"))
    )
    mined = materialize(mine_levelwise(m, share_thresholds(m, ["cohort"], share), ["cohort"], distinct=True))
    male = mined.where(F.col("cohort") == MALE).select("itemset", "k", F.col("support").alias("support_m"))
    female = mined.where(F.col("cohort") == FEMALE).select("itemset", F.col("support").alias("support_f"))
    return male.join(female, "itemset").select("itemset", "k", "support_m", "support_f")


def recent_movie_pairs(spark: SparkSession, tables_dir: str, days: int = RECENT_DAYS) -> DataFrame:
    """Film pairs frequent among male viewers over the last ``days`` days.

    The window ends at the latest ``rated_at``; rows strictly after its start
    count.  Support is ``ceil(0.3 * baskets in the window)``.
    """
    ratings = tables.ratings(spark, tables_dir)
    # A comparison with a plain timestamp reaches the Parquet scan.
    start = ratings.agg((F.max("rated_at") - F.expr(f"INTERVAL {days} DAYS")).alias("start")).first()["start"]
    recent = ratings.where(F.col("rated_at") > F.lit(start))
    m = materialize(B.ratings_memberships(recent, tables.viewers(spark, tables_dir), MALE, by="user"))
    s = resolve_support(m, None, FIRST_CASE_SHARE)
    pairs = mine_levelwise(m, s, max_size=2, distinct=True).where(F.col("k") == 2)
    return pairs.select(
        F.element_at("itemset", 1).alias("first"),
        F.element_at("itemset", 2).alias("second"),
        F.col("support").cast("bigint").alias("support"),
    )


def star_weighted_movie_sets(spark: SparkSession, tables_dir: str, v: float | None = None) -> DataFrame:
    """Film sets that many male viewers rated and liked: sets with a value of ``v`` or more.

    The value adds up, over the viewers who rated the whole set, the mean of the current
    stars each of them gives to its films.  ``v`` defaults to the number of viewers with
    stars from 1 to 5.  A set's subsets may be missing, as a well-liked film raises the value.
    """
    if v is not None and not v > 0:
        raise ValueError("v must be positive")
    current = latest_ratings(spark, tables_dir).where(F.col("rating").between(1, MOST_STARS))
    male = current.join(B.cohort_members(tables.viewers(spark, tables_dir), MALE), "user_id", "left_semi")
    m = materialize(male.select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"), F.col("rating").alias("weight")))
    least = Fraction(str(v)) if v is not None else Fraction(max(1, m.select("basket_id").distinct().count()))
    return mine_valued(m, least, MOST_STARS)

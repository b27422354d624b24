"""The two mining cases over the loaded tables, and their building blocks.

* First case: which sets of films were rated by many of the same male viewers?
  Baskets are male viewers, items are films.
* Second case: which sets of female viewers rated many of the same films?
  Baskets are films, items are female viewers.

Every function takes ``(spark, tables_dir, ...)`` and returns a DataFrame, so
each step can be run, inspected and tested on its own.  A support left as
``None`` defaults to a share of the number of baskets (30% for the first case,
3% for the second), computed on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import baskets as B
from basketmine.operators.mining import mine_levelwise
from basketmine.runtime import check_support, fraction_threshold, materialize
from basketmine.sources import tables

FIRST_CASE_SHARE = 0.3
SECOND_CASE_SHARE = 0.03
MALE = "M"
FEMALE = "F"


def movie_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (male viewer, film) pairs: the first case's memberships."""
    return B.ratings_memberships(
        tables.ratings(spark, tables_dir), tables.viewers(spark, tables_dir), MALE, by="user"
    )


def viewer_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (film, female viewer) pairs: the second case's memberships."""
    return B.ratings_memberships(
        tables.ratings(spark, tables_dir), tables.viewers(spark, tables_dir), FEMALE, by="item"
    )


def resolve_support(memberships: DataFrame, s, share: float) -> int:
    """``s`` when given (checked), else ``ceil(share * number of baskets)``."""
    if s is not None:
        return check_support(s)
    n = memberships.select("basket_id").distinct().count()
    return fraction_threshold(share, n)


def mine_case(memberships: DataFrame, s: int) -> DataFrame:
    """Frequent sets of one case (``itemset, k, support``), written as a table of this
    run's own: later runs on the same tables leave it readable."""
    return materialize(mine_levelwise(memberships, s, distinct=True))


def frequent_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """All film sets rated by at least ``s`` male viewers, with support."""
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    return mine_case(m, resolve_support(m, s, FIRST_CASE_SHARE))


def frequent_viewer_groups(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """All female viewer sets who rated at least ``s`` of the same films."""
    if s is not None:
        check_support(s)
    m = materialize(viewer_memberships(spark, tables_dir))
    return mine_case(m, resolve_support(m, s, SECOND_CASE_SHARE))


def check_case(case: int) -> int:
    if case not in (1, 2) or isinstance(case, bool):
        raise ValueError(f"case must be 1 or 2, got {case!r}")
    return case


def case_memberships(spark: SparkSession, tables_dir: str, case: int) -> DataFrame:
    return (movie_memberships if check_case(case) == 1 else viewer_memberships)(spark, tables_dir)


def case_share(case: int) -> float:
    return FIRST_CASE_SHARE if case == 1 else SECOND_CASE_SHARE


def with_case(df: DataFrame, case: int) -> DataFrame:
    return df.select(F.lit(case).cast("int").alias("case"), "itemset", "k", "support")


# ---------------------------------------------------------------------------
# Building blocks of the two cases, each a query of its own
# ---------------------------------------------------------------------------


def cohort_viewers(spark: SparkSession, tables_dir: str, g: str = MALE) -> DataFrame:
    """Distinct user ids with a viewers row whose gender equals ``g`` exactly."""
    return B.cohort_users(tables.viewers(spark, tables_dir), g)


def cohort_ratings(spark: SparkSession, tables_dir: str, g: str = MALE) -> DataFrame:
    """The cohort's rating rows (with a film), as ``user_id, movie_id``."""
    users = B.cohort_members(tables.viewers(spark, tables_dir), g)
    return B.cohort_ratings(tables.ratings(spark, tables_dir), users)


def viewer_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-case baskets: each male viewer's distinct films, with width."""
    return B.baskets_from_memberships(movie_memberships(spark, tables_dir)).select(
        "basket_id", "items", F.col("width").cast("int").alias("width")
    )


def movie_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-case baskets: each film's distinct female raters, with width."""
    return B.baskets_from_memberships(viewer_memberships(spark, tables_dir)).select(
        "basket_id", "items", F.col("width").cast("int").alias("width")
    )


def movie_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the number of male viewers who rated it."""
    return B.item_support(movie_memberships(spark, tables_dir)).select(
        F.col("item").alias("movie_id"), F.col("support").cast("bigint").alias("support")
    )


def viewer_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per female viewer, the number of distinct films rated."""
    return B.item_support(viewer_memberships(spark, tables_dir)).select(
        F.col("item").alias("user_id"), F.col("support").cast("bigint").alias("support")
    )


def frequent_movies(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Films held by at least ``s`` first-case baskets."""
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    s = resolve_support(m, s, FIRST_CASE_SHARE)
    return (
        B.item_support(m)
        .where(F.col("support") >= F.lit(s))
        .select(F.col("item").alias("movie_id"), F.col("support").cast("bigint").alias("support"))
    )


def basket_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many first-case baskets have each width."""
    return B.width_profile(B.baskets_from_memberships(movie_memberships(spark, tables_dir))).select(
        "width", F.col("baskets").cast("bigint").alias("baskets")
    )


def _pairs(m: DataFrame, s: int) -> DataFrame:
    pairs = mine_levelwise(m, s, max_size=2, distinct=True).where(F.col("k") == 2)
    return pairs.select(
        F.element_at("itemset", 1).alias("first"),
        F.element_at("itemset", 2).alias("second"),
        F.col("support").cast("bigint").alias("support"),
    )


def frequent_movie_pairs(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Film pairs rated by at least ``s`` of the same male viewers."""
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    return _pairs(m, resolve_support(m, s, FIRST_CASE_SHARE))


def frequent_viewer_pairs(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Female viewer pairs who rated at least ``s`` of the same films."""
    if s is not None:
        check_support(s)
    m = materialize(viewer_memberships(spark, tables_dir))
    return _pairs(m, resolve_support(m, s, SECOND_CASE_SHARE))


def itemset_size_counts(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Per set size: how many frequent film sets and their summed support."""
    frequent = frequent_movie_sets(spark, tables_dir, s)
    return frequent.groupBy("k").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("support").cast("bigint").alias("support_sum")
    )

"""Rules and summaries drawn from what viewers rated together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.operators import baskets as B
from basketmine.operators import rules as R
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.pairs import best_of_each, chosen_pairs
from basketmine.plans.cases import FIRST_CASE_SHARE, SECOND_CASE_SHARE, movie_memberships, resolve_support, viewer_memberships
from basketmine.runtime import check_positive, check_support, materialize, materialize_counted

DEFAULT_CONFIDENCE = 0.6


def _mined(spark: SparkSession, tables_dir: str, s: int | None):
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    s = resolve_support(m, s, FIRST_CASE_SHARE)
    return m, n, materialize(mine_levelwise(m, s, distinct=True))


def movie_association_rules(
    spark: SparkSession, tables_dir: str, s: int | None = None, c: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Rules 'viewers who rated X also rated y' with confidence >= ``c``."""
    if not 0 < c <= 1:
        raise ValueError("c must be in (0, 1]")
    _, n, frequent = _mined(spark, tables_dir, s)
    return R.association_rules(frequent, n, c)


def viewer_group_rules(
    spark: SparkSession, tables_dir: str, s: int | None = None, c: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Rules 'films rated by all these female viewers were also rated by that one'."""
    if not 0 < c <= 1:
        raise ValueError("c must be in (0, 1]")
    if s is not None:
        check_support(s)
    m = materialize(viewer_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    return R.association_rules(materialize(mine_levelwise(m, resolve_support(m, s, SECOND_CASE_SHARE), distinct=True)), n, c)


def movie_rule_recommendations(
    spark: SparkSession, tables_dir: str, s: int | None = None, c: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Films suggested to each male viewer by rules whose antecedent he rated."""
    if not 0 < c <= 1:
        raise ValueError("c must be in (0, 1]")
    m, n, frequent = _mined(spark, tables_dir, s)
    rules, rows = materialize_counted(R.association_rules(frequent, n, c))
    return R.recommend(m, rules, rows).select(
        F.col("basket_id").alias("user_id"), F.col("item").alias("movie_id"), F.col("score").cast("double")
    )


def maximal_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Frequent film sets contained in no larger frequent set."""
    _, _, frequent = _mined(spark, tables_dir, s)
    return R.maximal_itemsets(frequent)


def closed_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Frequent film sets with no frequent superset of equal support."""
    _, _, frequent = _mined(spark, tables_dir, s)
    return R.closed_itemsets(frequent)


def movie_pair_lift(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Frequent film pairs with their lift over independence."""
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    s = resolve_support(m, s, FIRST_CASE_SHARE)
    return R.pair_lift(materialize(mine_levelwise(m, s, max_size=2, distinct=True)), n)


def similar_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` films most like each film: those whose male raters overlap most
    with its own, as a share of all who rated either (ties to the smaller id)."""
    n = check_positive("n", n)
    m = materialize(movie_memberships(spark, tables_dir))
    near = chosen_pairs(m, best_of_each(n, lambda common, held, other_held: common / (held + other_held - common)), both_ways=True)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "other")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select(
        F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"), F.col("support").alias("common"), F.col("score").alias("similarity")
    )

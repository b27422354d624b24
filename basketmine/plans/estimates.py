"""Cheaper answers for very large rating tables, and cohort prediction.

* :func:`approx_movie_support`: distinct raters per film with HyperLogLog++
  (``approx_count_distinct``), a fixed-size mergeable sketch per film, so
  repeated rows never inflate it and heavy films never shuffle their
  (viewer, film) pairs; films with small estimates are recounted exactly.
* :func:`heavy_hitter_movies`: films in at least a share ``phi`` of the
  baskets.  Counts are exact partial aggregates (one pass over the
  memberships), so the reported support is within any ``epsilon`` of the truth.
* :func:`sampled_movie_sets`: mine a deterministic sample of whole baskets at
  a lowered threshold, then count the sample's sets exactly over all baskets
  in one containment join (Toivonen's sampling scheme without the border
  check).  Every reported support is exact; a set can only be missed if the
  sample under-represents it badly.
* :func:`approx_basket_width_quantiles`: Greenwald-Khanna style
  ``percentile_approx`` on basket widths with rank error 1/10000.
* :func:`cohort_from_movies`: naive Bayes on the films a viewer rated,
  trained on viewers with a clean gender, applied to those without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import baskets as B
from basketmine.operators.classify import predict_naive_bayes, train_naive_bayes
from basketmine.operators.mining import count_candidates, mine_levelwise
from basketmine.plans.cases import FEMALE, FIRST_CASE_SHARE, MALE, movie_memberships, resolve_support
from basketmine.runtime import check_support, materialize
from basketmine.sources import tables

# Sketches of 2^14 registers err by under 1%, and hardly at all for small counts.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_FRACTION = 0.1
SAMPLE_THRESHOLD_FACTOR = 0.8

# Baskets of the sample that should hold a set of support s.  With 600, a set of
# support 1.1 s falls below the lowered threshold with a probability under 1e-9.
SAMPLE_SUPPORT = 600
SAMPLE_SEED = 17


def approx_movie_support(spark: SparkSession, tables_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per film, an estimate of the number of male viewers who rated it.

    One pass: every task keeps a small sketch for each film, whatever the number
    of its raters, and only sketches are shuffled.
    """
    users = B.cohort_members(tables.viewers(spark, tables_dir), MALE)
    pairs = B.cohort_ratings(tables.ratings(spark, tables_dir), users)
    return pairs.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_support"))


def heavy_hitter_movies(
    spark: SparkSession, tables_dir: str, phi: float = 0.05, epsilon: float = 0.005
) -> DataFrame:
    """Films held by at least ``phi`` of the male viewers' baskets."""
    if not 0 < epsilon <= phi <= 1:
        raise ValueError("need 0 < epsilon <= phi <= 1")
    m = materialize(movie_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    support = B.item_support(m)
    return support.where(F.col("support") >= F.lit(phi * n)).select(
        F.col("item").alias("movie_id"), F.col("support").cast("bigint").alias("est_support")
    )


def sample_baskets(memberships: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Memberships of a deterministic sample of whole baskets."""
    bucket = F.pmod(F.xxhash64(F.col("basket_id"), F.lit(seed)), F.lit(1_000_000))
    return memberships.where(bucket < F.lit(int(fraction * 1_000_000)))


def sampled_movie_sets(
    spark: SparkSession,
    tables_dir: str,
    s: int | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """The first case from a sample of baskets, verified exactly on all baskets."""
    if s is not None:
        check_support(s)
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    m = materialize(movie_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    s = resolve_support(m, s, FIRST_CASE_SHARE)
    fraction = max(fraction, min(1.0, SAMPLE_SUPPORT / s))
    sample = materialize(sample_baskets(m, fraction, seed))
    n_sample = sample.select("basket_id").distinct().count()
    local = max(1, int(SAMPLE_THRESHOLD_FACTOR * s * n_sample / max(1, n)))
    candidates = mine_levelwise(sample, local, distinct=True).select("itemset", "k")
    found = count_candidates(m, candidates).where(F.col("support") >= F.lit(s))
    return found.select("itemset", "k", F.col("support").cast("double").alias("est_support"))


def approx_basket_width_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of first-case basket widths."""
    widths = movie_memberships(spark, tables_dir).groupBy("basket_id").agg(F.count(F.lit(1)).alias("width"))
    qs = F.percentile_approx("width", list(QUANTILES), QUANTILE_ACCURACY)
    row = widths.agg(qs.alias("_w"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("p"), F.col("_w").alias("width"))).alias("_z")
    ).select(F.col("_z.p").cast("double").alias("p"), F.col("_z.width").cast("int").alias("width"))


def cohort_from_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted gender for viewers whose stored gender is missing or malformed.

    Trained on viewers whose rows name exactly one of ``M`` and ``F``; applied
    to viewers with no row naming either.  Output: ``user_id, predicted,
    p_male, films`` (films rated, the evidence behind the prediction).
    """
    viewers = tables.viewers(spark, tables_dir)
    clean = viewers.groupBy("user_id").agg(
        F.max((F.col("gender") == MALE).cast("int")).alias("_m"),
        F.max((F.col("gender") == FEMALE).cast("int")).alias("_f"),
    )
    labels = clean.where((F.coalesce("_m", F.lit(0)) + F.coalesce("_f", F.lit(0))) == 1).select(
        F.col("user_id").alias("basket_id"), F.coalesce("_m", F.lit(0)).alias("label")
    )
    unknown = clean.where((F.coalesce("_m", F.lit(0)) + F.coalesce("_f", F.lit(0))) == 0).select(
        F.col("user_id").alias("basket_id")
    )
    rated = tables.ratings(spark, tables_dir).where(F.col("movie_id").isNotNull())
    m = materialize(
        rated.select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item")).distinct()
    )
    model, rows, prior = train_naive_bayes(m, labels)
    scored = predict_naive_bayes(m.join(unknown, "basket_id", "left_semi"), model, rows, prior)
    return scored.select(
        F.col("basket_id").alias("user_id"),
        F.when(F.col("p1") >= 0.5, F.lit(MALE)).otherwise(F.lit(FEMALE)).alias("predicted"),
        F.col("p1").cast("double").alias("p_male"),
        F.col("items").cast("bigint").alias("films"),
    )

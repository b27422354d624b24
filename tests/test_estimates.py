"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from basketmine.operators.classify import predict_naive_bayes, train_naive_bayes
from basketmine.plans import cases, estimates


def test_approx_support_error(spark, sf01):
    exact = {r["movie_id"]: r["support"] for r in cases.movie_support(spark, sf01).collect()}
    approx = {r["movie_id"]: r["est_support"] for r in estimates.approx_movie_support(spark, sf01).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert max(errors) <= 0.15


def test_heavy_hitters_bounds(spark, sf01):
    phi, eps = 0.05, 0.005
    exact = {r["movie_id"]: r["support"] for r in cases.movie_support(spark, sf01).collect()}
    n = cases.viewer_baskets(spark, sf01).count()
    got = {r["movie_id"]: r["est_support"] for r in estimates.heavy_hitter_movies(spark, sf01, phi, eps).collect()}
    assert {m for m, s in exact.items() if s >= phi * n} <= set(got)
    assert all(exact[m] >= (phi - eps) * n for m in got)
    assert all(abs(got[m] - exact[m]) <= eps * n for m in got)


def test_width_quantiles(spark, sf01):
    widths = sorted(r["width"] for r in cases.viewer_baskets(spark, sf01).collect())
    n = len(widths)
    for r in estimates.approx_basket_width_quantiles(spark, sf01).collect():
        p, w = r["p"], r["width"]
        at_most = sum(x <= w for x in widths) / n
        below = sum(x < w for x in widths) / n
        assert at_most >= p - 0.01 and below <= p + 0.01


def test_sampled_sets_bounds(spark, sf01, monkeypatch):
    monkeypatch.setattr(estimates, "SAMPLE_SUPPORT", 60)  # a real sample, although s is small
    exact = {tuple(r["itemset"]): r["support"] for r in cases.frequent_movie_sets(spark, sf01, s=100).collect()}
    got = {tuple(r["itemset"]): r["est_support"] for r in estimates.sampled_movie_sets(spark, sf01, s=100).collect()}
    assert {x for x, s in exact.items() if s >= 110} <= set(got)
    for x, est in got.items():
        assert est >= 90
        assert abs(est - exact.get(x, est)) <= 0.1 * est


def test_naive_bayes_beats_majority_on_held_out_viewers(spark, sf01):
    viewers = spark.read.parquet(f"{sf01}/viewers.parquet")
    labels = (
        viewers.where(F.col("gender").isin("M", "F"))
        .groupBy("user_id")
        .agg(F.countDistinct("gender").alias("g"), F.max((F.col("gender") == "M").cast("int")).alias("label"))
        .where(F.col("g") == 1)
        .select(F.col("user_id").alias("basket_id"), "label")
    )
    fold = F.pmod(F.xxhash64("basket_id"), F.lit(5)) == 0
    train, test = labels.where(~fold), labels.where(fold)
    m = (
        spark.read.parquet(f"{sf01}/ratings.parquet")
        .where(F.col("movie_id").isNotNull())
        .select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"))
        .distinct()
    )
    model, rows, prior = train_naive_bayes(m, train)
    scored = predict_naive_bayes(m.join(test, "basket_id", "left_semi"), model, rows, prior).join(test, "basket_id")
    results = scored.select(((F.col("p1") >= 0.5).cast("int") == F.col("label")).alias("ok"), "label").collect()
    accuracy = sum(r["ok"] for r in results) / len(results)
    majority = max(sum(r["label"] for r in results), sum(1 - r["label"] for r in results)) / len(results)
    assert accuracy > majority
    assert not math.isnan(accuracy)


def test_cohort_prediction_covers_viewers_without_a_clean_gender(spark, sf01):
    got = estimates.cohort_from_movies(spark, sf01)
    viewers = spark.read.parquet(f"{sf01}/viewers.parquet")
    clean = viewers.where(F.col("gender").isin("M", "F")).select("user_id")
    assert got.join(clean, "user_id").count() == 0
    assert {r["predicted"] for r in got.collect()} <= {"M", "F"}

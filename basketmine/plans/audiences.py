"""Who the films reach: quick answers from stored summaries, and full breakdowns.

A film's summary has the viewers who rated it, by hash; of a popular film only those
whose hash is small.  All films keep the same viewers below a hash, so unions and
intersections of summaries estimate those of the audiences: any film set is answered
without reading ratings, and repeated ratings never inflate a count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators.baskets import item_support
from basketmine.plans.cases import movie_memberships
from basketmine.plans.resumable import finished, input_fingerprint
from basketmine.runtime import materialize, materialize_counted, work_dir
from basketmine.sources import tables

# About 2**15 viewers of a film are kept at least; above that, estimates are off by about half a percent.
LOG_ENTRIES = 15

HASH_BITS = 31

# A summary lies in so many parts, by hash.  Counts of the parts add up.
PARTS = 8

# Questions answered together: they share the summaries of their films.
QUESTIONS = 50_000

# A breakdown has very many small sketches; 2**13 entries give about one percent.
LOG_BREAKDOWN_ENTRIES = 13

TRAITS = ("gender", "age", "occupation")


def audience_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_id, halvings, part, viewers``: the hashes of the male viewers who rated a film.

    Hashes are halved in range until about ``2**LOG_ENTRIES`` viewers are left."""
    m = materialize(movie_memberships(spark, tables_dir))
    halvings = F.greatest(F.lit(0), F.floor(F.log2("support") - LOG_ENTRIES)).cast("int")
    films = item_support(m).select("item", halvings.alias("halvings"))
    hashed = m.select("item", F.pmod(F.xxhash64("basket_id"), F.lit(1 << HASH_BITS)).cast("int").alias("viewer"))
    kept = hashed.join(films, "item").where(F.col("viewer") < F.pow(F.lit(2.0), HASH_BITS - F.col("halvings")))
    return kept.groupBy(F.col("item").alias("movie_id"), "halvings", F.pmod("viewer", F.lit(PARTS)).alias("part")).agg(
        F.array_sort(F.collect_set("viewer")).alias("viewers")
    )


def _answer(asked: pd.DataFrame, summaries: pd.DataFrame) -> pd.DataFrame:
    """What one part of the summaries adds to the estimates of each set asked."""
    films = {film: (halvings, viewers) for film, halvings, viewers in zip(summaries["movie_id"], summaries["halvings"], summaries["viewers"])}
    any_of, all_of = np.zeros(len(asked)), np.zeros(len(asked))
    for i, itemset in enumerate(asked["itemset"]):
        own = [films[film] for film in itemset if film in films]
        if not own:
            continue
        halvings = max(h for h, _ in own)
        below = (1 << HASH_BITS - halvings) - 1
        viewers = np.sort(np.concatenate([v if h == halvings else v[: np.searchsorted(v, below, "right")] for h, v in own]))
        any_of[i] = (np.count_nonzero(viewers[1:] != viewers[:-1]) + (len(viewers) > 0)) * 2.0**halvings
        if len(own) == len(itemset):
            # A viewer of all films comes as often as there are films.
            last = len(own) - 1
            all_of[i] = np.count_nonzero(viewers[last:] == viewers[: len(viewers) - last]) * 2.0**halvings
    return pd.DataFrame({"itemset": asked["itemset"], "est_any": any_of, "est_all": all_of})


def audience_of_sets(summaries: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``itemset, est_any, est_all`` for each distinct set of ``itemsets``: about how many
    viewers rated any, and all, of its films.  Films without a summary have no viewers.

    Summaries are much larger than questions, so they are sent once for many questions."""
    asked, rows = materialize_counted(itemsets.select(F.array_sort(F.array_distinct("itemset")).alias("itemset")).where(F.size("itemset") > 0).distinct())
    asked = asked.withColumn("block", F.pmod(F.xxhash64("itemset"), F.lit(-(-rows // QUESTIONS) or 1)))
    films = asked.select("block", F.explode("itemset").alias("movie_id")).distinct().join(summaries, "movie_id")
    parts = asked.select("itemset", F.col("block").alias("of_block"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("of_part"))
    answers = parts.groupBy("of_block", "of_part").cogroup(films.groupBy("block", "part")).applyInPandas(_answer, "itemset array<bigint>, est_any double, est_all double")
    return answers.groupBy("itemset").agg(F.sum("est_any").alias("est_any"), F.sum("est_all").alias("est_all"))


def film_set_audience(spark: SparkSession, tables_dir: str, itemsets: DataFrame) -> DataFrame:
    """About how many male viewers rated any, and all, of the films of each of ``itemsets``.

    The summaries are stored, for as long as the tables they come from don't change: later
    questions read no ratings.
    """
    loaded = [tables.table_path(tables_dir, name) for name in ("viewers", "ratings")]
    path = work_dir(spark, "audience_hashes", key=input_fingerprint(spark, loaded))
    if not finished(spark, path):
        audience_summaries(spark, tables_dir).write.mode("overwrite").parquet(path)
    return audience_of_sets(spark.read.parquet(path), itemsets)


def movie_audience_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many viewers rated each film, for every combination of gender, age and
    occupation, with subtotals.

    Raters are sketched once, for the finest combinations; all seven coarser levels are
    unions of those sketches.  A user with several rows in ``viewers`` belongs to each
    of their combinations, but counts once wherever they meet.
    """
    pairs = tables.ratings(spark, tables_dir).where("movie_id is not null").select("user_id", "movie_id").distinct()
    traits = tables.viewers(spark, tables_dir).select("user_id", *TRAITS).distinct()
    finest = pairs.join(traits, "user_id").groupBy("movie_id", *TRAITS).agg(F.theta_sketch_agg("user_id", LOG_BREAKDOWN_ENTRIES).alias("users"))
    levels = [[t for i, t in enumerate(TRAITS) if kept >> i & 1] for kept in range(2 ** len(TRAITS))]
    grouped = materialize(finest).groupingSets([["movie_id", *level] for level in levels], "movie_id", *TRAITS)
    # A trait's bit of the grouping id is 0 where the level has it; its null is then a value.
    names = [F.when(F.grouping(t) == 0, F.lit(t)) for t in TRAITS]
    counted = grouped.agg(F.concat_ws(",", *names).alias("level"), F.theta_union_agg("users", LOG_BREAKDOWN_ENTRIES).alias("users"))
    return counted.select("movie_id", "level", *TRAITS, F.theta_sketch_estimate("users").cast("double").alias("est_viewers"))

"""Film sets that tell the two cohorts apart, and film pairs that chance doesn't explain."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import baskets as B
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.pairs import chosen_pairs
from basketmine.operators.significance import beyond_chance, testable_pairs
from basketmine.operators.support import set_matches
from basketmine.plans.cases import FEMALE, MALE, movie_memberships
from basketmine.runtime import materialize
from basketmine.sources import tables


def contrasting_movie_sets(spark: SparkSession, tables_dir: str, d: float = 0.25) -> DataFrame:
    """Film sets whose shares among male and among female viewers differ by ``d`` or more.

    Shares only fall as sets grow, so a set can differ by ``d`` only if one of its shares
    reaches ``d``: both cohorts are mined at that support, in one run.  What the other
    cohort holds of a set is then counted where it wasn't frequent there.
    """
    if not 0 < d <= 1:
        raise ValueError("d must be in (0, 1]")
    ratings, viewers = tables.ratings(spark, tables_dir), tables.viewers(spark, tables_dir)
    cohorts = [B.ratings_memberships(ratings, viewers, g).withColumn("cohort", F.lit(g)) for g in (MALE, FEMALE)]
    m = materialize(cohorts[0].unionByName(cohorts[1]))
    baskets = {r["cohort"]: r["baskets"] for r in B.basket_count(m, ["cohort"]).collect()}
    share = Fraction(str(d))
    least = [(g, max(1, ceil(share * n))) for g, n in baskets.items()] if len(baskets) == 2 else []
    if not least:
        return spark.createDataFrame([], "itemset array<bigint>, k int, share_m double, share_f double, difference double")
    frequent = materialize(mine_levelwise(m, spark.createDataFrame(least, "cohort string, min_support bigint"), ["cohort"], distinct=True))
    sets = frequent.select("itemset").distinct()
    for g in (MALE, FEMALE):
        own = frequent.where(F.col("cohort") == g).select("itemset", F.col("support").alias(f"mined_{g}"))
        unknown = frequent.select("itemset").distinct().join(own, "itemset", "left_anti")
        held = set_matches(m.where(F.col("cohort") == g), unknown).groupBy("itemset").agg(F.count(F.lit(1)).alias(f"held_{g}"))
        sets = sets.join(own, "itemset", "left").join(held, "itemset", "left")
        sets = sets.withColumn(f"in_{g}", F.coalesce(f"mined_{g}", f"held_{g}", F.lit(0))).drop(f"mined_{g}", f"held_{g}")
    male, female = baskets[MALE], baskets[FEMALE]
    # Compared as whole numbers: in_M / male - in_F / female, times both numbers of baskets.
    whole = "decimal(38,0)"
    apart = F.col(f"in_{MALE}").cast(whole) * F.lit(female).cast("decimal(19,0)") - F.col(f"in_{FEMALE}").cast(whole) * F.lit(male).cast("decimal(19,0)")
    share_m, share_f = F.col(f"in_{MALE}") / F.lit(male), F.col(f"in_{FEMALE}") / F.lit(female)
    return sets.where(F.abs(apart) >= F.lit(str(ceil(share * male * female))).cast(whole)).select(
        "itemset", F.size("itemset").alias("k"), share_m.alias("share_m"), share_f.alias("share_f"), (share_m - share_f).alias("difference")
    )


def significant_movie_pairs(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Film pairs that more male viewers share than chance explains, with at most
    ``alpha`` expected to be wrong.

    Most pairs are too rare to be significant however often they meet.  They need no
    correction, which keeps the bound for the others mild.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must be in (0, 1)")
    m = materialize(movie_memberships(spark, tables_dir))
    n = m.select("basket_id").distinct().count()
    tests = testable_pairs(B.item_support(m).groupBy(F.col("support").alias("held")).agg(F.count(F.lit(1)).alias("films")), n, alpha)
    bound = np.log10(alpha) - np.log10(float(tests))
    found = chosen_pairs(m, beyond_chance(n, bound))
    return found.select(
        F.least("item", "other").alias("first"), F.greatest("item", "other").alias("second"), "support",
        (F.col("held") * F.col("other_held") / F.lit(n)).alias("expected"), F.col("score").alias("log10_p"),
    )

"""What the frequent sets imply: rules, recommendations and summaries.

All functions take a frequent-set table (``itemset, k, support``, downward
closed, as every miner here returns) and work by joins on itemsets, so their
cost follows the number of frequent sets, not the number of baskets (except
:func:`recommend`, which finds the baskets that hold a rule's antecedent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.support import set_matches
from basketmine.runtime import broadcast_if_small


def _one_smaller(frequent: DataFrame) -> DataFrame:
    """``itemset, k, support, dropped, rest``: each set of size >= 2 with one
    member removed."""
    return frequent.where(F.col("k") >= 2).select(
        "itemset",
        "k",
        "support",
        F.explode("itemset").alias("dropped"),
    ).withColumn("rest", F.array_remove("itemset", F.col("dropped")))


def association_rules(frequent: DataFrame, baskets: int, min_confidence: float = 0.6) -> DataFrame:
    """Rules ``X -> y`` from every frequent ``Z = X + {y}`` of size >= 2.

    ``confidence = support(Z) / support(X)`` and
    ``lift = confidence * baskets / support({y})``; rules below
    ``min_confidence`` are dropped.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError("min_confidence must be in (0, 1]")
    split = _one_smaller(frequent)
    lhs = frequent.select(F.col("itemset").alias("rest"), F.col("support").alias("_sx"))
    single = frequent.where(F.col("k") == 1).select(
        F.element_at("itemset", 1).alias("dropped"), F.col("support").alias("_sy")
    )
    rules = split.join(lhs, "rest").join(single, "dropped")
    confidence = F.col("support") / F.col("_sx")
    return (
        rules.withColumn("confidence", confidence.cast("double"))
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select(
            F.col("rest").alias("antecedent"),
            F.col("dropped").alias("consequent"),
            F.col("support").cast("bigint").alias("support"),
            "confidence",
            (F.col("confidence") * F.lit(float(baskets)) / F.col("_sy")).cast("double").alias("lift"),
        )
    )


def recommend(memberships: DataFrame, rules: DataFrame, rule_rows: int) -> DataFrame:
    """``basket_id, item, score`` for items outside a basket suggested by a rule
    whose antecedent the basket holds; score is the best such confidence."""
    held = set_matches(memberships, rules.select(F.col("antecedent").alias("itemset")))
    # An antecedent is held by many baskets, so few rules go to the baskets.
    suggestions = broadcast_if_small(rules.select(F.col("antecedent").alias("itemset"), F.col("consequent").alias("item"), "confidence"), rule_rows)
    return (
        held.join(suggestions, "itemset")
        .join(memberships.select("basket_id", "item"), ["basket_id", "item"], "left_anti")
        .groupBy("basket_id", "item")
        .agg(F.max("confidence").alias("score"))
    )


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent sets that are a proper subset of no other frequent set.

    With a downward-closed input, a set has a frequent proper superset exactly
    when it is one item short of some frequent set.
    """
    covered = _one_smaller(frequent).select(F.col("rest").alias("itemset")).distinct()
    return frequent.join(covered, "itemset", "left_anti").select("itemset", "k", "support")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent sets with no frequent proper superset of equal support.

    Support never grows with a set, so if some superset ties, the superset one
    item larger on the way to it ties too; checking sets one item larger is
    enough.
    """
    tied = (
        _one_smaller(frequent)
        .select(F.col("rest").alias("itemset"), F.col("support").alias("_sup"))
        .join(frequent.select("itemset", "support"), "itemset")
        .where(F.col("_sup") == F.col("support"))
        .select("itemset")
        .distinct()
    )
    return frequent.join(tied, "itemset", "left_anti").select("itemset", "k", "support")


def pair_lift(frequent: DataFrame, baskets: int) -> DataFrame:
    """Frequent pairs with ``lift = support(ab) * baskets / (support(a) support(b))``."""
    pairs = frequent.where(F.col("k") == 2).select(
        F.element_at("itemset", 1).alias("first"),
        F.element_at("itemset", 2).alias("second"),
        "support",
    )
    single = frequent.where(F.col("k") == 1).select(F.element_at("itemset", 1).alias("_i"), F.col("support").alias("_s"))
    a = single.select(F.col("_i").alias("first"), F.col("_s").alias("_sa"))
    b = single.select(F.col("_i").alias("second"), F.col("_s").alias("_sb"))
    return pairs.join(a, "first").join(b, "second").select(
        "first",
        "second",
        F.col("support").cast("bigint").alias("support"),
        (F.col("support") * F.lit(float(baskets)) / (F.col("_sa") * F.col("_sb"))).cast("double").alias("lift"),
    )

"""What to suggest next, from which items go together in baskets.

Each item of a basket votes for the items it is found with: its vote for another one is
the share of its baskets that hold the other too.  An item in few baskets says little, so
``PRIOR`` baskets that hold the other as often as all baskets do are added to its own.
That part of the vote depends on the other item's popularity alone, so it needs no pair:
every basket has the most popular items it lacks as candidates, besides those that its
own items vote for.

Votes are whole billionths.  Adding them gives the same result in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.baskets import item_support
from basketmine.operators.pairs import best_of_each, chosen_pairs
from basketmine.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize, materialize_counted

PRIOR = 5

# Items that an item votes for with its own baskets: those it is found with most often.
VOTES = 50

# Fewest baskets that make a vote: one that holds everything would else speak for all rare items.
LEAST_TOGETHER = 2

WHOLE = 1_000_000_000


def by_popularity(memberships: DataFrame) -> DataFrame:
    """``item, held, place``: place 1 has the item in most baskets, ties to the smaller item."""
    items = item_support(memberships).withColumnRenamed("support", "held")
    more = F.coalesce(F.sum("items").over(Window.orderBy(F.desc("held")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each number of baskets, so the running sum sees far fewer rows than there are items.
    before = items.groupBy("held").agg(F.count(F.lit(1)).alias("items")).select("held", more.alias("before"))
    within = F.row_number().over(Window.partitionBy("held").orderBy("item"))
    return items.join(before, "held").select("item", "held", (F.col("before") + within).alias("place"))


def most_popular_missing(known: DataFrame, n: int, items: int) -> DataFrame:
    """``basket_id, place`` that include the ``n`` most popular items each basket lacks.

    ``known`` has ``basket_id, place``.  Before the j-th of a basket's items, in order of
    place, lie its place minus j missing ones; only items with fewer than ``n`` missing ones
    before them push the end of the list back, by one place each.
    """
    missing = F.col("place") - F.row_number().over(Window.partitionBy("basket_id").orderBy("place"))
    pushed = known.select("basket_id", missing.alias("missing")).groupBy("basket_id").agg(F.count(F.when(F.col("missing") < n, 1)).alias("pushed"))
    return pushed.select("basket_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("pushed") + n, F.lit(items)))).alias("place"))


def suggest(memberships: DataFrame, n: int) -> DataFrame:
    """The ``n`` items each basket lacks and its own items vote for most, as
    ``basket_id, rank, item, score``; ties to the smaller item.

    ``memberships`` has distinct ``basket_id, item``.  A basket gets fewer items only if it
    lacks fewer.
    """
    baskets = memberships.select("basket_id").distinct().count()
    popular, items = materialize_counted(by_popularity(memberships))
    popular = broadcast_if_small(popular, items)
    pairs = chosen_pairs(memberships, best_of_each(VOTES, lambda support, held, other_held: support, LEAST_TOGETHER), both_ways=True)
    together = Window.partitionBy("item").orderBy(F.desc("support"), "other")
    strongest = pairs.select("item", "other", "support").withColumn("nth", F.row_number().over(together)).where(F.col("nth") <= VOTES)
    share = F.lit(WHOLE) / (F.col("held") + PRIOR)
    vote = F.struct(F.col("other").alias("item"), F.floor(F.col("support") * share).alias("votes"))
    votes = materialize(strongest.join(popular, "item").groupBy("item").agg(F.collect_list(vote).alias("votes")))
    votes = broadcast_if_small(votes, items, BROADCAST_ROW_LIMIT // 10)

    # Baskets lie together, so that most votes for an item are added up before they are sent on.
    known = materialize(memberships.join(popular, "item").select("basket_id", "item", "held", "place").repartition("basket_id"))
    none = F.lit(0).cast("bigint").alias("votes")
    voted = known.select("basket_id", "item").join(votes, "item").select("basket_id", F.inline("votes")).withColumn("has", F.lit(False))
    listed = most_popular_missing(known, n, items).join(popular, "place").select("basket_id", "item", none, F.lit(False).alias("has"))
    own = known.select("basket_id", "item", none, F.lit(True).alias("has"))
    candidates = voted.unionByName(listed).unionByName(own).groupBy("basket_id", "item").agg(F.sum("votes").alias("votes"), F.max("has").alias("has"))

    general = known.groupBy("basket_id").agg(F.sum(F.floor(PRIOR * share)).alias("general"), F.count(F.lit(1)).alias("width"))
    votes_in_all = F.col("votes") + F.col("general") * F.col("held") / F.lit(baskets)
    scored = (
        candidates.where(~F.col("has")).join(popular, "item").join(general, "basket_id")
        .select("basket_id", "item", (votes_in_all / F.col("width") / WHOLE).alias("score"))
    )
    best = Window.partitionBy("basket_id").orderBy(F.desc("score"), "item")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("basket_id", "rank", "item", "score")

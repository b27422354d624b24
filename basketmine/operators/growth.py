"""Frequent sets on each of many days, while baskets grow.

A membership has the day ``since`` when it is known, and a basket holds a set from
the day of its latest member on.  So one run over the final baskets, counting
holdings by that day, gives the support of every day; no basket is copied.
A set goes on to the next size if it is frequent on some day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.mining import larger_holdings, single_holdings
from basketmine.runtime import broadcast_if_small, materialize, materialize_counted


def baskets_by_day(memberships: DataFrame, days: DataFrame) -> DataFrame:
    """``day, baskets``: how many baskets have an item on each of ``days``."""
    begun = memberships.groupBy("basket_id").agg(F.min("since").alias("since")).groupBy("since").agg(F.count(F.lit(1)).alias("n"))
    return begun.join(F.broadcast(days), F.col("since") <= F.col("day")).groupBy("day").agg(F.sum("n").alias("baskets"))


def mine_by_day(memberships: DataFrame, thresholds: DataFrame) -> DataFrame:
    """All sets with the support that ``thresholds`` (day, min_support) asks for on a day.

    ``memberships`` has distinct ``basket_id, item`` with ``since``.  Returns
    ``day, itemset, k, support``; ``itemset`` ascending.
    """
    thresholds = materialize(thresholds.select("day", "min_support"))
    least = thresholds.agg(F.min("min_support")).first()[0]

    def frequent(holdings: DataFrame) -> DataFrame:
        counted = holdings.groupBy("prefix", "item", "since").agg(F.count(F.lit(1)).alias("n"))
        in_the_end = F.sum("n").over(Window.partitionBy("prefix", "item"))
        # There are only as many thresholds as days.
        return (
            counted.withColumn("in_the_end", in_the_end)
            .where(F.col("in_the_end") >= F.lit(least))
            .join(F.broadcast(thresholds), F.col("since") <= F.col("day"))
            .groupBy("prefix", "item", "day", "min_support")
            .agg(F.sum("n").alias("support"))
            .where("support >= min_support")
            .groupBy("prefix", "item")
            .agg(F.collect_list(F.struct("day", "support")).alias("daily"))
        )

    held = memberships.select("basket_id", "item", "since").withColumn("prefix", F.lit(0).cast("bigint"))
    levels: list[DataFrame] = []
    while True:
        sets, itemset = frequent(held), F.array("item")
        if levels:
            smaller = levels[-1].select(F.col("set_id").alias("prefix"), F.col("itemset").alias("start"))
            sets, itemset = sets.join(smaller, "prefix"), F.array_append("start", F.col("item"))
        found, rows = materialize_counted(
            sets.select("prefix", "item", itemset.alias("itemset"), "daily").withColumn("set_id", F.monotonically_increasing_id())
        )
        levels.append(found)
        if rows < 2:
            break
        known = held.join(broadcast_if_small(found.select("prefix", "item", "set_id"), rows), ["prefix", "item"])
        holdings = materialize(single_holdings(known, []) if len(levels) == 1 else known)
        held = larger_holdings(holdings, [], since="since")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("itemset", F.inline("daily")).select("day", "itemset", F.size("itemset").alias("k"), "support")

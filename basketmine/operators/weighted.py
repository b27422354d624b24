"""Item sets valued by the weights that baskets give to their items.

The value of a set is the sum, over all baskets holding the whole set, of the mean
weight of its items there.  It can grow as a set grows, so the usual pruning by subsets
fails.  But one subset always stays as valuable: leave out the item with the lowest total
in those baskets, and their means don't fall, while other baskets may join.  So every
valuable set is a valuable set plus one item, and the search loses nothing by going on
with those alone.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.mining import WIDE_BASKET
from basketmine.runtime import broadcast_if_small, materialize, materialize_counted


def mine_valued(memberships: DataFrame, least: Fraction, top_weight: int) -> DataFrame:
    """All sets with a value of at least ``least``, as ``itemset, k, support, value``.

    ``memberships`` has distinct ``basket_id, item`` with an integer ``weight`` from 0 to
    ``top_weight``.  Values are compared as whole numbers: the sum of all weights against
    ``least`` times the size of the set.
    """
    if least <= 0:
        raise ValueError("the least value must be positive")
    # An item in fewer baskets can't be part of a valuable set, whatever its weights.
    usable = memberships.groupBy("item").agg(F.count(F.lit(1)).alias("support"), F.sum("weight").alias("total"))
    usable, items = materialize_counted(usable.where(F.col("support") >= ceil(least / top_weight)))
    held = materialize(memberships.join(broadcast_if_small(usable.select("item"), items), "item").select("basket_id", "item", "weight"))
    widths = held.groupBy("basket_id").count().where(F.col("count") > WIDE_BASKET)
    wide, baskets = materialize_counted(widths.select("basket_id", F.ceil(F.col("count") / WIDE_BASKET).cast("int").alias("parts")))
    wide = broadcast_if_small(wide, baskets)
    parts = F.coalesce("parts", F.lit(1))
    added = held.join(wide, "basket_id", "left").select("basket_id", F.pmod(F.xxhash64("item"), parts).cast("int").alias("part"), "item", "weight")

    def valuable(sets: DataFrame, k: int) -> tuple[DataFrame, int]:
        return materialize_counted(sets.where(F.col("total") >= ceil(least * k)).withColumn("set_id", F.monotonically_increasing_id()))

    found, rows = valuable(usable.select(F.array("item").alias("itemset"), "support", "total", F.lit(-1).cast("bigint").alias("from_id"), "item"), 1)
    levels, k = [found], 1
    holdings = held.select("basket_id", F.lit(-1).cast("bigint").alias("from_id"), "item", F.col("weight").cast("bigint").alias("total"))
    while rows:
        grown = broadcast_if_small(found.select("from_id", "item", "set_id"), rows)
        holdings = materialize(holdings.join(grown, ["from_id", "item"]).select("basket_id", F.col("set_id").alias("from_id"), "total"))
        spread = holdings.join(wide, "basket_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        holdings = spread.join(added, ["basket_id", "part"]).select("basket_id", "from_id", "item", (F.col("total") + F.col("weight")).alias("total"))
        k += 1
        counted = holdings.groupBy("from_id", "item").agg(F.count(F.lit(1)).alias("support"), F.sum("total").alias("total"))
        smaller = found.select(F.col("set_id").alias("from_id"), F.col("itemset").alias("smaller"))
        new = counted.where(F.col("total") >= ceil(least * k)).join(smaller, "from_id").where(~F.array_contains("smaller", F.col("item")))
        # Several smaller sets can lead to one set; the baskets that hold it are followed from one of them.
        way = F.min(F.struct("from_id", "item")).alias("way")
        sets = new.groupBy(F.array_sort(F.array_append("smaller", F.col("item"))).alias("itemset")).agg(
            F.first("support").alias("support"), F.first("total").alias("total"), way
        )
        found, rows = valuable(sets.select("itemset", "support", "total", "way.from_id", "way.item"), k)
        levels.append(found)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    size = F.size("itemset")
    return out.select("itemset", size.alias("k"), "support", (F.col("total") / size).alias("value"))

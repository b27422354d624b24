"""Which baskets hold which of some given sets.

Any sets may be asked about.  Their beginnings form a tree: a basket that holds the
first items of a set is joined with its own memberships to see whether it holds the
next one too.  So work follows what baskets hold, no basket is searched, and a basket
with a huge share of all items is spread over all tasks, as every join has the item or
the set in its key.  Only memberships of items that some set needs next are sent to it.  :mod:`basketmine.operators.mining` counts the sets that it forms
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize


def set_matches(memberships: DataFrame, itemsets: DataFrame, since: str | None = None) -> DataFrame:
    """``basket_id, itemset`` for every set of ``itemsets`` that a basket holds.

    ``memberships`` are distinct ``basket_id, item`` rows; ``itemset`` is ascending,
    without repeats and not empty.  With ``since``, a column of the memberships, the
    result has the largest value among the set's items.
    """
    dated = [since] if since else []
    size = F.size("itemset")
    starts = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(F.slice("itemset", 1, i).alias("node"), (i == size).alias("whole")))
    nodes = itemsets.where(size > 0).select(F.inline(starts)).groupBy("node").agg(F.max("whole").alias("whole"))
    length = F.size("node")
    nodes = materialize(
        nodes.select("node", "whole", length.alias("k"), F.slice("node", F.lit(1), length - 1).alias("start"), F.element_at("node", -1).alias("item"))
    )
    counted = nodes.groupBy("k").agg(F.count(F.lit(1)).alias("nodes"), F.count_distinct("item").alias("items")).collect()
    sizes, items = ({r["k"]: r[c] for r in counted} for c in ("nodes", "items"))
    held, found = None, None
    for k in sorted(sizes):
        steps = broadcast_if_small(nodes.where(F.col("k") == k).drop("k"), sizes[k])
        if held is None:
            held = memberships.select("basket_id", "item", *dated).join(steps.drop("start"), "item")
        else:
            begun = held.select("basket_id", F.col("node").alias("start"), *(F.col(c).alias("_since") for c in dated))
            own = memberships.select("basket_id", "item", *dated)
            if items[k] <= BROADCAST_ROW_LIMIT:
                own = own.join(F.broadcast(nodes.where(F.col("k") == k).select("item").distinct()), "item", "left_semi")
            held = begun.join(steps, "start").join(own, ["basket_id", "item"])
            held = held.withColumn(since, F.greatest(since, "_since")) if since else held
        held = held.select("basket_id", "node", "whole", *dated)
        held = materialize(held) if k < max(sizes) else held
        whole = held.where("whole").select("basket_id", F.col("node").alias("itemset"), *dated)
        found = whole if found is None else found.unionByName(whole)
    if found is None:
        found = memberships.select("basket_id", F.array("item").alias("itemset"), *dated).limit(0)
    return found

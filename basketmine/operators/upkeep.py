"""Frequent sets kept current while baskets grow, without mining them again.

Besides the frequent sets, their *border* is kept: the sets that are not frequent
although they consist of two frequent ones.  While no set of the border becomes
frequent, no other set can.  So an addition only asks which kept sets the changed
baskets newly hold.  Where a border set does become frequent, the sets that it makes
with others are counted over all baskets, and join the frequent sets or the border.

Any number of additions are counted at once.  Memberships have a number ``since``: 0 if
they were there before, else that of the addition, from 1.  A basket holds a set from the
latest of its memberships on, so ``supports`` has the support before and after each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.operators.support import set_matches
from basketmine.runtime import broadcast_if_small, materialize, materialize_counted


def _supports(held: DataFrame, additions: int) -> DataFrame:
    """``itemset, supports`` from one row ``itemset, since`` for each basket that holds the set."""
    counted = held.groupBy("itemset", "since").agg(F.count(F.lit(1)).alias("n"))
    grown = counted.groupBy("itemset").agg(F.collect_list(F.struct("since", "n")).alias("grown"))

    def up_to(moment: Column) -> Column:
        return F.aggregate("grown", F.lit(0).cast("bigint"), lambda total, g: total + F.when(g["since"] <= moment, g["n"]).otherwise(0))

    return grown.select("itemset", F.transform(F.sequence(F.lit(0), F.lit(additions)), up_to).alias("supports"))


def _or_none(additions: int) -> Column:
    return F.coalesce("supports", F.array_repeat(F.lit(0).cast("bigint"), additions + 1))


def _once_frequent(least: Sequence[int]) -> Column:
    """Whether a set reaches the support asked for before or after some addition."""
    reached = F.zip_with("supports", F.array(*map(F.lit, least)), lambda support, s: support >= s)
    return F.exists(reached, lambda r: r)


def _one_larger(frequent: DataFrame) -> DataFrame:
    """Sets that two of ``frequent`` make which differ in their last item only."""
    size = F.size("itemset")
    parts = frequent.select(F.slice("itemset", F.lit(1), size - 1).alias("start"), F.element_at("itemset", -1).alias("last"))
    other = parts.select("start", F.col("last").alias("next"))
    pairs = parts.join(other, "start").where(F.col("last") < F.col("next"))
    return pairs.select(F.concat("start", F.array("last", "next")).alias("itemset"))


def with_border(kept: DataFrame, memberships: DataFrame, least: Sequence[int]) -> DataFrame:
    """``kept`` (``itemset, supports``) and all sets its frequent ones lead to.

    ``kept`` has every single item.  ``memberships`` are those of all baskets, with
    ``since``; ``least`` is the support that makes a set frequent before and after each addition.
    """
    known, newest, held = kept, kept, None
    while True:
        # Only pairs with a set that was added last can be new.
        frequent = known.where(_once_frequent(least))
        if newest.where(_once_frequent(least)).isEmpty():
            return known
        unknown, rows = materialize_counted(_one_larger(frequent).join(known.select("itemset"), "itemset", "left_anti"))
        if not rows:
            return known
        if held is None:
            # All sets to count consist of items that are frequent themselves.
            items, n = materialize_counted(frequent.where(F.size("itemset") == 1).select(F.col("itemset")[0].alias("item")))
            held = materialize(memberships.join(broadcast_if_small(items, n), "item", "left_semi").select("basket_id", "item", "since"))
        counted = _supports(set_matches(held, unknown, since="since"), len(least) - 1)
        newest = materialize(unknown.join(counted, "itemset", "left").select("itemset", _or_none(len(least) - 1).alias("supports")))
        known = materialize(known.unionByName(newest))


def after_additions(kept: DataFrame, changed: DataFrame, additions: int) -> DataFrame:
    """``kept`` (``itemset, support``) as ``itemset, supports``, before and after each addition.

    ``changed`` holds all memberships of the baskets that grew, with ``since``.  New
    items become sets of their own.
    """
    single = changed.where("since > 0").select(F.array("item").alias("itemset"), "since")
    new = single.select("itemset").distinct().join(kept, "itemset", "left_anti").withColumn("support", F.lit(0).cast("bigint"))
    known = materialize(kept.select("itemset", "support").unionByName(new))
    larger = set_matches(changed, known.where(F.size("itemset") > 1).select("itemset"), since="since").where("since > 0")
    more = _supports(single.unionByName(larger.select("itemset", "since")), additions)
    return known.join(more, "itemset", "left").select(
        "itemset", F.transform(_or_none(additions), lambda n: F.col("support") + n).alias("supports")
    )


def crossings(kept: DataFrame, least: Sequence[int]) -> DataFrame:
    """The sets that are frequent either before or after an addition, but not both."""
    supports, needed, i = F.col("supports"), F.array(*map(F.lit, least)), F.col("addition")
    was, now = supports[i - 1] >= needed[i - 1], supports[i] >= needed[i]
    each = kept.where(_once_frequent(least)).withColumn("addition", F.explode(F.sequence(F.lit(1), F.lit(len(least) - 1))))
    return each.where(was != now).select(
        "addition",
        "itemset",
        F.size("itemset").alias("k"),
        F.when(now, "entered").otherwise("left").alias("change"),
        supports[i - 1].alias("support_before"),
        supports[i].alias("support_after"),
    )

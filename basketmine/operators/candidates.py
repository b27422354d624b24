"""Candidate generation for level-wise mining.

Candidates of size ``k`` come from the frequent sets of size ``k - 1``:

* :func:`join_prefix` joins frequent ``(k-1)``-sets that share their first
  ``k - 2`` items, the classic Apriori join, which never forms a set that
  pruning would drop for its two generating subsets;
* :func:`extend_candidates` adds any frequent item to any frequent set, the
  wider but equivalent-after-pruning rule;
* :func:`prune_candidates` keeps a candidate only when every subset one item
  smaller is frequent (anti-monotonicity of support).

All of these work on frequent-set tables, whose size is bounded by the
output, not by the baskets.  Joins against them are broadcast only after an
exact count shows they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.runtime import broadcast_if_small


def join_prefix(
    frequent: DataFrame, k: int, group_cols: Sequence[str] = (), frequent_rows: int | None = None
) -> DataFrame:
    """Size-``k`` sets from two frequent ``(k-1)``-sets with equal ``k-2`` prefix.

    ``frequent`` has ``group..., itemset`` with every itemset of size ``k-1``.
    """
    if k < 3:
        raise ValueError("join_prefix builds sets of size 3 and more")
    keyed = frequent.select(
        *group_cols,
        F.slice("itemset", 1, k - 2).alias("_prefix"),
        F.element_at("itemset", k - 1).alias("_last"),
    )
    a = keyed.withColumnRenamed("_last", "_a")
    b = keyed.withColumnRenamed("_last", "_b")
    if frequent_rows is not None:
        b = broadcast_if_small(b, frequent_rows)
    return (
        a.join(b, [*group_cols, "_prefix"], "inner")
        .where(F.col("_a") < F.col("_b"))
        .select(*group_cols, F.concat("_prefix", F.array("_a", "_b")).alias("itemset"))
    )


def extend_candidates(
    frequent: DataFrame, frequent_items: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Every distinct set made of a frequent set plus one frequent item not in it."""
    items = frequent_items.select(*group_cols, "item")
    if group_cols:
        joined = frequent.select(*group_cols, "itemset").join(items, list(group_cols), "inner")
    else:
        joined = frequent.select("itemset").crossJoin(items)
    return (
        joined.where(~F.array_contains("itemset", F.col("item")))
        .select(*group_cols, F.array_sort(F.array_append("itemset", F.col("item"))).alias("itemset"))
        .distinct()
    )


def prune_candidates(
    candidates: DataFrame,
    frequent: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    frequent_rows: int | None = None,
    skip_last_two: bool = False,
) -> DataFrame:
    """Keep size-``k`` candidates all of whose ``(k-1)``-subsets are frequent.

    One left-semi join per subset position; with the frequent table broadcast
    they run in a single stage with no shuffle.  ``skip_last_two`` skips the
    subsets that drop the last or second-last item, which are known frequent
    for candidates made by :func:`join_prefix`.
    """
    known = frequent.select(*group_cols, F.col("itemset").alias("_sub"))
    if frequent_rows is not None:
        known = broadcast_if_small(known, frequent_rows)
    out = candidates
    positions = range(k - 2) if skip_last_two else range(k)
    for i in positions:
        sub = F.concat(F.slice("itemset", 1, i), F.slice("itemset", i + 2, k)) if i > 0 else F.slice(
            "itemset", 2, k - 1
        )
        out = out.withColumn("_sub", sub).join(known, [*group_cols, "_sub"], "left_semi").drop("_sub")
    return out

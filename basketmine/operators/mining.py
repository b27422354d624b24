"""Exact frequent-itemset mining on DataFrames.

Support is counted from the baskets themselves.  A *holding* says that a basket
holds one known set: its ``prefix`` (the set without its last item) and that
last ``item``.  Two holdings of a basket with the same prefix make one set that
is an item larger, so every level joins the holdings of the one before with
themselves and counts.  Only sets that some basket holds are ever formed, no
basket is searched, and nothing is collected into arrays.

* :func:`mine_levelwise` (Apriori) goes on with the sets that reach the support,
  until a size yields nothing.
* :func:`mine_two_pass` (SON) mines chunks of the baskets at the scaled-down
  support, merges what they found, and counts those sets over all baskets.  A
  set below ``s / P`` in every chunk is below ``s`` overall, so none is missed.

Both take *memberships* (distinct ``group..., basket_id, item`` rows) and mine
every group on its own; the support is one integer or a table of
``group..., min_support``.  Items may be of any orderable type.

Joins are spread by basket and prefix.  A basket wider than ``WIDE_BASKET`` is
dealt into parts, each paired with the whole basket in a task of its own.
Levels are written to the shared folder, so plans don't grow with depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.baskets import item_support
from basketmine.runtime import broadcast_if_small, check_positive, materialize, materialize_counted

_ALL = "_all"

# Items of a basket that one task pairs with all its others.
WIDE_BASKET = 1000


def _prepare_thresholds(min_support, group_cols: Sequence[str]):
    if isinstance(min_support, DataFrame):
        if not group_cols:
            raise ValueError("a threshold table needs group columns")
        th, rows = materialize_counted(min_support.select(*group_cols, F.col("min_support").cast("bigint")))
        if not th.where("min_support < 1").isEmpty():
            raise ValueError("every group's min_support must be >= 1")
        return broadcast_if_small(th, rows)
    return check_positive("min_support", min_support)


def _frequent(counted: DataFrame, thresholds, group_cols: Sequence[str]) -> DataFrame:
    if isinstance(thresholds, DataFrame):
        joined = counted.join(thresholds, list(group_cols), "inner")
        return joined.where(F.col("support") >= F.col("min_support")).drop("min_support")
    return counted.where(F.col("support") >= thresholds)


def _grouped(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with at least one group column, and the group columns."""
    return (df, list(groups)) if groups else (df.withColumn(_ALL, F.lit(0)), [_ALL])


def single_holdings(memberships: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Holdings of single items, of all baskets with two items or more."""
    width = F.count(F.lit(1)).over(Window.partitionBy(*groups, "basket_id"))
    return (
        memberships.withColumn("parts", F.ceil(width / WIDE_BASKET).cast("int"))
        .withColumn("width", width)
        .where("width > 1")
        .withColumn("prefix", F.lit(0).cast("bigint"))
        .drop("width")
    )


def larger_holdings(holdings: DataFrame, groups: Sequence[str], order: str = "item", since: str | None = None) -> DataFrame:
    """``group..., basket_id, parts, prefix, item`` of all sets one item larger,
    and the column ``order``, which says which of two items comes first.  A column
    ``since`` has the larger value of the two holdings that make one."""
    carried = [] if order == "item" else [order]
    dated = [since] if since else []
    keys = [*groups, "basket_id", "prefix", "part"]
    left = holdings.select(
        *groups, "basket_id", "prefix", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"),
        F.col("set_id").alias("_left"), F.col(order).alias("_less"), *(F.col(c).alias("_since") for c in dated),
    )
    right = holdings.select(*groups, "basket_id", "prefix", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "item", "parts", *carried, *dated)
    return left.join(right, keys).where(F.col("_less") < F.col(order)).select(
        *groups, "basket_id", "parts", F.col("_left").alias("prefix"), "item", *carried, *(F.greatest("_since", c).alias(c) for c in dated)
    )


def pair_support(memberships: DataFrame) -> DataFrame:
    """``first, second, support`` of every pair of items that some basket holds."""
    m, groups = _grouped(memberships.select("basket_id", "item"), ())
    pairs = larger_holdings(single_holdings(m.withColumn("set_id", F.col("item")), groups), groups)
    return pairs.groupBy(F.col("prefix").alias("first"), F.col("item").alias("second")).agg(F.count(F.lit(1)).alias("support"))


def mine_levelwise(
    memberships: DataFrame,
    min_support,
    group_cols: Sequence[str] = (),
    max_size: int | None = None,
    distinct: bool = False,
    order: str = "item",
) -> DataFrame:
    """All sets with support at least ``min_support`` in each group.

    Returns ``group..., itemset, k, support``; ``itemset`` ascending.
    ``max_size`` stops after that size.  ``distinct=True`` promises that no
    membership is repeated, saving a deduplication.

    With another column of the memberships as ``order``, such as a time, sequences
    are mined instead of sets: a basket holds one if that column strictly grows
    along it, and ``itemset`` keeps its order.
    """
    if max_size is not None:
        check_positive("max_size", max_size)
    thresholds = _prepare_thresholds(min_support, group_cols)
    m, groups = _grouped(memberships, group_cols)
    m = m.select(*groups, "basket_id", "item", *([] if order == "item" else [order])).where("basket_id is not null and item is not null")
    m = m if distinct else m.distinct()

    def numbered(frequent: DataFrame) -> tuple[DataFrame, int]:
        return materialize_counted(frequent.withColumn("set_id", F.monotonically_increasing_id()))

    found, rows = numbered(
        _frequent(item_support(m, groups), thresholds, group_cols).select(*groups, F.array("item").alias("itemset"), "item", "support")
    )
    levels, k = [found], 1
    holdings = None
    while rows > 1 and (max_size is None or k < max_size):
        if k == 1:
            known = broadcast_if_small(found.select(*groups, "item", "set_id"), rows)
            holdings = materialize(single_holdings(m.join(known, [*groups, "item"]), groups))
        else:
            # Only sets that share their prefix with another one can grow.
            fellows = F.count(F.lit(1)).over(Window.partitionBy("prefix"))
            growing, rows = materialize_counted(found.withColumn("fellows", fellows).where("fellows > 1").select("prefix", "item", "set_id"))
            if not rows:
                break
            holdings = materialize(larger.join(broadcast_if_small(growing, rows), ["prefix", "item"]))
        larger = larger_holdings(holdings, groups, order)
        counted = larger.groupBy(*groups, "prefix", "item").agg(F.count(F.lit(1)).alias("support"))
        smaller = found.select(F.col("set_id").alias("prefix"), F.col("itemset").alias("_start"))
        found, rows = numbered(
            _frequent(counted, thresholds, group_cols)
            .join(smaller, "prefix")
            .select(*groups, F.array_append("_start", F.col("item")).alias("itemset"), "prefix", "item", "support")
        )
        levels.append(found)
        k += 1
    out = None
    for level in levels:
        sized = level.select(*group_cols, "itemset", F.size("itemset").alias("k"), F.col("support").cast("bigint").alias("support"))
        out = sized if out is None else out.unionByName(sized)
    return out


# ---------------------------------------------------------------------------
# Two-pass (SON) mining
# ---------------------------------------------------------------------------


def chunk_key(basket_id, chunks: int):
    """Deterministic chunk of a basket: the id modulo ``chunks``, non-negative.

    Non-integer keys are hashed first.  Physical partitions are never used, so
    the chunking survives adaptive re-planning and retries.
    """
    col = F.col(basket_id) if isinstance(basket_id, str) else basket_id
    return F.pmod(col, F.lit(chunks)).cast("bigint")


def local_threshold(s: int, chunks: int) -> int:
    """Smallest chunk support ``c`` with ``c * chunks >= s``."""
    return max(1, -(-s // chunks))


def mine_chunks(
    memberships: DataFrame, s: int, chunks: int, group_cols: Sequence[str] = (), distinct: bool = False
) -> DataFrame:
    """Pass 1: every chunk's sets with ``chunks * support >= s``.

    Returns ``group..., chunk_id, itemset, k, support`` (chunk support).
    """
    check_positive("s", s)
    check_positive("chunks", chunks)
    chunked = memberships.withColumn("chunk_id", chunk_key("basket_id", chunks))
    return mine_levelwise(chunked, local_threshold(s, chunks), [*group_cols, "chunk_id"], distinct=distinct)


def merge_candidates(local_sets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct chunk-local sets: the candidates of pass 2."""
    return local_sets.select(*group_cols, "itemset", "k").distinct()


def count_candidates(
    memberships: DataFrame,
    candidates: DataFrame,
    chunks: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Pass 2: exact support of every candidate that some basket holds.

    ``candidates`` (``group..., itemset``) must hold all subsets of each set, as
    the union of mined sets does.  With ``chunks`` the counts are per chunk
    (``chunk_id`` column).  Returns ``group..., [chunk_id,] itemset, k, support``.
    """
    m, groups = _grouped(memberships, group_cols)
    sets, _ = _grouped(candidates, group_cols)
    sets = materialize(sets.select(*groups, "itemset").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    starts = sets.select(*groups, F.col("itemset").alias("_start"), F.col("set_id").alias("prefix"))
    start = F.slice("itemset", F.lit(1), F.size("itemset") - 1)
    steps = materialize(
        sets.withColumn("_start", start)
        .join(starts, [*groups, "_start"], "left")
        .select(*groups, F.coalesce("prefix", F.lit(0)).alias("prefix"), F.element_at("itemset", -1).alias("item"), "set_id", F.size("itemset").alias("k"))
    )
    by = [] if chunks is None else [chunk_key("basket_id", chunks).alias("chunk_id")]
    sizes = {r["k"]: r["count"] for r in steps.groupBy("k").count().collect()}
    counts, holdings = None, None
    for k in sorted(sizes):
        wanted = broadcast_if_small(steps.where(F.col("k") == k).drop("k"), sizes[k])
        if k == 1:
            held = m.select(*groups, "basket_id", "item").join(wanted.drop("prefix"), [*groups, "item"])
            holdings = materialize(single_holdings(held, groups)) if len(sizes) > 1 else None
        else:
            held = holdings = materialize(larger_holdings(holdings, groups).join(wanted, [*groups, "prefix", "item"]))
        counted = held.groupBy("set_id", *by).agg(F.count(F.lit(1)).alias("support"))
        counts = counted if counts is None else counts.unionByName(counted)
    if counts is None:
        counts = m.select(F.lit(0).cast("bigint").alias("set_id"), *by, F.lit(0).cast("bigint").alias("support")).limit(0)
    return counts.join(sets, "set_id").select(
        *group_cols, *(["chunk_id"] if by else []), "itemset", F.size("itemset").alias("k"), F.col("support").cast("bigint").alias("support")
    )


def mine_two_pass(memberships: DataFrame, s: int, chunks: int = 4, group_cols: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """SON: chunk-local mining, candidate merge, one exact recount, filter.

    The result does not depend on the number of chunks.
    """
    s = check_positive("s", s)
    candidates = merge_candidates(mine_chunks(memberships, s, chunks, group_cols, distinct), group_cols)
    memberships = memberships if distinct else memberships.distinct()
    return count_candidates(memberships, candidates, None, group_cols).where(F.col("support") >= F.lit(s))

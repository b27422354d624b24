"""How many baskets hold two items together, for all pairs of items.

Baskets hold far more pairs than items, so a pair is no row here until it is chosen.
Items are dealt into blocks.  For every two blocks one task gets what the baskets hold of
them, counts the pairs in a table with a row and a column for each item, and passes on
those that ``choose`` picks.  What is sent grows with the memberships times the blocks;
the table's size is fixed.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.baskets import item_support
from basketmine.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize, materialize_counted

# Items of a block, on average; two blocks make a table of 4 bytes for each pair.
BLOCK_ITEMS = 8192

# Memberships for which one block is enough; four times as many get twice the blocks.
BLOCK_MEMBERSHIPS = 1_000_000

# Memberships whose baskets travel together.
BUNDLE = 50_000

# Bits for an item's number in its block, and for a basket's number in its bundle with it.
ITEM_BITS, CELL_BITS = 14, 31

# Pairs that are counted or judged at a time.
STEP = 2_000_000

PAIRS = "item bigint, other bigint, held bigint, other_held bigint, support bigint, score double"

# Takes a table of supports, the baskets of each row's item and those of each column's;
# returns the rows, columns and scores of the chosen cells.
Choose = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best_of_each(n: int, score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], least: int = 1) -> Choose:
    """Chooses the ``n`` highest positive scores of every row among pairs that ``least``
    baskets hold, ties to the smaller item."""

    def choose(support: np.ndarray, held: np.ndarray, other_held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.where(support >= least, score(support, held, other_held), 0.0)
        last = max(scores.shape[1] - n, 0)
        row, column = np.nonzero((scores > 0) & (scores >= np.partition(scores, last, axis=1)[:, last, None]))
        found = scores[row, column]
        order = np.lexsort((column, -found, row))
        row, column, found = row[order], column[order], found[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        return row[kept], column[kept], found[kept]

    return choose


def count_pairs(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A table of how many baskets hold the item of a row and that of a column.

    Both inputs are sorted numbers that hold a basket and, in the last ``ITEM_BITS``, an item."""
    table = np.zeros(shape[0] * shape[1], np.int32)
    mask = (1 << ITEM_BITS) - 1
    baskets, starts, widths = np.unique(columns >> ITEM_BITS, return_index=True, return_counts=True)
    if not len(baskets):
        return table.reshape(shape)
    other = (columns & mask).astype(np.int32)
    # Row by row, so that counting stays in a small part of the table.
    rows = rows[np.argsort((rows & mask).astype(np.uint16), kind="stable")]
    at = np.minimum(np.searchsorted(baskets, rows >> ITEM_BITS), len(baskets) - 1)
    met = baskets[at] == rows >> ITEM_BITS
    at, item = at[met], (rows[met] & mask) * shape[1]
    start, width = starts[at], widths[at]
    ends = np.cumsum(width)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, STEP)), len(ends)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        own = width[low:high]
        first = start[low:high] - (ends[low:high] - own - (ends[low] - own[0]))
        place = np.repeat(first, own) + np.arange(own.sum())
        np.add.at(table, np.repeat(item[low:high], own) + other[place], np.int32(1))
    return table.reshape(shape)


def _chosen(choose: Choose, both_ways: bool):
    def work(key: tuple[pa.Scalar, ...], parts: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("number")
        sides = []
        for block in dict.fromkeys(k.as_py() for k in key):
            own = parts.filter(pc.equal(parts["block"], block))
            lengths = pc.list_value_length(own["cells"]).to_numpy()
            cells = pc.list_flatten(own["cells"]).to_numpy().astype(np.int64)
            known = items.filter(pc.equal(items["block"], block))
            cells += np.repeat(own["bundle"].to_numpy().astype(np.int64) << CELL_BITS, lengths)
            cells.sort()
            sides.append((cells, known["item"].to_numpy(), known["held"].to_numpy()))
        one_block = len(sides) == 1
        (rows, item, held), (columns, other, other_held) = sides[0], sides[-1]
        table = count_pairs(rows, columns, (len(item), len(other)))
        if one_block:
            table = table if both_ways else np.triu(table)
            np.fill_diagonal(table, 0)
        out = []
        ways = [(table, item, held, other, other_held)]
        if both_ways and not one_block:
            ways.append((table.T, other, other_held, item, held))
        for support, item, held, other, other_held in ways:
            step = max(1, STEP // max(1, len(other)))
            for low in range(0, len(item), step):
                some = np.ascontiguousarray(support[low : low + step])
                row, column, score = choose(some, held[low : low + step, None], other_held[None, :])
                out.append((item[low + row], other[column], held[low + row], other_held[column], some[row, column].astype(np.int64), score))
        names = [field.split()[0] for field in PAIRS.split(", ")]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
        return pa.table(dict(zip(names, columns)))

    return work


def chosen_pairs(memberships: DataFrame, choose: Choose, both_ways: bool = False) -> DataFrame:
    """The pairs of items that ``choose`` picks, as ``item, other, held, other_held, support, score``.

    ``memberships`` has distinct ``basket_id, item``.  ``choose`` sees a part of all pairs at a
    time, each pair once, or with ``both_ways`` once for either item; so the best pairs of an
    item are among those it picks, but have to be ranked again.
    """
    items, rows = materialize_counted(item_support(memberships).withColumnRenamed("support", "held"))
    held = items.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    blocks = max(1, ceil(rows / BLOCK_ITEMS), ceil(sqrt(held / BLOCK_MEMBERSHIPS)))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    number = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    items = materialize(items.withColumn("block", block).withColumn("number", number))

    numbers = broadcast_if_small(items.select("item", "block", "number"), rows, 10 * BROADCAST_ROW_LIMIT)
    bundle = F.pmod(F.xxhash64("basket_id"), F.lit(ceil(held / BUNDLE) or 1)).cast("int")
    basket = F.dense_rank().over(Window.partitionBy("bundle").orderBy("basket_id")) - 1
    cell = F.col("basket") * (1 << ITEM_BITS) + F.col("number")
    parts = materialize(
        memberships.join(numbers, "item").withColumn("bundle", bundle).withColumn("basket", basket)
        .groupBy("bundle", "block").agg(F.collect_list(cell.cast("int")).alias("cells"))
    )

    def to_all_blocks(df: DataFrame) -> DataFrame:
        met = df.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return met.withColumn("low", F.least("block", "met")).withColumn("high", F.greatest("block", "met")).drop("met")

    keys = ["low", "high"]
    return to_all_blocks(parts).groupBy(*keys).cogroup(to_all_blocks(items).groupBy(*keys)).applyInArrow(_chosen(choose, both_ways), PAIRS)

"""Ordering and rendering frequent sets.

Sets are ordered by size, then item by item numerically (arrays compare
element-wise in Spark SQL, so ``[2, 10] < [2, 100] < [10, 30]``).  Positions are
assigned without a single-partition window: rows are range-partitioned on the
sort key, each partition numbers its own rows, and a per-partition offset (one
row per partition) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.functions.itemsets import render_itemset
from basketmine.runtime import materialize


def with_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position following ``order_cols`` ascending.

    ``order_cols`` must identify rows uniquely for positions to be stable.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # partition ids are fixed once, in a written table, so both uses agree
    ranged = materialize(df.repartitionByRange(parts, *order_cols).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_off")
    )


def ordered_itemsets(frequent: DataFrame) -> DataFrame:
    """``position, itemset, k, support`` in report order."""
    return with_positions(frequent.select("itemset", "k", "support"), ["k", "itemset"]).select(
        "position", "itemset", "k", "support"
    )


def group_by_size(frequent: DataFrame) -> DataFrame:
    """One row per size: every set of that size in report order."""
    return frequent.groupBy("k").agg(
        F.array_sort(F.collect_list("itemset")).alias("itemsets"),
        F.count(F.lit(1)).alias("sets"),
    )


def report_lines(frequent: DataFrame) -> DataFrame:
    """``k, line``: the sets of each size rendered as ``(a,b), (a,c)``."""
    by_size = group_by_size(frequent)
    return by_size.select(
        F.col("k").cast("int").alias("k"),
        F.array_join(F.transform("itemsets", render_itemset), ", ").alias("line"),
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write the lines as one text output, ascending size, replacing any old one."""
    (
        lines.repartition(1)
        .sortWithinPartitions("k")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )

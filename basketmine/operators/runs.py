"""Runs: items that baskets receive one soon after another.

A basket holds a run if it has every item of it at strictly growing times, each at
most ``gap`` after the one before; an item may come again, and others may lie between.
Leaving out a middle item can make a step too long, so only a run's start and its end
(the run without its last and without its first item) are known to be as frequent.
Every level therefore joins runs whose end is another one's start.

For each run a basket keeps the times at which the run can end.  What follows has to
fall within ``gap`` of one of them, so they are first merged into windows.  Windows of
one run don't overlap: a time is found once, and a basket that has an item thousands of
times still has few windows for it.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.runtime import broadcast_if_small, check_positive, materialize, materialize_counted

# Events of a basket that one task pairs with the basket's windows.
LONG_HISTORY = 10_000

# Endings that one task joins.  They meet in many more runs, which the task then holds in
# memory, so the size of what is shuffled says too little about the tasks needed.
TASK_ENDINGS = 250_000


def _dealt(df: DataFrame, endings: int, *keys: str) -> DataFrame:
    """``df`` in as many tasks as ``endings`` rows need; Spark decides where one is enough."""
    tasks = ceil(endings / TASK_ENDINGS)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df


def _windows(endings: DataFrame, gap: int) -> DataFrame:
    """``basket_id, parts, run_id, end_id, first, opens, closes``: when the next item may come,
    after ``opens`` and not after ``closes``."""
    in_time = Window.partitionBy("basket_id", "run_id").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_time) > gap, F.lit(True))
    numbered = endings.withColumn("opened", apart.cast("int")).withColumn("window", F.sum("opened").over(in_time))
    return numbered.groupBy("basket_id", "run_id", "window").agg(
        *(F.first(c).alias(c) for c in ("parts", "end_id", "first")), F.min("at").alias("opens"), (F.max("at") + gap).alias("closes")
    )


def _longer(endings: DataFrame, rows: int, gap: int) -> DataFrame:
    """``basket_id, parts, start_id, end_id, at``: where runs that are one item longer can end.
    ``rows`` is the number of ``endings``."""
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    keys = ["basket_id", "shared", "part"]
    before = _windows(_dealt(endings, rows, "basket_id", "run_id"), gap).select(
        "basket_id", F.col("end_id").alias("shared"), part.alias("part"), F.col("run_id").alias("start"), "first", "opens", "closes"
    )
    after = endings.select(
        "basket_id", F.col("start_id").alias("shared"), F.pmod(F.xxhash64("run_id", "at"), "parts").cast("int").alias("part"),
        "parts", F.col("run_id").alias("end"), "last", "at",
    )
    return (
        _dealt(before, rows, *keys).join(_dealt(after, rows, *keys), keys)
        .where("at > opens and at <= closes and first != last")
        .select("basket_id", "parts", F.col("start").alias("start_id"), F.col("end").alias("end_id"), "at")
    )


def mine_runs(events: DataFrame, min_support: int, gap: dt.timedelta, distinct: bool = False) -> DataFrame:
    """All runs that at least ``min_support`` baskets hold, as ``run, k, support``.

    ``events`` has ``basket_id, item, at`` with ``at`` a timestamp.  ``distinct=True``
    promises that no event is repeated and nothing is null, saving a deduplication.
    """
    s = check_positive("min_support", min_support)
    gap = gap // dt.timedelta(microseconds=1)
    if gap < 1:
        raise ValueError("gap must be positive")
    events = events.select("basket_id", "item", F.unix_micros("at").alias("at"))
    events = events if distinct else materialize(events.dropna().distinct())
    long, baskets = materialize_counted(
        events.groupBy("basket_id").count().where(F.col("count") > LONG_HISTORY)
        .select("basket_id", F.ceil(F.col("count") / LONG_HISTORY).cast("int").alias("parts"))
    )

    def frequent(held: DataFrame, *keys: str) -> DataFrame:
        once = held.select("basket_id", *keys).distinct()
        return once.groupBy(*keys).agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= s)

    none = F.lit(0).cast("bigint")
    single = frequent(events, "item").select(
        "item", none.alias("start_id"), none.alias("end_id"), F.array("item").alias("run"), "support", F.monotonically_increasing_id().alias("run_id")
    )
    found, rows = materialize_counted(single)
    levels = [found]
    ends = F.col("run")[0].alias("first"), F.element_at("run", -1).alias("last")
    endings = events.join(broadcast_if_small(long, baskets), "basket_id", "left").fillna(1, ["parts"])
    keys = ["item"]
    while rows:
        known = broadcast_if_small(found.select(*keys, *(c for c in ("run_id", "start_id", "end_id") if c not in keys), *ends), rows)
        endings, n = materialize_counted(endings.join(known, keys).select("basket_id", "parts", "run_id", "start_id", "end_id", "first", "last", "at"))
        starts = found.select(F.col("run_id").alias("start_id"), F.col("run").alias("start"))
        lasts = found.select(F.col("run_id").alias("end_id"), F.element_at("run", -1).alias("last"))
        endings, keys = _longer(endings, n, gap), ["start_id", "end_id"]
        found, rows = materialize_counted(
            frequent(endings, *keys).join(starts, "start_id").join(lasts, "end_id")
            .select(*keys, F.array_append("start", F.col("last")).alias("run"), "support", F.monotonically_increasing_id().alias("run_id"))
        )
        levels.append(found)
    out = levels[0].select("run", "support")
    for level in levels[1:]:
        out = out.unionByName(level.select("run", "support"))
    return out.select("run", F.size("run").alias("k"), "support")

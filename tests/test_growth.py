"""Sets mined for many days at once, on baskets that grow."""

from __future__ import annotations

import random

from conftest import rows_of
from pyspark.sql import functions as F

from basketmine.operators.growth import baskets_by_day, mine_by_day
from basketmine.operators.mining import mine_levelwise

MEMBERSHIPS = "basket_id bigint, item bigint, since int"


def test_sets_of_three_days(spark):
    held = [(1, 5, 0), (1, 6, 2), (2, 5, 0), (2, 6, 1), (3, 5, 3), (3, 6, 2), (4, 7, 9)]
    m = spark.createDataFrame(held, MEMBERSHIPS)
    days = spark.createDataFrame([(1,), (2,), (3,)], "day int")
    assert rows_of(baskets_by_day(m, days)) == [(1, 2), (2, 3), (3, 3)]
    thresholds = spark.createDataFrame([(1, 2), (2, 2), (3, 3)], "day int, min_support bigint")
    assert rows_of(mine_by_day(m, thresholds)) == [
        (1, (5,), 1, 2),
        (2, (5,), 1, 2), (2, (5, 6), 2, 2), (2, (6,), 1, 3),
        (3, (5,), 1, 3), (3, (5, 6), 2, 3), (3, (6,), 1, 3),
    ]


def test_equals_mining_each_day_alone(spark):
    rng = random.Random(3)
    held = {(rng.randrange(25), rng.randrange(9)): rng.randrange(6) for _ in range(400)}
    m = spark.createDataFrame([(*pair, since) for pair, since in held.items()], MEMBERSHIPS)
    thresholds = spark.createDataFrame([(d, 3 + d) for d in range(6)], "day int, min_support bigint")
    copies = m.join(thresholds, F.col("since") <= F.col("day")).select("day", "basket_id", "item")
    alone = rows_of(mine_levelwise(copies, thresholds, ["day"]))
    assert max(k for _, _, k, _ in alone) > 2
    assert rows_of(mine_by_day(m, thresholds)) == alone


def test_no_days_and_no_baskets(spark):
    m = spark.createDataFrame([(1, 5, 0)], MEMBERSHIPS)
    thresholds = spark.createDataFrame([(1, 1)], "day int, min_support bigint")
    assert rows_of(mine_by_day(m, thresholds.limit(0))) == []
    assert rows_of(mine_by_day(m.limit(0), thresholds)) == []

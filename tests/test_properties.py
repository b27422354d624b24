"""Properties of the miners on random small baskets, against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketmine.operators.mining import mine_levelwise, mine_two_pass

baskets_strategy = st.dictionaries(
    keys=st.integers(min_value=-3, max_value=40),
    values=st.lists(st.integers(min_value=0, max_value=7), min_size=1, max_size=6),
    min_size=1,
    max_size=12,
)


def brute_force(baskets, s):
    counts = Counter()
    for items in baskets.values():
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for c in combinations(items, k):
                counts[c] += 1
    return {c: n for c, n in counts.items() if n >= s}


def frame(spark, baskets, repeat=1):
    rows = [(b, i) for b, items in baskets.items() for i in items] * repeat
    return spark.createDataFrame(rows, "basket_id bigint, item bigint")


def mined(df):
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(baskets=baskets_strategy, s=st.integers(min_value=1, max_value=4))
def test_levelwise_equals_brute_force(spark, baskets, s):
    assert mined(mine_levelwise(frame(spark, baskets), s)) == brute_force(baskets, s)


@SETTINGS
@given(baskets=baskets_strategy, s=st.integers(min_value=1, max_value=4), chunks=st.integers(min_value=1, max_value=4))
def test_two_pass_is_independent_of_chunks_and_repeats(spark, baskets, s, chunks):
    got = mined(mine_two_pass(frame(spark, baskets, repeat=2), s, chunks))
    assert got == brute_force(baskets, s)


@SETTINGS
@given(baskets=baskets_strategy, s=st.integers(min_value=1, max_value=3))
def test_downward_closed(spark, baskets, s):
    got = mined(mine_levelwise(frame(spark, baskets), s))
    for itemset, support in got.items():
        for k in range(1, len(itemset)):
            for sub in combinations(itemset, k):
                assert got[sub] >= support

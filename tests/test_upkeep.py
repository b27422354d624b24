"""Sets kept current by deliveries equal those mined anew for each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rating, rows_of, viewer, write_tables

from basketmine.plans import cases, deliveries
from basketmine.plans.upkeep import KeptSets, movie_set_changes
from basketmine.sources import tables


def expected_changes(before, per_day):
    """Sets that enter or leave, from the frequent sets of each day."""
    found = []
    for day in sorted(per_day):
        now = per_day[day]
        found += [(day, s, "entered") for s in now.keys() - before.keys()] + [(day, s, "left") for s in before.keys() - now.keys()]
        before = now
    return sorted(found)


def check(spark, folder):
    changes = movie_set_changes(spark, folder)
    per_day = {}
    for r in deliveries.movie_sets_per_delivery(spark, folder).collect():
        per_day.setdefault(r.day, {})[tuple(r.itemset)] = r.support
    before = {tuple(r.itemset): r.support for r in cases.frequent_movie_sets(spark, folder).collect()}
    rows = changes.collect()
    assert sorted((r.day, tuple(r.itemset), r.change) for r in rows) == expected_changes(before, per_day)
    support = {None: before, **per_day}
    days = [None, *sorted(per_day)]
    for r in rows:
        earlier = days[days.index(r.day) - 1]
        assert r.k == len(r.itemset)
        if r.change == "entered":
            assert r.support_after == support[r.day][tuple(r.itemset)]
        else:
            assert r.support_before == support[earlier][tuple(r.itemset)]
    return rows


def test_changes_equal_daily_mining(spark, odd):
    rows = check(spark, odd)
    assert {r.change for r in rows} == {"entered", "left"}
    assert rows_of(movie_set_changes(spark, odd)) == sorted((r.day, tuple(r.itemset), r.k, r.change, r.support_before, r.support_after) for r in rows)


def test_small_deliveries_by_hand(spark, tmp_path):
    """Ten viewers, support 3 (then 4): a pair enters, a set that leaves, a member who joins late."""
    first, second = dt.datetime(2026, 8, 1, 5), dt.datetime(2026, 8, 9, 23)
    viewers = [viewer(u, "M") for u in range(10)] + [viewer(20, "F")]
    ratings = [rating(u, 1) for u in range(10)] + [rating(u, 2) for u in range(3)] + [rating(u, 3) for u in (0, 1)] + [rating(20, 3)]
    rated = [(1, first, "9::3::5::0"), (2, first, "9::3::5::0"), (3, second, "11::4::5::0"), (4, second, "bad")]
    joined = [(1, second, "20::M::25::1::0"), (2, second, "11::M::25::1::0")]
    folder = write_tables(spark, str(tmp_path), viewers=viewers, ratings=ratings, rating_lines=rated, viewer_lines=joined)
    one, two = first.date(), second.date()
    assert rows_of(movie_set_changes(spark, folder)) == sorted([
        (one, (3,), 1, "entered", 2, 3),
        (one, (1, 3), 2, "entered", 2, 3),
        (two, (1, 2), 2, "left", 3, 3),
        (two, (1, 3), 2, "left", 3, 3),
        (two, (2,), 1, "left", 3, 3),
    ])


def test_a_repeated_delivery_changes_nothing(spark, tiny, tmp_path):
    state = KeptSets(spark, str(tmp_path))
    assert state.applied() == []
    state.begin(spark.read.parquet(f"{tiny}/viewers.parquet"), spark.read.parquet(f"{tiny}/ratings.parquet"))
    assert rows_of(state.frequent()) == rows_of(cases.frequent_movie_sets(spark, tiny))
    lines = spark.createDataFrame([(1, dt.datetime(2026, 8, 1), "7::2::5::0")], "line_id bigint, delivered_at timestamp, line string")
    state.apply(dt.date(2026, 8, 1), lines.limit(0), lines)
    once = rows_of(state.frequent()), rows_of(state.changes())
    state.apply(dt.date(2026, 8, 1), lines.limit(0), lines)
    assert (rows_of(state.frequent()), rows_of(state.changes())) == once and len(state.applied()) == 2


def test_waiting_deliveries_are_applied_in_one_go(spark, tmp_path):
    """They give what one at a time gives, and write one part of the state."""
    days = [dt.date(2026, 8, d) for d in (1, 2, 5)]
    at = [dt.datetime(d.year, d.month, d.day, 23) for d in days]
    viewers, ratings = [viewer(u, "M") for u in range(6)], [rating(u, m) for u in range(6) for m in range(u + 1)]
    rated = [(1, at[0], "0::4::5::0"), (2, at[1], "1::4::5::0"), (3, at[1], "0::4::5::0"), (4, at[2], "7::4::5::0"), (5, at[0], "8::5::5::0")]
    joined = [(1, at[1], "7::M::25::1::0"), (2, at[2], "8::M::25::1::0")]
    folder = write_tables(spark, f"{tmp_path}/tables", viewers=viewers, ratings=ratings, rating_lines=rated, viewer_lines=joined)
    lines = tables.viewer_lines(spark, folder), tables.rating_lines(spark, folder)
    together, single = KeptSets(spark, f"{tmp_path}/together"), KeptSets(spark, f"{tmp_path}/single")
    for state in (together, single):
        state.begin(tables.viewers(spark, folder), tables.ratings(spark, folder))
    together.apply_new(*lines)
    for day in days:
        single.apply(day, *(part.where(F.to_date("delivered_at") == F.lit(day)) for part in lines))
    assert [r["delivery"] for r in together.applied()] == [None, *days]
    assert len({r["part"] for r in together.applied()}) == 2
    assert [(r["baskets"], r["min_support"]) for r in single.applied()] == [(r["baskets"], r["min_support"]) for r in together.applied()]
    assert rows_of(single.changes()) == rows_of(together.changes()) != []
    assert rows_of(single.frequent()) == rows_of(together.frequent())

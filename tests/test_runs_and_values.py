"""Runs within a gap and sets valued by stars, against brute force and by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from fractions import Fraction

import pytest
from conftest import rating, viewer, write_tables

from basketmine.operators import runs, weighted
from basketmine.plans import histories, variants

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 1)


def holds_run(events, films, gap) -> bool:
    ends = {at for film, at in events if film == films[0]}
    for film in films[1:]:
        ends = {at for other, at in events if other == film and any(0 < at - end <= gap for end in ends)}
    return bool(ends)


@pytest.mark.parametrize("long_history", [runs.LONG_HISTORY, 3])
def test_runs_equal_brute_force(spark, monkeypatch, long_history):
    monkeypatch.setattr(runs, "LONG_HISTORY", long_history)
    rng = random.Random(3)
    baskets = [[(rng.randrange(5), rng.randrange(14)) for _ in range(rng.randrange(1, 20))] for _ in range(40)]
    rows = [(b, film, START + at * DAY) for b, own in enumerate(baskets) for film, at in own]
    events = spark.createDataFrame(rows + [(1, None, START), (1, 2, None), (None, 2, START)], "basket_id bigint, item bigint, at timestamp")
    got = [(tuple(r.run), r.k, r.support) for r in runs.mine_runs(events, 4, 3 * DAY).collect()]
    want = []
    for k in range(1, 6):
        for films in itertools.permutations(range(5), k):
            held = sum(holds_run(own, films, 3) for own in baskets)
            if held >= 4:
                want.append((films, k, held))
    assert sorted(got) == sorted(want) and max(k for _, k, _ in want) > 2


def test_more_endings_are_joined_by_more_tasks(spark, monkeypatch):
    """Every viewer rates film 2 just after film 1; 24 endings, 2 for a task."""
    monkeypatch.setattr(runs, "TASK_ENDINGS", 2)
    rows = [(b, 1, film, 0, 0, film, film, film) for b in range(12) for film in (1, 2)]
    names = "basket_id bigint, parts int, run_id bigint, start_id bigint, end_id bigint, first bigint, last bigint, at bigint"
    longer = runs._longer(spark.createDataFrame(rows, names), len(rows), 5)
    text = longer._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", text)} == {12}
    assert sorted((r.basket_id, r.start_id, r.end_id, r.at) for r in longer.collect()) == [(b, 1, 2, 2) for b in range(12)]


def test_runs_by_hand(spark, tmp_path):
    """Film 3 follows 1 only through 2; viewer 2 needs the second rating of film 1."""
    rated = [(1, 1, 0), (1, 2, 20), (1, 3, 40), (2, 1, 0), (2, 1, 60), (2, 2, 90), (2, 3, 120), (3, 1, 0), (3, 2, 0), (4, 1, 0), (4, 2, 1)]
    ratings = [rating(u, f, at=START + d * DAY) for u, f, d in rated] + [rating(1, None), (2, 9, 3, None, START)]
    folder = write_tables(spark, str(tmp_path), viewers=[viewer(u, "M") for u in (1, 2, 3, 3)] + [viewer(4, "F")], ratings=ratings)
    got = {tuple(r.run): r.support for r in histories.movie_runs(spark, folder, s=2).collect()}
    assert got == {(1,): 3, (2,): 3, (3,): 2, (1, 2): 2, (2, 3): 2, (1, 2, 3): 2}
    with pytest.raises(ValueError):
        histories.movie_runs(spark, folder, s=2, g=dt.timedelta(0))


@pytest.mark.parametrize("wide_basket, least", [(weighted.WIDE_BASKET, 60), (2, 45)])
def test_valued_sets_equal_brute_force(spark, monkeypatch, wide_basket, least):
    monkeypatch.setattr(weighted, "WIDE_BASKET", wide_basket)
    rng = random.Random(8)
    # Items with a high number are liked more, so that sets can be worth more than their subsets.
    baskets = [{i: rng.choice([1, 1, 2] if i < 3 else [4, 5]) for i in range(7) if rng.random() < 0.8} for _ in range(40)]
    rows = [(b, i, w) for b, own in enumerate(baskets) for i, w in own.items()]
    m = spark.createDataFrame(rows, "basket_id bigint, item bigint, weight int")
    got = [(tuple(r.itemset), r.k, r.support, r.value) for r in weighted.mine_valued(m, Fraction(least), 5).collect()]
    want = []
    for k in range(1, 8):
        for items in itertools.combinations(range(7), k):
            means = [Fraction(sum(own[i] for i in items), k) for own in baskets if own.keys() >= set(items)]
            if sum(means) >= least:
                want.append((items, k, len(means), float(sum(means))))
    assert sorted(got) == sorted(want)
    found = {items for items, *_ in want}
    assert any((i,) not in found for items in found for i in items)


def test_star_weighted_sets_by_hand(spark, tmp_path):
    """Viewer 1 changed film 1 from 1 to 5 stars; ratings out of range and of women don't count."""
    later = START + DAY
    ratings = [rating(1, 1, 1, START), rating(1, 1, 5, later), rating(1, 2, 2), rating(2, 1, 4), rating(2, 2, 1), rating(3, 1, 9), rating(4, 1, 5)]
    folder = write_tables(spark, str(tmp_path / "some"), viewers=[viewer(u, "M") for u in (1, 2, 3)] + [viewer(4, "F")], ratings=ratings)
    got = {tuple(r.itemset): (r.k, r.support, r.value) for r in variants.star_weighted_movie_sets(spark, folder, 4).collect()}
    assert got == {(1,): (1, 2, 9.0), (1, 2): (2, 2, 6.0)}
    assert variants.star_weighted_movie_sets(spark, folder).count() == 3
    assert variants.star_weighted_movie_sets(spark, write_tables(spark, str(tmp_path / "none"))).count() == 0
    with pytest.raises(ValueError):
        variants.star_weighted_movie_sets(spark, folder, 0)

"""Sequences, the rules backtest, similar films and the start from text files."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from conftest import rating, viewer, write_tables

from basketmine.operators.mining import mine_levelwise
from basketmine.plans import deliveries, histories, rules


def test_sequences_equal_brute_force(spark):
    rng = random.Random(5)
    baskets = [{film: rng.randrange(6) for film in rng.sample(range(7), rng.randrange(1, 7))} for _ in range(40)]
    rows = [(b, film, at) for b, own in enumerate(baskets) for film, at in own.items()]
    m = spark.createDataFrame(rows, "basket_id bigint, item bigint, at int")
    got = {tuple(r.itemset): r.support for r in mine_levelwise(m, 3, order="at", distinct=True).collect()}
    want = {}
    for k in range(1, 7):
        for films in itertools.permutations(range(7), k):
            held = sum(all(f in own for f in films) and all(own[a] < own[b] for a, b in zip(films, films[1:])) for own in baskets)
            if held >= 3:
                want[films] = held
    assert got == want and max(map(len, want)) > 2


@pytest.fixture(scope="module")
def histories_folder(spark, tmp_path_factory) -> str:
    """Films 1 and 2 go together before 2026; afterwards viewer 4 rates film 2, viewer 5 film 3."""
    old, new = dt.datetime(2025, 5, 1), dt.datetime(2026, 2, 1)
    ratings = [rating(u, 1, at=old) for u in range(1, 6)]
    ratings += [rating(u, 2, at=old + dt.timedelta(days=u)) for u in (1, 2, 3)] + [rating(3, 2, at=new), rating(9, 2, at=new)]
    ratings += [rating(4, 2, at=new), rating(5, 3, at=new), rating(6, 1, at=new)]
    viewers = [viewer(u, "M") for u in range(1, 7)] + [viewer(9, "F")]
    return write_tables(spark, str(tmp_path_factory.mktemp("histories")), viewers=viewers, ratings=ratings)


def test_film_sequences_by_hand(spark, histories_folder):
    got = {tuple(r.sequence): r.support for r in histories.frequent_movie_sequences(spark, histories_folder, s=2).collect()}
    assert got == {(1,): 6, (2,): 4, (1, 2): 4}


def test_backtest_by_hand(spark, histories_folder):
    # Rules 1 -> 2 and 2 -> 1; viewers 4 and 5 went on, and 2 is suggested to both.
    got = [tuple(r) for r in histories.movie_rules_backtest(spark, histories_folder).collect()]
    assert got == [(2, 2, 1, 0.5, 0.5)]


def test_backtest_equals_brute_force(spark, tmp_path):
    """Rules with several films on the left, and viewers who went on or did not."""
    rng = random.Random(8)
    liked = {u: rng.sample((range(1, 6), range(4, 9))[u % 2], 4) + rng.sample(range(1, 12), 2) for u in range(60)}
    rated = {(u, film): rng.random() < 0.7 for u, films in liked.items() for film in films}
    old, new = dt.datetime(2025, 5, 1), dt.datetime(2026, 2, 1)
    ratings = [rating(u, film, at=old if early else new) for (u, film), early in rated.items()]
    folder = write_tables(spark, str(tmp_path), viewers=[viewer(u, "M") for u in range(60)], ratings=ratings)

    known, later = ({u: {f for (v, f), e in rated.items() if v == u and e == early} for u in range(60)} for early in (True, False))
    baskets = [own for own in known.values() if own]
    support = {frozenset(x): sum(own.issuperset(x) for own in baskets) for k in range(1, 6) for x in itertools.combinations(range(1, 12), k)}
    rules = [(x - {y}, y) for x, n in support.items() if len(x) > 1 and n >= 8 for y in x if n / support[x - {y}] >= 0.5]
    tested = [u for u in range(60) if known[u] and later[u]]
    want = {}
    for film in range(1, 12):
        lacking = [u for u in tested if film not in known[u]]
        shown = [u for u in lacking if any(y == film and x <= known[u] for x, y in rules)]
        hits = sum(film in later[u] for u in shown)
        if shown:
            want[film] = (len(shown), hits, hits / len(shown), sum(film in later[u] for u in lacking) / len(lacking))
    got = {r.movie_id: tuple(r)[1:] for r in histories.movie_rules_backtest(spark, folder, s=8, c=0.5).collect()}
    assert got == want and len(want) > 3 and max(len(x) for x, _ in rules) > 1


def test_similar_films_by_hand(spark, histories_folder):
    got = {tuple(r) for r in rules.similar_movies(spark, histories_folder, n=1).collect()}
    assert got == {(1, 1, 2, 4, 4 / 6), (2, 1, 1, 4, 4 / 6), (3, 1, 1, 1, 1 / 6)}


def test_case_from_text_files(spark, tmp_path):
    (tmp_path / "viewers.dat").write_text("1::M::25::1::12345\n2::M::25::1::12345\n3::F::25::1::12345\nx::M\n")
    (tmp_path / "ratings.dat").write_text("1::10::5::978300760\n2::10::4::978300760\n2::20::4\n3::10::1::1\n3::20\n7\n")
    texts = str(tmp_path / "viewers.dat"), str(tmp_path / "ratings.dat")
    out = str(tmp_path / "out")
    first = deliveries.run_case_from_text(spark, *texts, case=1, s=2, output_dir=out)
    assert [tuple(r) for r in first.collect()] == [(1, [10], 1, 2)]
    assert [r.value for r in spark.read.text(f"{out}/case1_2").collect()] == ["(10)"]
    assert [r.reason for r in spark.read.parquet(f"{out}/case1_rating_lines_rejected").collect()] == ["too_few_fields"]
    second = deliveries.run_case_from_text(spark, *texts, case=2, s=2, output_dir=out)
    assert [tuple(r) for r in second.collect()] == [(2, [3], 1, 2)]
    with pytest.raises(ValueError):
        deliveries.run_case_from_text(spark, *texts, case=3)

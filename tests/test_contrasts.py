"""Contrasting sets, significant pairs, account data and the dense core, by brute force or by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import comb, log10

import pytest
from conftest import rating, rows_of, viewer, write_tables

from basketmine.plans import accounts, contrasts


@pytest.fixture(scope="module")
def taste(spark, tmp_path_factory) -> str:
    """Sixty viewers who prefer films by gender; films 1 and 2 go together, 9 is rare."""
    rng = random.Random(4)
    viewers, ratings = [], []
    for u in range(60):
        gender = "M" if u % 3 else "F"
        viewers.append(viewer(u, gender))
        films = [f for f in range(3, 9) if rng.random() < (0.6 if (f % 2 == 0) == (gender == "M") else 0.2)]
        films += [1, 2] if rng.random() < 0.3 else []
        films += [9, 10] if u in (1, 2, 4) else []
        ratings += [rating(u, f) for f in films]
    viewers += [viewer(60, "F"), viewer(1, "F")]
    return write_tables(spark, str(tmp_path_factory.mktemp("taste")), viewers=viewers, ratings=ratings + ratings[:9])


def holders(spark, folder):
    cohort, films = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{folder}/viewers.parquet").collect():
        cohort[r.gender].add(r.user_id)
    for r in spark.read.parquet(f"{folder}/ratings.parquet").collect():
        films[r.movie_id].add(r.user_id)
    return {g: {f: users & own for f, users in films.items()} for g, own in cohort.items()}


@pytest.mark.parametrize("d", [0.25, 0.1])
def test_contrasts_equal_brute_force(spark, taste, d):
    held = holders(spark, taste)
    n = {g: len(set().union(*films.values())) for g, films in held.items()}
    expected = {}
    for k in range(1, 11):
        for films in combinations(range(1, 11), k):
            share = {g: Fraction(len(set.intersection(*(held[g][f] for f in films))), n[g]) for g in "MF"}
            if abs(share["M"] - share["F"]) >= Fraction(str(d)):
                expected[films] = (k, float(share["M"]), float(share["F"]))
    found = {tuple(r.itemset): (r.k, r.share_m, r.share_f) for r in contrasts.contrasting_movie_sets(spark, taste, d).collect()}
    assert found == expected and {m > f for _, m, f in found.values()} == {True, False}


def test_one_cohort_has_no_contrasts(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), viewers=[viewer(1, "M")], ratings=[rating(1, 1)])
    assert contrasts.contrasting_movie_sets(spark, folder).count() == 0
    assert contrasts.significant_movie_pairs(spark, folder).count() == 0


@pytest.mark.parametrize("alpha", [0.05, 0.9])
def test_significant_pairs_equal_brute_force(spark, taste, alpha):
    held = {f: users for f, users in holders(spark, taste)["M"].items() if users}
    n = len(set().union(*held.values()))

    def chance(a, b, shared):
        return Fraction(sum(comb(b, i) * comb(n - b, a - i) for i in range(shared, min(a, b) + 1)), comb(n, a))

    sizes = {pair: [len(held[f]) for f in pair] for pair in combinations(sorted(held), 2)}
    best = [chance(a, b, min(a, b)) for a, b in sizes.values()]
    t = next(t for t in range(1, 999) if sum(p <= Fraction(alpha) / t for p in best) <= t)
    expected = {}
    for (first, second), (a, b) in sizes.items():
        shared = len(held[first] & held[second])
        p = chance(a, b, shared)
        if p <= Fraction(alpha) / t:
            expected[first, second] = shared, a * b / n, log10(p)
    rows = contrasts.significant_movie_pairs(spark, taste, alpha).collect()
    assert {(r.first, r.second) for r in rows} == expected.keys() and {(1, 2), (9, 10)} <= expected.keys()
    for r in rows:
        assert (r.support, r.expected, r.log10_p) == pytest.approx(expected[r.first, r.second], rel=1e-9)


def test_account_data_as_known_at_arrival(spark, tmp_path):
    day = [dt.datetime(2026, 8, d) for d in range(1, 9)]
    viewers = [viewer(1, "M"), viewer(1, "M", age=35), viewer(2, None), viewer(2, None)]
    lines = [(1, day[2], "1::F::18::2::11111"), (2, day[2], "1::F::19::2::22222"), (3, day[4], "1::M::x::::3"), (4, day[4], "bad")]
    ratings = [rating(1, 7, received=day[i]) for i in (1, 2, 3, 5)] + [rating(1, 7, received=day[1]), rating(2, 7), rating(3, None)]
    delivered = [(1, day[3], "1::8::5::0")]
    folder = write_tables(spark, str(tmp_path), viewers=viewers, ratings=ratings, viewer_lines=lines, rating_lines=delivered)
    rows = accounts.ratings_with_account_data(spark, folder).collect()
    found = Counter((r.user_id, r.movie_id, r.received_at.day, r.line_id, r.gender, r.age, r.occupation, r.zip) for r in rows)
    assert found == Counter({
        (1, 7, 2, None, "M", None, 1, "00000"): 2,
        (1, 7, 3, 2, "F", 19, 2, "22222"): 1,
        (1, 7, 4, 2, "F", 19, 2, "22222"): 1,
        (1, 8, 4, 2, "F", 19, 2, "22222"): 1,
        (1, 7, 6, 3, "M", None, None, "3"): 1,
        (2, 7, 1, None, None, 25, 1, "00000"): 1,
        (3, None, 1, None, None, None, None, None): 1,
    })


def test_core_equals_repeated_removal(spark, odd):
    pairs = {(r.user_id, r.movie_id) for r in spark.read.parquet(f"{odd}/ratings.parquet").where("movie_id is not null").collect()}
    while True:
        users, films = Counter(u for u, _ in pairs), Counter(f for _, f in pairs)
        kept = {(u, f) for u, f in pairs if users[u] >= 25 and films[f] >= 25}
        if kept == pairs:
            break
        pairs = kept
    assert rows_of(accounts.dense_rating_core(spark, odd, 25)) == sorted((u, f, users[u], films[f]) for u, f in pairs) and pairs
    assert accounts.dense_rating_core(spark, odd, 10**6).count() == 0

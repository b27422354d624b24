"""Audiences estimated from sketches, against exact counts."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from conftest import rating, rows_of, viewer, write_tables

from basketmine.plans import audiences, cases


def test_set_audiences_are_close(spark, sf01):
    holders = defaultdict(set)
    for r in cases.movie_memberships(spark, sf01).collect():
        holders[r["item"]].add(r["basket_id"])
    rng, films = random.Random(3), sorted(holders)
    asked = {tuple(sorted(rng.sample(films, rng.randrange(1, 9)))) for _ in range(300)}
    popular = sorted(films, key=lambda f: -len(holders[f]))[:12]
    asked |= {tuple(sorted(pair)) for pair in combinations(popular, 2)}
    rows = audiences.film_set_audience(spark, sf01, spark.createDataFrame([(list(s),) for s in asked], "itemset array<bigint>")).collect()
    assert {tuple(r.itemset) for r in rows} == asked and len(rows) == len(asked)
    for r in rows:
        own = [holders[film] for film in r.itemset]
        any_of, all_of = len(set.union(*own)), len(set.intersection(*own))
        assert abs(r.est_any - any_of) <= 0.05 * any_of and abs(r.est_all - all_of) <= 0.05 * any_of


def test_sets_asked_by_hand(spark, tiny):
    """Male viewers 1 to 3 rated films 2 and 10, viewer 4 films 2, 7 and 100; film 5 has no raters."""
    asked = spark.createDataFrame([([10, 2],), ([2, 10, 2],), ([5],), ([2, 5],), ([7, 10],), ([],), (None,)], "itemset array<bigint>")
    assert rows_of(audiences.film_set_audience(spark, tiny, asked)) == [((2, 5), 4.0, 0.0), ((2, 10), 4.0, 3.0), ((5,), 0.0, 0.0), ((7, 10), 4.0, 0.0)]


def test_popular_films_keep_a_share_of_viewers(spark, tmp_path, monkeypatch):
    """Films 1 and 2 have 3000 and 2000 viewers, 1000 of them in common; about 512 to 1024 are kept."""
    monkeypatch.setattr(audiences, "LOG_ENTRIES", 9)
    ratings = [rating(u, 1) for u in range(3000)] + [rating(u, 2) for u in range(2000, 4000)] + [rating(u, 3) for u in range(50)]
    folder = write_tables(spark, str(tmp_path), viewers=[viewer(u, "M") for u in range(4000)], ratings=ratings)
    summaries = audiences.audience_summaries(spark, folder)
    assert {r.movie_id: r.halvings for r in summaries.collect()} == {1: 2, 2: 1, 3: 0}
    asked = spark.createDataFrame([([1, 2],), ([1, 3],), ([3],)], "itemset array<bigint>")
    got = {tuple(r.itemset): (r.est_any, r.est_all) for r in audiences.audience_of_sets(summaries, asked).collect()}
    assert got[3,] == (50, 50)
    assert abs(got[1, 2][0] - 4000) < 400 and abs(got[1, 2][1] - 1000) < 400 and abs(got[1, 3][0] - 3000) < 300 and got[1, 3][1] < 150


def test_breakdown_counts_each_viewer_once(spark, odd):
    traits, raters = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{odd}/viewers.parquet").collect():
        traits[r.user_id].add((r.gender, r.age, r.occupation))
    for r in spark.read.parquet(f"{odd}/ratings.parquet").where("movie_id is not null").select("user_id", "movie_id").distinct().collect():
        for own in traits[r.user_id]:
            for n in range(4):
                for level in combinations(range(3), n):
                    values = tuple(own[i] if i in level else None for i in range(3))
                    raters[r.movie_id, ",".join(audiences.TRAITS[i] for i in level), *values].add(r.user_id)
    rows = audiences.movie_audience_breakdown(spark, odd).collect()
    found = {(r.movie_id, r.level, r.gender, r.age, r.occupation): r.est_viewers for r in rows}
    assert len(rows) == len(found) and found.keys() == raters.keys()
    assert all(abs(found[key] - len(users)) <= 0.05 * len(users) for key, users in raters.items())

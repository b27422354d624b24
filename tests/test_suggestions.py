"""Film suggestions against brute force, and against a plain popularity list."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from conftest import rating, rows_of, write_tables

from basketmine.operators import suggestions
from basketmine.plans import histories


def by_brute_force(baskets, n):
    held = Counter(i for own in baskets.values() for i in own)
    both = Counter((i, j) for own in baskets.values() for i in own for j in own if i != j)
    votes = {}
    for i in held:
        strongest = sorted((j for j in held if both[i, j] >= suggestions.LEAST_TOGETHER), key=lambda j: (-both[i, j], j))[: suggestions.VOTES]
        votes[i] = {j: both[i, j] / (held[i] + suggestions.PRIOR) for j in strongest}
    out = {}
    for b, own in baskets.items():
        general = sum(suggestions.PRIOR / (held[i] + suggestions.PRIOR) for i in own)
        score = {j: (sum(votes[i].get(j, 0) for i in own) + general * held[j] / len(baskets)) / len(own) for j in held.keys() - own}
        out[b] = sorted(score.values(), reverse=True)[:n], score
    return out


@pytest.mark.parametrize("votes", [suggestions.VOTES, 2])
def test_suggestions_equal_brute_force(spark, monkeypatch, votes):
    monkeypatch.setattr(suggestions, "VOTES", votes)
    rng = random.Random(2)
    baskets = {b: {i for i in range(15) if rng.random() < (0.7 if i % 3 == b % 3 else 0.15)} | {b % 15} for b in range(40)}
    baskets |= {40: set(range(15)), 41: set(range(13))}
    m = spark.createDataFrame([(b, i) for b, own in baskets.items() for i in own], "basket_id bigint, item bigint")
    found = defaultdict(list)
    for b, rank, item, score in rows_of(suggestions.suggest(m, 4)):
        found[b].append((rank, item, score))
    assert 40 not in found and len(found[41]) == 2
    for b, (best, score) in by_brute_force(baskets, 4).items():
        assert [rank for rank, _, _ in found[b]] == list(range(1, len(best) + 1))
        assert [s for _, _, s in found[b]] == pytest.approx(best, abs=1e-7)
        assert [score[item] for _, item, _ in found[b]] == pytest.approx(best, abs=1e-7)


def test_suggestions_beat_the_popularity_list(spark, sf01):
    known, later = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{sf01}/ratings.parquet").where("movie_id is not null and rated_at is not null").collect():
        (known if r.rated_at.year < 2026 else later)[r.user_id].add(r.movie_id)
    held = Counter(f for films in known.values() for f in films)
    popular = sorted(held, key=lambda f: (-held[f], f))
    found = defaultdict(list)
    for user, _, film, score in rows_of(histories.movie_recommendations(spark, sf01)):
        found[user].append(film)
        assert film in held and film not in known[user]
    assert all(len(set(found[u])) == min(10, len(held.keys() - films)) for u, films in known.items())
    hits = sum(f in later[u] for u, films in found.items() for f in films)
    plain = sum(f in later[u] for u, films in known.items() for f in [f for f in popular if f not in films][:10])
    assert hits > plain


def test_nothing_known_before_the_cutoff(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), ratings=[rating(1, None), rating(1, 2, 3, None, histories.CUTOFF), rating(2, 3)])
    assert histories.movie_recommendations(spark, folder).count() == 0

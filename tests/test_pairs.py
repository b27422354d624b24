"""Pairs chosen block by block, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import rows_of

from basketmine.operators import pairs


@pytest.fixture(scope="module")
def baskets() -> dict[int, set[int]]:
    rng = random.Random(6)
    return {b: set(rng.sample(range(40), rng.randrange(1, 9))) for b in range(80)} | {-7: set(range(40))}


@pytest.mark.parametrize("block_items", [8192, 9])
def test_best_pairs_of_each_item(spark, monkeypatch, baskets, block_items):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(pairs, "BUNDLE", 50)
    m = spark.createDataFrame([(b, i) for b, own in baskets.items() for i in own], "basket_id bigint, item bigint")
    choose = pairs.best_of_each(3, lambda support, held, other_held: support / (held + other_held - support))
    found = defaultdict(list)
    rows = rows_of(pairs.chosen_pairs(m, choose, both_ways=True))
    for item, other, held, other_held, support, score in rows:
        found[item].append((-score, other, held, other_held, support))
    held = Counter(i for own in baskets.values() for i in own)
    both = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    for i in held:
        best = []
        for j in held.keys() - {i}:
            n = both[min(i, j), max(i, j)]
            best.append((-n / (held[i] + held[j] - n), j, held[i], held[j], n))
        assert sorted(found[i])[:3] == sorted(best)[:3]
    # Only the best pairs of each two blocks become rows, not all pairs that baskets hold.
    assert len(rows) <= 3 * len(held) * -(-len(held) // block_items)


@pytest.mark.parametrize("block_items", [8192, 9])
def test_every_pair_is_seen_once(spark, monkeypatch, baskets, block_items):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", block_items)
    m = spark.createDataFrame([(b, i) for b, own in baskets.items() for i in own], "basket_id bigint, item bigint")

    def together(support, held, other_held):
        row, column = support.nonzero()
        return row, column, support[row, column].astype(float)

    found = [(min(r.item, r.other), max(r.item, r.other), r.support) for r in pairs.chosen_pairs(m, together).collect()]
    both = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    assert sorted(found) == sorted((*pair, n) for pair, n in both.items())

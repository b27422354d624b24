"""Groups of near copies and connected components against brute force."""

from __future__ import annotations

import random

import pytest
from odd_texts import documents, odd_texts, sentence, words

from basketmine.llm import near_copies
from basketmine.llm.components import components
from basketmine.llm.near_copies import keep_one_of_each, near_copy_groups


def shingle_set(text, width):
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not own:
        return frozenset()
    return frozenset(tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1)))


def reachable(links, ids):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def groups_by_hand(rows, width, percent):
    sets = [(i, shingle_set(t, width)) for i, t in rows]
    links = [
        (a, b) for n, (a, s) in enumerate(sets) for b, t in sets[:n]
        if s and t and 100 * len(s & t) >= percent * len(s | t)
    ]
    label = reachable(links, [i for i, _ in rows])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets}


def near_texts(seed):
    rng = random.Random(seed)
    texts = odd_texts(seed) + ["A b", "a B", "word", "WORD"]
    for size, edits in ((1, 0), (2, 4), (5, 3), (12, 8), (40, 6)):
        base = sentence(rng, 150).split(" ")
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts += [" ".join(copy)] * rng.choice([1, 1, 2])
    return texts


@pytest.mark.parametrize("width,limits", [(2, (500, 4000)), (2, (20, 7)), (5, (500, 4000))])
def test_groups_equal_brute_force(spark, width, limits):
    texts = near_texts(width)
    ids = list(range(len(texts)))
    random.Random(2).shuffle(ids)
    got = near_copy_groups(documents(spark, texts, doc_id=ids), width, region_texts=limits[0], block_texts=limits[1])
    want = groups_by_hand(list(zip(ids, texts, strict=True)), width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == want


def test_no_task_holds_more_than_two_blocks(spark, monkeypatch):
    """Texts that share a template are candidates of each other, but few are near copies."""
    rng = random.Random(6)
    template = [f"t{n}" for n in range(150)]
    texts = [" ".join(template + [f"own{rng.randrange(900)}" for _ in range(50)]) for _ in range(400)]
    texts += [text + " more" for text in texts[::20]]
    settle = near_copies._settle

    def watched(width, percent):
        inner = settle(width, percent)

        def run(table):
            # Blocks are dealt by a hash, so some are larger than 40.
            if table.num_rows > 2 * 65:
                raise ValueError(f"{table.num_rows} texts in one task")
            return inner(table)

        return run

    monkeypatch.setattr(near_copies, "_settle", watched)
    got = near_copy_groups(documents(spark, texts), region_texts=50, block_texts=40).collect()
    want = groups_by_hand(list(enumerate(texts)), 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_one_of_each_group_stays(spark):
    text = sentence(random.Random(1), 50)
    docs = documents(spark, [text, text + " more", "other text entirely", None, None, text], doc_id=[4, 2, 3, 7, None, None])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, 2, 3, 7]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    want = reachable(links, {i for link in links for i in link})
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: c for i, c in want.items() if i in got} and all(a == b for a, b in links if a not in got)


def test_pairs_are_found_in_a_crowd(spark):
    """All texts share a third of their words, so their regions are crowded; each has one near copy."""
    rng = random.Random(9)
    shared = [f"s{n}" for n in range(70)]
    texts = []
    for n in range(600):
        own = [f"w{n}x{m}" for m in range(60)]
        texts.append(" ".join(shared + own))
        own[rng.randrange(60)] = "other"
        texts.append(" ".join(shared + own))
    got = near_copy_groups(documents(spark, texts), region_texts=16)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(len(texts))}

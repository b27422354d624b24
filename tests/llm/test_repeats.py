"""Removal of repeated passages and byte strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from odd_texts import documents, odd_texts, sentence, words

from basketmine.llm.passages import cut_repeated_passages
from basketmine.llm.repeats import cut_repeated_bytes


def sharing_texts(seed: int) -> list[str | None]:
    """Texts that share passages of many lengths, exact and near copies, and repeats within one text."""
    rng = random.Random(seed)
    common = [sentence(rng, n) for n in (11, 12, 13, 14, 15, 20, 40)]
    texts = odd_texts(seed)
    for _ in range(60):
        parts = [sentence(rng, rng.randint(0, 30)) for _ in range(3)]
        texts.append(" ".join([parts[0], rng.choice(common), parts[1], rng.choice(common), parts[2]]))
    copy = sentence(rng, 90)
    changed = copy.split(" ")
    changed[40] = "changed"
    return texts + [copy, copy, " ".join(changed), copy + "\n" + copy, "x" * 500, "xy" * 300]


def passages_by_hand(rows, width):
    first: dict[tuple, int] = {}
    for i, text in rows:
        own = words(text)
        for p in range(len(own) - width + 1):
            key = tuple(own[p : p + width])
            first[key] = min(i, first.get(key, i))
    for i, text in rows:
        own = words(text)
        gone = {q for p in range(len(own) - width + 1) if first[tuple(own[p : p + width])] < i for q in range(p, p + width)}
        yield i, " ".join(w for p, w in enumerate(own) if p not in gone), len(own), len(gone)


@pytest.mark.parametrize("width", [13, 17])
def test_passages_equal_brute_force(spark, width):
    texts = sharing_texts(width)
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    ids[5] = ids[-3]
    docs = documents(spark, texts, doc_id=ids)
    got = [(r.doc_id, r.text or "", r.n_words, r.n_removed) for r in cut_repeated_passages(docs, width, joined=True, counted=True).collect()]
    want = list(passages_by_hand(list(zip(ids, texts, strict=True)), width))
    assert sorted(got) == sorted(want)
    assert sum(w[3] for w in want) > 300


def test_passages_are_cut_in_place(spark):
    shared = " ".join(f"s{i}" for i in range(13))
    docs = documents(spark, [f"one\n{shared} two", f"three\n\n{shared} \n four  five", None, shared])
    rows = {r.doc_id: r for r in cut_repeated_passages(docs).collect()}
    assert [rows[i].text for i in range(4)] == [f"one\n{shared} two", "three\n\nfour  five", None, ""]
    assert rows[0].kept is True and rows[0].lang == "en"
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def bytes_by_hand(rows, width):
    data = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(d[p : p + width] for _, d in data for p in range(len(d) - width + 1))
    for i, d in data:
        gone = [False] * len(d)
        for p in range(len(d) - width + 1):
            if seen[d[p : p + width]] > 1:
                gone[p : p + width] = [True] * width
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        yield i, len(d), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("width,picked", [(200, 80), (31, 8), (64, 60)])
def test_bytes_equal_brute_force(spark, width, picked):
    rows = list(enumerate(t if t is None else t[:6000] for t in sharing_texts(width)))
    docs = documents(spark, [t for _, t in rows])
    got = [(r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(docs, width, picked).collect()]
    want = list(bytes_by_hand(rows, width))
    assert sorted(got) == sorted(want)
    assert sum(w[1] - len(w[3]) for w in want) > 1000
    assert cut_repeated_bytes(docs.limit(0)).count() == 0

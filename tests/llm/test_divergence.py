"""Divergence of sources against a plain count, with small shards and blocks as well."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import documents, odd_texts

from basketmine.llm import divergence
from basketmine.llm.perfect_hash import PerfectHash, string_hashes

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    """``rows`` of lang, source, text; the result by lang, source, part and item."""
    rows = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    held, count = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in rows:
        held[lang].update(set(terms))
        count[lang, source].update(terms)
        count[lang, None].update(terms)
    share = {}
    for (lang, source), own in count.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        total = sum(own[t] for t in kept)
        share[lang, source] = {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}
    out = {}
    for lang, source in share:
        if source is None:
            continue
        p, whole = share[lang, source], share[lang, None]
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in p), o.encode()) for (la, o), q in share.items() if la == lang and o not in (None, source)]
        terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in p if count[lang, source][t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
            for rank, (value, item) in enumerate(found, 1):
                out[lang, source, part, item.decode()] = (-value, rank)
    return out


@pytest.mark.parametrize("sizes", [{}, {"SHARD_TERMS": 50, "FREQUENT_TERMS": 300, "COUNTERS": 100, "BLOCK_SOURCES": 2}])
def test_divergence_equals_plain_count(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(7)
    rows = []
    for i in range(600):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["web", "Buch", "é", None, "wiki"])
        words = [f"{source or 'x'}{rng.randrange(9)}" if rng.random() < 0.2 else "".join(rng.choice("abÉß") for _ in range(rng.randrange(1, 6))) for _ in range(60)]
        rows.append((lang, source, " ".join(words).upper() if i % 7 == 0 else "-".join(words)))
    rows += [("en", "no words", "123"), ("xx", "a", "alone"), ("xx", "b", None), ("yy", "only", "")]
    rows += [("odd", "s", t) for t in odd_texts()[:-1]] * 2
    langs, sources, texts = zip(*rows, strict=True)
    docs = documents(spark, texts, lang=langs, source=sources)
    found = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in divergence.source_divergence(docs).collect()}
    assert found == expected(rows)


def test_no_documents(spark):
    assert divergence.source_divergence(documents(spark, ["a"]).limit(0)).count() == 0


def test_perfect_hash_numbers_its_keys_and_no_others():
    for n in (0, 1, 2, 63, 5000):
        keys = pa.array([f"wört{i}" for i in range(n)], pa.string())
        asked = pa.array([f"wört{i}" for i in range(n + 99)])
        numbers = PerfectHash.build(keys).numbers(asked, string_hashes(asked))
        assert sorted(numbers[:n]) == list(range(n)) and (numbers[n:] == -1).all()


def test_perfect_hash_with_equal_hashes(monkeypatch):
    from basketmine.llm import perfect_hash

    monkeypatch.setattr(perfect_hash, "string_hashes", lambda strings: np.arange(len(strings), dtype=np.uint64) // np.uint64(2))
    keys = pa.array(["a", "b", "c", "d", "e"])
    numbers = PerfectHash.build(keys).numbers(keys, perfect_hash.string_hashes(keys))
    assert sorted(numbers) == [0, 1, 2, 3, 4]

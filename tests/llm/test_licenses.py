"""Licence scans against a search with regular expressions, and edited notices."""

from __future__ import annotations

import random
import re

from odd_texts import documents, odd_texts, sentence

from basketmine.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text):
    own = WORD.findall(lower(text))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        at = [i for i in range(len(own)) if own[i : i + len(phrase)] == phrase]
        places += at
        labels |= {label} if at else set()
    return len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    pieces = ["Released UNDER the MIT License.", "apache license, version 2.0", "CC BY-NC 4.0", "cc by", "under the mit", "License", "\n", "É"]
    texts = odd_texts() + ["under the mit", "license", "cc by nc cc by nc", "under the MİT license"]
    texts += [" ".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += [sentence(rng, 20_000) + " cc-by-nc " + sentence(rng, 9)]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_notices_are_found_in_place(spark):
    rng = random.Random(3)
    whole = [f"{sentence(rng, 50)} {text} {sentence(rng, 50)}" for _, _, text in NOTICES]
    edited = []
    for _, key, text in NOTICES:
        words = text.split()
        free = [i for i, w in enumerate(words) if not set(WORD.findall(w.lower())) & set(key.split())]
        for i in sorted(rng.sample(free, len(free) // 6), reverse=True):
            words[i : i + 1] = rng.choice([[], ["changed"], [words[i], "more"]])
        edited.append(" ".join(words))
    # Words of a notice in any order, and its key phrase without the rest, are no notice.
    mixed = [" ".join(rng.sample(text.split() * 2, 2 * len(text.split()))) for _, _, text in NOTICES[:4]]
    alone = [key for _, key, _ in NOTICES[:4]]
    rows = scan_licenses(documents(spark, whole + edited + mixed + alone)).orderBy("doc_id").collect()
    for i, (label, _, _) in enumerate(NOTICES * 2):
        assert label in rows[i].labels.split(","), (i, rows[i])
    assert all(r.labels == "" for r in rows[2 * len(NOTICES) :])

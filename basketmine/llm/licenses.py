"""Which licences documents are under, from the wording of their notices.

The words of all known notices form a positional index: word to notice and place.
How rare each of these words is follows from all documents.  In every document the
rarest words of each notice are looked up; where they stand at the distances they
have in the notice, it is a candidate, and its key phrase has to stand there too.
Phrases that name a licence by themselves are found exactly, wherever their rarest
word has the others around it.

Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased.

Defined results: a null text is empty; a text without words or notices has empty
labels and score 0; repeated rows are judged alike; an empty table gives an empty
table; further columns are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.text import Words, lowered, read_table, slices

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual notices: the licence, a phrase that must be there, the wording.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
     "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("isc", "with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
    ("apache-2", "in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3", "gnu general public license",
     "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "either version 3 of the license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation, either version 3 of the License"),
    ("gpl-2", "gnu general public license",
     "licensed under the GNU General Public License, version 2"),
    ("gpl-2", "either version 2 of the license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation; either version 2 of the License"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl-3", "gnu affero general public license",
     "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl-2", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "creative commons attribution 4 0 international",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "creative commons attribution sharealike",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "creative commons attribution noncommercial",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unlicense", "released into the public domain",
     "This is free and unencumbered software released into the public domain"),
]

# The rarest words of a notice that are looked up, the share of them that must be in
# place, and how far words may be moved by edits.
RAREST, IN_PLACE, MOVED = 12, 0.6, 8

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

RESULT = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


def notice_words(text: str) -> list[str]:
    data = lowered(np.frombuffer(text.encode(), np.uint8))
    return Words(data, np.array([0, len(data)]), _IN_WORD[data]).strings(data).to_pylist()


class NoticeIndex:
    """Places of words in notices and phrases; ``documents_with`` says in how many of
    ``documents`` each word of ``vocabulary`` occurs."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, str]]):
        self.phrases = [notice_words(p) for p in phrases] + [notice_words(key) for _, key, _ in notices]
        self.phrase_labels = list(phrases.values())
        self.labels = [label for label, _, _ in notices]
        self.notices = [notice_words(text) for _, _, text in notices]
        self.vocabulary = sorted({w for words in (*self.phrases, *self.notices) for w in words})
        self.number = {w: i for i, w in enumerate(self.vocabulary)}

    def weigh(self, documents_with: dict[int, int], documents: int) -> None:
        """Choose the words to look up, now that their rarity is known."""
        rarity = {w: math.log((1 + documents) / (1 + documents_with.get(i, 0))) for w, i in self.number.items()}
        # Of each phrase, its words and the place of the rarest one.
        self.exact = [
            (np.array([self.number[w] for w in words]), max(range(len(words)), key=lambda i: rarity[words[i]]))
            for words in self.phrases
        ]
        postings: dict[int, list[tuple[int, int]]] = {}
        self.looked_up = []
        for notice, words in enumerate(self.notices):
            rarest = sorted(set(words), key=lambda w: (-rarity[w], w))[:RAREST]
            self.looked_up.append(len(rarest))
            for word in rarest:
                postings.setdefault(self.number[word], []).extend((notice, i) for i, w in enumerate(words) if w == word)
        lengths = np.array([len(postings.get(i, ())) for i in range(len(self.vocabulary))])
        self.posting_counts, self.posting_starts = lengths, np.cumsum(lengths) - lengths
        flat = [p for i in sorted(postings) for p in postings[i]]
        self.posting_notice, self.posting_place = np.array(flat, np.int64).reshape(-1, 2).T


def _numbers(data: np.ndarray, offsets: np.ndarray, index: NoticeIndex) -> tuple[Words, np.ndarray]:
    """The words of a slice, and the number of each in the vocabulary or -1."""
    data = lowered(data)
    words = Words(data, offsets, _IN_WORD[data])
    found = pc.index_in(words.strings(data), value_set=pa.array(index.vocabulary))
    return words, np.asarray(pc.fill_null(found, -1))


def _phrase_places(numbers: np.ndarray, document: np.ndarray, positions: dict[int, np.ndarray], phrase: np.ndarray, rarest: int) -> np.ndarray:
    """Where all words of a phrase stand one after another in one document."""
    at = positions.get(int(phrase[rarest]), np.zeros(0, np.int64)) - rarest
    at = at[(at >= 0) & (at + len(phrase) <= len(numbers))]
    for i, number in enumerate(phrase):
        at = at[numbers[at + i] == number]
    return at[document[at] == document[at + len(phrase) - 1]]


def _notices_in_place(
    index: NoticeIndex, words: Words, numbers: np.ndarray, document: np.ndarray, keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, notice, share`` of notices whose rare words are in place around their key phrase."""
    known = np.flatnonzero(numbers >= 0)
    known = known[index.posting_counts[numbers[known]] > 0]
    copies = index.posting_counts[numbers[known]]
    at = np.repeat(known, copies)
    posting = np.repeat(index.posting_starts[numbers[known]] - (np.cumsum(copies) - copies), copies) + np.arange(len(at))
    notice, place = index.posting_notice[posting], index.posting_place[posting]
    # The notice would begin here.  Two rows of bins that overlap by half keep
    # words together that edits have moved.
    begin = at - place
    found = []
    for shift in (0, MOVED):
        box = (begin + shift) // (2 * MOVED)
        votes = np.unique(np.stack([document[at], notice, box, numbers[at]]), axis=1)[:3]
        candidates, count = np.unique(votes, axis=1, return_counts=True)
        share = count / np.array(index.looked_up)[candidates[1]]
        likely = share >= IN_PLACE
        doc, own, box = candidates[:, likely]
        low = np.maximum(box * 2 * MOVED - shift - MOVED, words.first[doc])
        length = np.array([len(n) for n in index.notices])[own]
        high = np.minimum((box + 1) * 2 * MOVED - shift + length + MOVED, words.first[doc + 1])
        confirmed = np.zeros(len(doc), bool)
        for i in np.unique(own):
            mine = own == i
            confirmed[mine] = np.searchsorted(keys[i], high[mine]) > np.searchsorted(keys[i], low[mine])
        found.append((doc[confirmed], own[confirmed], share[likely][confirmed]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _scan_slice(data: np.ndarray, offsets: np.ndarray, index: NoticeIndex) -> dict[str, list]:
    words, numbers = _numbers(data, offsets, index)
    document, n = words.documents(), len(offsets) - 1
    wanted = np.unique([phrase[rarest] for phrase, rarest in index.exact])
    at = np.flatnonzero(np.isin(numbers, wanted))
    positions = {int(w): at[numbers[at] == w] for w in wanted}
    places = [_phrase_places(numbers, document, positions, phrase, rarest) for phrase, rarest in index.exact]
    base, keys = places[: len(index.phrase_labels)], places[len(index.phrase_labels) :]

    base_labels: list[set[str]] = [set() for _ in range(n)]
    for label, starts in zip(index.phrase_labels, base, strict=True):
        for doc in np.unique(document[starts]).tolist():
            base_labels[doc].add(label)
    labels = [set(own) for own in base_labels]
    score = np.array([1.0 if own else 0.0 for own in base_labels])
    for doc, notice, share in zip(*(column.tolist() for column in _notices_in_place(index, words, numbers, document, keys)), strict=True):
        labels[doc].add(index.labels[notice])
        score[doc] = max(score[doc], share)

    starts = np.sort(np.concatenate(base)) if base else np.zeros(0, np.int64)
    low, high = np.searchsorted(starts, words.first[:-1]), np.searchsorted(starts, words.first[1:])
    some, none = high > low, high == low
    first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
    first[some] = starts[low[some]] - words.first[:-1][some]
    last[some] = starts[high[some] - 1] - words.first[:-1][some]
    return {
        "n_words": pa.array(words.counts.astype(np.int64)),
        "n_base": pa.array(high - low),
        "first_word": pa.array(first, mask=none),
        "last_word": pa.array(last, mask=none),
        "base_labels": pa.array([",".join(sorted(own)) for own in base_labels]),
        "labels": pa.array([",".join(sorted(own)) for own in labels]),
        "score": pa.array(score),
    }


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES
) -> DataFrame:
    """Per document its words, the places of ``phrases`` (their number, the first and
    the last), the labels these give, all labels including those of ``notices``, and
    the largest share of a notice's rare words that was in place."""
    index = NoticeIndex(phrases, notices)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, documents = len(index.vocabulary), 0
        seen = np.zeros(size, np.int64)
        for batch in batches:
            documents += len(batch)
            for _, _, data, offsets in slices(batch.column(0)):
                words, numbers = _numbers(data, offsets, index)
                known = numbers >= 0
                seen += np.bincount(np.unique(words.documents()[known] * size + numbers[known]) % size, minlength=size)
        rows = {"word": np.arange(-1, size), "documents": np.append(documents, seen)}
        yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in rows.items()})

    # One row for each word of the notices.
    counted = texts.select("text").mapInArrow(count, "word bigint, documents bigint").groupBy("word").agg(F.sum("documents").alias("documents"))
    documents_with = {r["word"]: r["documents"] for r in counted.collect()}
    index.weigh(documents_with, documents_with.get(-1, 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                columns = {"doc_id": batch.column(0).slice(lo, hi - lo), **_scan_slice(data, offsets, index)}
                yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(scan, RESULT)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every text of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))

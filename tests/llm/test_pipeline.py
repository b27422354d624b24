"""The whole pipeline on a small made-up corpus: each stage's decision takes effect."""

from __future__ import annotations

import random

from odd_texts import documents, odd_texts, sentence

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    passage = sentence(rng, 60)
    clean = [sentence(rng, 150) for _ in range(40)]
    texts = [
        *clean,
        clean[0],  # a copy
        clean[1] + " more",  # a near copy
        f"{sentence(rng, 100)} {passage}",
        f"{sentence(rng, 100)} {passage}",
        "12 34 56 " * 30,  # no letter
        "too short",
        sentence(rng, 9000),
        *odd_texts()[:-1],
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    language, quality, copies, passages = kept
    assert 44 not in language and 45 in language
    assert 45 not in quality and set(range(44)) <= set(quality)
    assert len({0, 40} & set(copies)) == 1 and len({1, 41} & set(copies)) == 1
    assert passage in passages[42] and passage not in passages[43]
    assert set(passages) == set(copies)

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(passages)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 4096


def test_empty_corpus(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

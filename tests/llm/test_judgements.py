"""Quality rules, languages, conversations and vector search."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from odd_texts import documents, odd_texts, sentence, words
from pyspark.sql import functions as F

from basketmine.llm import chat, language, neighbours, quality


def base_measures(text):
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    seen = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    covered = {j for i in range(len(own) - 7) if seen[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return [len(own), sum(map(len, own)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)]


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(3)
    passage = sentence(rng, 12)
    texts = odd_texts() + [f"{passage} middle {passage}", passage + "\n" + passage, None]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = base_measures(text)
        assert [rows[i][m] for m in quality.MEASURES] == want
        assert rows[i].base_failed == (want[0] < 20 or 100 * want[5] > 30 * want[0])
        assert not (rows[i].base_failed and rows[i].kept)


def test_cutoffs_follow_language_and_source(spark):
    rng = random.Random(4)
    plain = [sentence(rng, 200) for _ in range(250)]
    code = [" ".join(f"w{rng.randrange(999)} # $" for _ in range(100)) for _ in range(250)]
    texts, sources = plain + code + [code[0]], ["prose"] * 250 + [None] * 250 + ["prose"]
    docs = documents(spark, texts, source=sources)
    rejected = {r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()}
    assert rejected == {500}
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns and kept.count() == 500
    assert quality.keep_good_texts(docs.limit(0)).count() == 0


def test_few_texts_of_a_source_count(spark):
    """Thirty texts full of symbols are usual in their source, and outliers elsewhere."""
    rng = random.Random(6)
    plain = [sentence(rng, 200) for _ in range(300)]
    code = [" ".join(f"w{rng.randrange(999)} # $" for _ in range(100)) for _ in range(31)]
    docs = documents(spark, plain + code, source=["prose"] * 300 + ["code"] * 30 + ["prose"])
    assert {r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()} == {330}


def test_very_long_texts_are_counted_piece_by_piece(monkeypatch):
    text = sentence(random.Random(1), 2000)
    whole = language._bucket_counts([text])
    monkeypatch.setattr(language, "CHUNK_CHARS", 700)
    assert (language._bucket_counts([text]) == whole).all()


def test_repetition_is_judged_by_what_others_repeat(spark):
    rng = random.Random(8)

    def repeating(n):
        passage = sentence(rng, n).replace("\n", " ")
        return f"{passage} {sentence(rng, 200 - 2 * n)} {passage}"

    plain = [sentence(rng, 200) for _ in range(300)]
    mixed = [repeating(20) if i % 10 == 0 else sentence(rng, 200) for i in range(300)]
    lines = [sentence(rng, 30).replace("\n", " ") for _ in range(8)]
    # 28% of the words come twice, or 3 of 12 lines repeat an earlier one.
    texts = plain + mixed + [repeating(28), repeating(28), "\n".join([*lines, "a", "a", "a", "a"])]
    docs = documents(spark, texts, lang=["en"] * 300 + ["de"] * 300 + ["en", "de", "en"])
    rows = quality.quality_verdicts(docs).where("not kept").collect()
    assert {r.doc_id for r in rows} == {600, 602} and not any(r.base_failed for r in rows)


def test_languages_on_held_out_texts(spark, sf01):
    rows = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    counts = rows.where("held_out and lang is not null and lang_pred <> 'und'").selectExpr("avg(int(lang = lang_pred)) a", "count(*) n").first()
    assert counts.n > 150 and counts.a > 0.97


def test_languages_of_odd_texts(spark):
    texts = odd_texts()
    langs = [None, "xx", *["en"] * (len(texts) - 2)]
    docs = documents(spark, texts, lang=langs)
    model = language.train(docs)
    rows = {r.doc_id: r for r in language.with_language(docs, model, "text", "lang_pred", "score").collect()}
    for i, text in enumerate(texts):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= rows[i].score <= 1


def test_missing_languages_are_named(spark):
    rng = random.Random(9)
    english = [" ".join(rng.choices("the of and with house there which".split(), k=30)) for _ in range(40)]
    german = [" ".join(rng.choices("der und nicht mit haus dort welche".split(), k=30)) for _ in range(40)]
    texts = english + german + [english[0], german[0], german[1], "12 34", None]
    langs = ["en"] * 40 + ["de"] * 40 + [None, None, "en", None, "en"]
    docs = documents(spark, texts, lang=langs)
    named = language.name_missing_languages(docs)
    assert named.columns == docs.columns
    assert {r.doc_id: r.lang for r in named.collect()} == dict(enumerate(langs[:80] + ["en", "de", "en"]))
    unlabelled = language.name_missing_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.doc_id, r.lang) for r in unlabelled.collect()} == {(i, None) for i in range(83)}


# Made-up chat turns that hold control strings and their escaped forms.
SAID = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> \\<s> [\\INST]", "", None, "<<s>>", "a\nb</s", "é🙂"]


def test_conversations_read_back(spark):
    rows = [(c, t, role, SAID[(c + t) % len(SAID)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", "assistant"][c % 3 :])]
    rows += [(99, 0, None, "x"), (99, 1, "odd role\n&", "y"), (99, 1, "odd role\n&", "y"), (None, 0, "user", "z")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert len(got) == 11
    for conv, r in got.items():
        turns = [x for x in rows if x[0] == conv]
        told = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_layouts_become_the_same_turns(spark):
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a"}', '{"completion": "a", "prompt": "q"}',
        '{"instruction": "q", "output": "a"}', '{"instruction": "q", "input": "", "output": "a"}',
        '{"messages": []}', '{"unknown": 1}',
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id int, json string").selectExpr("id", "parse_json(json) record")
    rows = chat.format_turns(chat.canonical_turns(df, "record")).orderBy("id").collect()
    assert {r.formatted for r in rows[:6]} == {"<s>user\nq</s><s>assistant\na</s>"}
    assert rows[6].formatted == "" and rows[6].loss_spans == [] and rows[7].formatted is None


@pytest.mark.parametrize("blocks", [{}, {"BLOCK_VECTORS": 30, "BLOCK_QUERIES": 3}])
def test_neighbours_equal_brute_force(spark, monkeypatch, blocks):
    for name, value in blocks.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(5)
    v = rng.normal(size=(700, 8)).round(1)
    v[300:420] = v[3]
    odd = [None, [None] * 8, [float("nan")] * 8, [1.0], [float("inf")] * 8, []]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(900 + i, x, None) for i, x in enumerate(odd)]
    vectors = neighbours.quantized(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score int"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5, pivots=16).collect()}
    whole = np.floor(256 * v.astype(np.float32).astype(float))
    want = {}
    for q in range(0, 700, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert got == want


def test_few_or_no_neighbours(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (50, [3.0, 1.0])], "vec_id bigint, v array<double>")
    assert neighbours.nearest_neighbours(vectors, vectors, 5).count() == 2
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors, 5).count() == 0

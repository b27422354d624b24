"""Tables may have columns named like those that the text operators add on the way."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketmine.llm import chat, near_copies, packing, quality


def test_quality_and_near_copies_leave_other_columns_alone(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, "en", "a", text, 7, "x", "y", 9), (2, "en", "a", text, 7, "x", "y", 9), (3, "en", "a", "too short", 7, "x", "y", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string, fences int, fence_lang string, fence_source string, gone_id int")
    good = quality.keep_good_texts(docs)
    assert good.columns == docs.columns and sorted(tuple(r) for r in good.collect()) == rows[:2]
    assert [tuple(r) for r in near_copies.keep_one_of_each(good).collect()] == rows[:1]


def test_packing_leaves_other_columns_alone(spark):
    rows = [(i, 3, 1, 2, 3, 4) for i in range(5)]
    pieces = spark.createDataFrame(rows, "id bigint, length bigint, parts int, of_length int, in_length int, in_part int")
    packed = packing.pack(pieces, ["id"], capacity=6).collect()
    assert sorted(tuple(r)[:6] for r in packed) == rows
    assert len({(r.sequence_id, r.offset) for r in packed}) == 5 and len({r.sequence_id for r in packed}) == 3


def test_chat_leaves_other_columns_alone(spark):
    # A made-up turn.
    record = F.parse_json(F.lit('{"messages": [{"role": "user", "content": "hello"}]}'))
    plain = spark.range(1).select("id", record.alias("record"))
    named = plain.withColumns({"r": F.lit("own"), "parts": F.lit("kept")})
    want, got = (chat.format_turns(chat.canonical_turns(df, "record")).drop("record").first() for df in (plain, named))
    assert (got.r, got.parts, got.formatted, got.turns) == ("own", "kept", want.formatted, want.turns)
    short = plain.withColumnRenamed("record", "r")
    assert chat.format_turns(chat.canonical_turns(short, "r")).drop("r").first().formatted == want.formatted

"""Parsing of delivered ``::`` lines: every line parsed or quarantined once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketmine.functions.fields import trim_blanks
from basketmine.sources import lines as L

T0 = dt.datetime(2026, 8, 1)

# made up for the test: rating lines with every kind of damage
RATING_LINES = [
    (1, "12::26::3::1780000000"),
    (2, "12::26::3::1780000000\r"),
    (3, " 12 :: 26 ::4:: 1780000000 "),
    (4, "12\t26\t3\t1780000000"),
    (5, "x::26"),
    (6, "12::x::3"),
    (7, "12"),
    (8, ""),
    (9, "12::"),
    (10, "-12::26::five::1780000000"),
    (11, "12::26::3::1780000000::extra"),
    (12, "99999999999999999999::26::3::1"),
    (13, "12::４０::3::1780000000"),
    (14, "12::26::3::99999999999"),
    (15, "12::26::2147483648::1780000000"),
    (16, "12::26::3::1780000000\r\r"),
    (17, "UserID::MovieID::Rating::Timestamp"),
    (18, "12::4.0::3::1780000000"),
    (19, "\t7\t::8"),
]


def frame(spark, rows):
    return spark.createDataFrame([(i, T0, line) for i, line in rows], "line_id bigint, delivered_at timestamp, line string")


def test_rating_lines(spark):
    df = frame(spark, RATING_LINES)
    parsed = {r["line_id"]: r for r in L.parse_rating_lines(df).collect()}
    rejected = {r["line_id"]: r["reason"] for r in L.rejected_rating_lines(df).collect()}
    assert set(parsed) | set(rejected) == {i for i, _ in RATING_LINES}
    assert not set(parsed) & set(rejected)
    assert rejected == {
        4: "too_few_fields", 5: "bad_user_id", 6: "bad_movie_id", 7: "too_few_fields", 8: "too_few_fields",
        9: "bad_movie_id", 12: "bad_user_id", 13: "bad_movie_id", 17: "bad_user_id", 18: "bad_movie_id",
    }
    assert (parsed[1]["user_id"], parsed[1]["movie_id"], parsed[1]["rating"]) == (12, 26, 3)
    assert parsed[1]["rated_at"] == dt.datetime(2026, 5, 28, 20, 26, 40)
    assert parsed[2]["rated_at"] == parsed[1]["rated_at"]
    assert (parsed[3]["user_id"], parsed[3]["movie_id"], parsed[3]["rating"]) == (12, 26, 4)
    assert parsed[10]["user_id"] == -12 and parsed[10]["rating"] is None
    assert parsed[11]["rated_at"] == parsed[1]["rated_at"]
    assert parsed[14]["rated_at"] is None
    assert parsed[15]["rating"] is None
    assert parsed[16]["rated_at"] is None
    assert (parsed[19]["user_id"], parsed[19]["movie_id"]) == (7, 8)


# made up for the test: viewer lines
VIEWER_LINES = [
    (1, "5::F::25::4::00005"),
    (2, "6:: M ::35::x::  12345-6789 "),
    (3, "7::m"),
    (4, "8"),
    (5, "abc::F::1::2::3"),
    (6, "9::::::::"),
]


def test_viewer_lines(spark):
    df = frame(spark, VIEWER_LINES)
    parsed = {r["line_id"]: r for r in L.parse_viewer_lines(df).collect()}
    rejected = {r["line_id"]: r["reason"] for r in L.rejected_viewer_lines(df).collect()}
    assert rejected == {4: "too_few_fields", 5: "bad_user_id"}
    assert parsed[2]["gender"] == " M " and parsed[2]["occupation"] is None and parsed[2]["zip"] == "12345-6789"
    assert parsed[3]["gender"] == "m" and parsed[3]["age"] is None and parsed[3]["zip"] is None
    assert parsed[6]["gender"] == "" and parsed[6]["zip"] == ""


def test_strict_mode_fails_on_bad_lines(spark):
    with pytest.raises(L.InvalidLinesError):
        L.parse_rating_lines(frame(spark, RATING_LINES), strict=True)
    assert L.parse_rating_lines(frame(spark, RATING_LINES[:3]), strict=True).count() == 3


def test_read_text_files(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1::2::3::4\n5::6\n")
    got = L.parse_rating_lines(L.read_lines(spark, str(tmp_path)))
    assert sorted((r["user_id"], r["movie_id"]) for r in got.collect()) == [(1, 2), (5, 6)]


def test_each_line_is_split_once(spark):
    lines = spark.range(9).selectExpr("id line_id", "timestamp_seconds(id) delivered_at", "string(id) line")
    for read in (L.parse_rating_lines, L.rejected_rating_lines, L.parse_viewer_lines, L.rejected_viewer_lines):
        assert read(lines)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_blanks_around_ids(spark):
    line = " \t1\t ::\t 2 3\t"
    row = spark.range(1).select(trim_blanks(F.lit(line)).alias("trimmed"), trim_blanks(F.lit("\n 1\r")).alias("kept")).first()
    assert tuple(row) == ("1\t ::\t 2 3", "\n 1\r")

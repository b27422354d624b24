"""Viewing sessions against a plain pass over each viewer's sorted ratings."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from conftest import rating, rows_of, write_tables
from pyspark.sql import functions as F

from basketmine.sources import tables
from basketmine.streaming.sessions import viewing_sessions

GAP, LATE = dt.timedelta(hours=6), dt.timedelta(days=2)


def expected(rows):
    kept = sorted((r.user_id, r.rated_at, r.movie_id is None, r.movie_id or 0) for r in rows if r.rated_at and r.received_at - r.rated_at <= LATE)
    out = []
    for user, own in groupby(kept, key=lambda r: r[0]):
        session = []
        for _, at, missing, movie in [*own, (None, None, None, None)]:
            if session and (at is None or at - session[-1][0] >= GAP):
                out.append((user, session[0][0], session[-1][0], len(session), len({m for _, none, m in session if not none})))
                session = []
            session.append((at, missing, movie))
    return sorted(out)


@pytest.mark.parametrize("in_order", [True, False])
def test_sessions_in_any_order_of_files(spark, odd, tmp_path, in_order):
    """Files by time of arrival, and with ratings of all times in each."""
    ratings = tables.ratings(spark, odd)
    parts = [ratings.repartitionByRange(3, "received_at")] if in_order else [ratings.where(F.pmod(F.hash("received_at"), F.lit(5)) == i) for i in range(5)]
    for part in parts:
        part.write.mode("append").parquet(f"{tmp_path}/source")
    sessions = viewing_sessions(spark, odd, f"{tmp_path}/source", f"{tmp_path}/checkpoint", f"{tmp_path}/output", max_files_per_trigger=2)
    assert rows_of(sessions) == expected(ratings.collect())
    again = viewing_sessions(spark, odd, f"{tmp_path}/source", f"{tmp_path}/checkpoint", f"{tmp_path}/output")
    assert again.count() == sessions.count()


def test_a_rating_in_between_joins_two_sessions(spark, tmp_path):
    start = dt.datetime(2026, 5, 1)
    at = [start + dt.timedelta(hours=h) for h in (0, 5, 11, 16, 22)]
    first = write_tables(spark, f"{tmp_path}/a", ratings=[rating(1, 7, at=at[0]), rating(1, 7, at=at[2]), rating(1, None, at=at[4])])
    folders = {"checkpoint": f"{tmp_path}/checkpoint", "output": f"{tmp_path}/output", "source": f"{tmp_path}/source"}
    tables.ratings(spark, first).write.parquet(folders["source"])
    assert rows_of(viewing_sessions(spark, first, **folders)) == [(1, at[0], at[0], 1, 1), (1, at[2], at[2], 1, 1), (1, at[4], at[4], 1, 0)]
    second = write_tables(spark, f"{tmp_path}/b", ratings=[rating(1, 8, at=at[1], received=at[4]), rating(1, 9, at=at[3], received=at[3] + dt.timedelta(days=3))])
    tables.ratings(spark, second).write.mode("append").parquet(folders["source"])
    assert rows_of(viewing_sessions(spark, second, **folders)) == [(1, at[0], at[1], 2, 2), (1, at[2], at[2], 1, 1), (1, at[4], at[4], 1, 0)]

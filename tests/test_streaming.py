"""Streaming jobs: batch sizes and restarts never change the final tables."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from conftest import rows_of

from pyspark.sql import functions as F

from basketmine.functions.times import older_than, utc_date
from basketmine.plans import cases, deliveries
from basketmine.sources import tables
from basketmine.streaming import jobs
from basketmine.streaming.changelog import batch_ids, source_path
from basketmine.streaming.sessions import viewing_sessions


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in its stored order; return their paths."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(tmp_path, sf001):
    """Ratings of the smallest tables as four delivery files, the last two
    held back in a staging folder."""
    staged = split_table(f"{sf001}/ratings.parquet", str(tmp_path / "staged"), 4)
    live = tmp_path / "live"
    live.mkdir()
    for path in staged[:2]:
        shutil.copy(path, live / os.path.basename(path))
    return tmp_path, staged[2:]


def release(tmp_path, held):
    for path in held:
        shutil.copy(path, tmp_path / "live" / os.path.basename(path))


def run(fn, spark, sf001, tmp_path, **kw):
    return fn(
        spark,
        sf001,
        source=str(tmp_path / "live"),
        checkpoint=str(tmp_path / "cp"),
        output=str(tmp_path / "out"),
        **kw,
    )


def test_movie_support_survives_restart(spark, sf001, landing):
    tmp_path, held = landing
    run(jobs.streaming_movie_support, spark, sf001, tmp_path)
    release(tmp_path, held)
    got = rows_of(run(jobs.streaming_movie_support, spark, sf001, tmp_path))
    again = rows_of(run(jobs.streaming_movie_support, spark, sf001, tmp_path))
    expected = rows_of(cases.movie_support(spark, sf001))
    assert got == expected == again


def test_viewer_baskets_survive_restart(spark, sf001, landing):
    tmp_path, held = landing
    run(jobs.streaming_viewer_baskets, spark, sf001, tmp_path, max_files_per_trigger=2)
    release(tmp_path, held)
    got = rows_of(run(jobs.streaming_viewer_baskets, spark, sf001, tmp_path))
    assert got == rows_of(cases.viewer_baskets(spark, sf001))


@pytest.mark.parametrize("job, written", [(jobs.streaming_viewer_baskets, "out"), (viewing_sessions, "out/open"), (jobs.streaming_movie_support, "out"), (jobs.windowed_movie_popularity, "out")])
def test_small_files_share_a_batch(spark, sf001, landing, job, written):
    tmp_path, held = landing
    release(tmp_path, held)
    run(job, spark, sf001, tmp_path)
    assert batch_ids(spark, str(tmp_path / written)) == [0]


def test_windowed_popularity_keeps_every_timely_row(spark, sf001, landing):
    tmp_path, held = landing
    release(tmp_path, held)
    got = run(jobs.windowed_movie_popularity, spark, sf001, tmp_path)
    ratings = tables.ratings(spark, sf001)
    kept = ratings.where(
        F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & ~older_than(F.col("received_at"), F.col("rated_at"), 2)
    )
    expected = kept.groupBy(utc_date(F.col("rated_at")).alias("day"), "movie_id").count()
    assert rows_of(got) == rows_of(expected)


def test_rating_ingest_delivers_each_line_once(spark, sf001, tmp_path):
    staged = split_table(f"{sf001}/rating_lines.parquet", str(tmp_path / "staged"), 3)
    live = tmp_path / "live"
    live.mkdir()
    shutil.copy(staged[0], live / os.path.basename(staged[0]))
    run(jobs.streaming_rating_ingest, spark, sf001, tmp_path)
    for path in staged[1:]:
        shutil.copy(path, live / os.path.basename(path))
    got = run(jobs.streaming_rating_ingest, spark, sf001, tmp_path)
    expected = deliveries.ingest_rating_lines(spark, sf001, output_dir=str(tmp_path / "batch"))
    assert rows_of(got) == rows_of(expected)
    rejected = jobs.streaming_rejected_rating_lines(spark, str(tmp_path / "out"))
    assert rows_of(rejected) == rows_of(deliveries.rejected_rating_lines(spark, sf001))


def test_single_file_source_is_globbed(spark, sf001):
    path = source_path(spark, f"{sf001}/ratings.parquet")
    assert path.endswith("ratings.parque[t]")
    assert source_path(spark, sf001) == sf001

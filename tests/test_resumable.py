"""The resumable two-pass job gives the same sets whether or not it stopped."""

from __future__ import annotations

import os
from pathlib import Path

from conftest import rows_of

from basketmine.plans import cases
from basketmine.plans.resumable import resumable_movie_sets, run_folder


def test_stop_after_first_pass_then_resume(spark, tiny, tmp_path):
    folder = str(tmp_path / "run")
    run = run_folder(spark, tiny, 2, 2, folder)
    candidates = resumable_movie_sets(spark, tiny, s=2, chunks=2, stop_after="candidates", folder=folder)
    assert candidates.count() > 0
    assert os.path.exists(os.path.join(run, "candidates", "_SUCCESS"))
    assert not os.path.exists(os.path.join(run, "result"))
    resumed = rows_of(resumable_movie_sets(spark, tiny, s=2, chunks=2, folder=folder))
    assert resumed == rows_of(cases.frequent_movie_sets(spark, tiny, s=2))
    stamp = os.path.getmtime(os.path.join(run, "result", "_SUCCESS"))
    again = rows_of(resumable_movie_sets(spark, tiny, s=2, chunks=2, folder=folder))
    assert again == resumed
    assert os.path.getmtime(os.path.join(run, "result", "_SUCCESS")) == stamp


def test_unfinished_pass_is_redone(spark, tiny, tmp_path):
    folder = Path(run_folder(spark, tiny, 2, 2, str(tmp_path)))
    # a pass that died mid-write leaves files but no success marker
    (folder / "candidates").mkdir(parents=True)
    (folder / "candidates" / "part-00000-partial.parquet").write_bytes(b"not parquet")
    got = rows_of(resumable_movie_sets(spark, tiny, s=2, chunks=2, folder=str(tmp_path)))
    assert got == rows_of(cases.frequent_movie_sets(spark, tiny, s=2))


def test_other_support_is_another_run(spark, tiny, tmp_path):
    few = rows_of(resumable_movie_sets(spark, tiny, s=4, chunks=2, folder=str(tmp_path)))
    more = rows_of(resumable_movie_sets(spark, tiny, s=2, chunks=2, folder=str(tmp_path)))
    assert more == rows_of(cases.frequent_movie_sets(spark, tiny, s=2)) and len(more) > len(few)

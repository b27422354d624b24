"""Both cases end to end on the hand-built ``tiny`` tables."""

from __future__ import annotations

import os

from conftest import rows_of

from basketmine.plans import cases, reports, steps

CASE1 = {
    (2,): 4, (10,): 3, (30,): 2, (100,): 2,
    (2, 10): 3, (2, 30): 2, (2, 100): 2, (10, 30): 2,
    (2, 10, 30): 2,
}
CASE2 = {
    (5,): 3, (6,): 2, (10,): 4,
    (5, 6): 2, (5, 10): 3, (6, 10): 2,
    (5, 6, 10): 2,
}


def as_dict(df):
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


def test_case_one_sets(spark, tiny):
    assert as_dict(cases.frequent_movie_sets(spark, tiny, s=2)) == CASE1


def test_case_two_sets(spark, tiny):
    assert as_dict(cases.frequent_viewer_groups(spark, tiny, s=2)) == CASE2


def test_baskets_drop_repeats_orphans_and_other_cohorts(spark, tiny):
    got = rows_of(cases.viewer_baskets(spark, tiny))
    assert got == [(1, (2, 10, 30), 3), (2, (2, 10, 30), 3), (3, (2, 10, 100), 3), (4, (2, 7, 100), 3)]


def test_two_pass_equals_levelwise_for_any_chunking(spark, tiny):
    for chunks in (1, 2, 3, 4):
        got = as_dict(steps.two_pass_movie_sets(spark, tiny, s=2, chunks=chunks))
        assert got == CASE1, chunks


def test_chunk_pass_finds_false_positives_that_verification_drops(spark, tiny):
    local = {tuple(r["itemset"]) for r in steps.chunk_candidates(spark, tiny, s=2, chunks=2).collect()}
    assert len(local) == 15
    dropped = local - set(CASE1)
    assert dropped == {(7,), (2, 7), (7, 100), (10, 100), (2, 7, 100), (2, 10, 100)}
    assert as_dict(steps.verified_sets(spark, tiny, s=2, chunks=2)) == CASE1


def test_report_bytes(spark, tiny, tmp_path):
    reports.run_case(spark, tiny, case=1, s=2, output_dir=str(tmp_path))
    reports.run_case(spark, tiny, case=2, s=2, output_dir=str(tmp_path))
    one = "".join(open(os.path.join(tmp_path, "case1_2", f)).read()
                  for f in sorted(os.listdir(tmp_path / "case1_2")) if f.startswith("part-"))
    two = "".join(open(os.path.join(tmp_path, "case2_2", f)).read()
                  for f in sorted(os.listdir(tmp_path / "case2_2")) if f.startswith("part-"))
    assert one == "(2), (10), (30), (100)\n(2,10), (2,30), (2,100), (10,30)\n(2,10,30)\n"
    assert two == "(5), (6), (10)\n(5,6), (5,10), (6,10)\n(5,6,10)\n"


def test_run_case_replaces_earlier_output(spark, tiny, tmp_path):
    first = rows_of(reports.run_case(spark, tiny, case=1, s=2, output_dir=str(tmp_path)))
    again = reports.run_case(spark, tiny, case=1, s=2, output_dir=str(tmp_path))
    assert first == rows_of(again)
    assert {r["case"] for r in again.collect()} == {1}


def test_ordered_positions_follow_numeric_order(spark, tiny):
    got = [(r["position"], tuple(r["itemset"])) for r in reports.ordered_movie_sets(spark, tiny, s=2).collect()]
    assert sorted(got) == [
        (1, (2,)), (2, (10,)), (3, (30,)), (4, (100,)),
        (5, (2, 10)), (6, (2, 30)), (7, (2, 100)), (8, (10, 30)), (9, (2, 10, 30)),
    ]

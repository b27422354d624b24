"""Results stay readable when a job runs again over other tables, and don't depend on file order."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rating, rows_of, viewer, write_tables

from basketmine.operators.mining import pair_support
from basketmine.plans import cases, deliveries, reports, rules, variants
from basketmine.streaming import jobs


@pytest.fixture(scope="module")
def other(spark, tmp_path_factory) -> str:
    """Five male and one female viewer, who rated film 1; three of them film 2 too."""
    viewers = [viewer(u, "M", occupation=3) for u in range(1, 6)] + [viewer(9, "F")]
    ratings = [rating(u, 1) for u in (1, 2, 3, 4, 5, 9)] + [rating(u, 2) for u in (1, 2, 3)] * 2
    lines = [(i, dt.datetime(2026, 8, 1), line) for i, line in enumerate(["7::M::25::1::12345", "1::F::25::1::54321", "bad"])]
    return write_tables(spark, str(tmp_path_factory.mktemp("other")), viewers=viewers, ratings=ratings, viewer_lines=lines)


@pytest.mark.parametrize("job", [reports.run_case, cases.frequent_movie_sets, deliveries.ingest_viewer_lines, deliveries.merge_viewer_deliveries])
def test_first_result_survives_a_run_over_other_tables(spark, tiny, other, job):
    first = job(spark, other)
    before = rows_of(first.select("*"), first.columns[0])
    job(spark, tiny).collect()
    assert rows_of(first, first.columns[0]) == before


def test_small_results_by_hand(spark, other):
    sets = {(1,): 5, (2,): 3, (1, 2): 3}
    assert {tuple(r.itemset): r.support for r in cases.frequent_movie_sets(spark, other).collect()} == sets
    assert [tuple(r) for r in reports.top_movie_pairs(spark, other).collect()] == [(1, 1, 2, 3)]
    assert [(r.occupation, r.itemset, r.support) for r in variants.frequent_movie_sets_by_occupation(spark, other).collect()] == [(3, [1], 5)]
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in rules.movie_association_rules(spark, other).collect()}
    assert got == {((1,), 2): (3, 0.6, 1.0), ((2,), 1): (3, 1.0, 1.0)}


def test_merged_viewers_by_hand(spark, other):
    merged = {r.user_id: r.gender for r in deliveries.merge_viewer_deliveries(spark, other).collect()}
    assert merged == {1: "F", 2: "M", 3: "M", 4: "M", 5: "M", 7: "M", 9: "F"}


def test_wide_baskets_are_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr("basketmine.operators.mining.WIDE_BASKET", 3)
    m = spark.createDataFrame([(1, i) for i in range(20)] + [(2, i) for i in range(0, 20, 7)], "basket_id bigint, item bigint")
    got = {(r.first, r.second): r.support for r in pair_support(m).select("first", "second", "support").collect()}
    assert got == {(a, b): 1 + (a % 7 == 0 and b % 7 == 0) for a in range(20) for b in range(a + 1, 20)}


def test_daily_popularity_in_any_file_order(spark, tmp_path):
    days = [dt.datetime(2026, 1, d, 12) for d in (25, 1, 13)]
    for i, day in enumerate(days):
        rows = [rating(1, 5, at=day), rating(2, 5, at=day)]
        write_tables(spark, str(tmp_path / f"t{i}"), ratings=rows)
        spark.read.parquet(str(tmp_path / f"t{i}" / "ratings.parquet")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = jobs.windowed_movie_popularity(
        spark, str(tmp_path), source=str(tmp_path / "in"), checkpoint=str(tmp_path / "cp"), output=str(tmp_path / "out")
    )
    assert rows_of(got) == sorted((d.date(), 5, 2) for d in days)


def test_repeats_go_before_the_cohort_join(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = cases.movie_memberships(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("user_id" in line and "movie_id" in line for line in exchanges)


def test_delivered_ratings_are_appended_once(spark, tmp_path):
    sent, again = dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 2)
    lines = [(1, sent, "1::5::4::1767225600"), (2, again, "1::5::4::1767225600"), (3, sent, "1::6"), (4, sent, "x::6")]
    loaded = [rating(1, 5), rating(1, 5)]
    folder, out = write_tables(spark, str(tmp_path / "in"), ratings=loaded, rating_lines=lines), str(tmp_path / "out")
    want = sorted([*loaded, (1, 5, 4, dt.datetime(2026, 1, 1), sent), (1, 6, None, None, sent)], key=str)
    for _ in range(2):
        merged = deliveries.merge_rating_deliveries(spark, folder, output_dir=out)
        assert sorted(map(tuple, merged.collect()), key=str) == want
    (table,) = tmp_path.glob("out/ratings_merged_*")
    assert spark.read.parquet(str(table)).count() == len(want)


def test_earlier_results_stay_readable(spark, tiny):
    """A later run on the same tables, with the same support, leaves them alone."""
    sets, groups = cases.frequent_movie_sets(spark, tiny, 3), cases.frequent_viewer_groups(spark, tiny, 2)
    lines = deliveries.ingest_rating_lines(spark, tiny)
    before = [rows_of(t) for t in (sets, groups, lines)]
    reports.movie_sets_by_size(spark, tiny, 3).count()
    cases.itemset_size_counts(spark, tiny, 3).count()
    cases.frequent_viewer_groups(spark, tiny, 2).count()
    deliveries.ingest_rating_lines(spark, tiny).count()
    assert [rows_of(t) for t in (sets, groups, lines)] == before and before[0]

"""Edge cases: thresholds, empty results, wide ids, bad parameters, pruning."""

from __future__ import annotations

import pytest
from conftest import rating, rows_of, viewer, write_tables

from basketmine.operators.candidates import join_prefix, prune_candidates
from basketmine.operators.mining import mine_levelwise, mine_two_pass
from basketmine.operators.report import report_lines
from basketmine.plans import cases, reports, steps


def memberships(spark, baskets):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return spark.createDataFrame(rows, "basket_id bigint, item bigint")


def as_dict(df):
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


def test_inclusive_threshold(spark):
    baskets = {b: [1, 2] for b in range(7)}
    baskets.update({b: [2] for b in range(7, 100)})
    got = as_dict(mine_levelwise(memberships(spark, baskets), 7))
    assert got == {(1,): 7, (2,): 100, (1, 2): 7}


def test_nothing_frequent_gives_typed_empty_table_and_report(spark, tiny):
    got = cases.frequent_movie_sets(spark, tiny, s=5)
    assert got.count() == 0
    assert got.schema.simpleString() == "struct<itemset:array<bigint>,k:int,support:bigint>"
    assert report_lines(got).count() == 0


def test_wide_ids_sort_numerically(spark):
    ids = [-5, 0, 999999, 1000000, 3000000000]
    got = mine_levelwise(memberships(spark, {1: ids}), 1)
    sets = sorted((r["k"], tuple(r["itemset"])) for r in got.collect())
    assert len(sets) == 31
    assert all(list(s) == sorted(s) for _, s in sets)
    lines = {r["k"]: r["line"] for r in report_lines(got).collect()}
    assert lines[1] == "(-5), (0), (999999), (1000000), (3000000000)"


@pytest.mark.parametrize("bad", [0, -1, 1.5, None])
def test_bad_support_is_rejected(spark, tiny, bad):
    if bad is None:
        with pytest.raises(ValueError):
            mine_levelwise(memberships(spark, {1: [1]}), bad)
        return
    with pytest.raises(ValueError):
        cases.frequent_movie_sets(spark, tiny, s=bad)


def test_bad_chunks_and_case_are_rejected(spark, tiny):
    with pytest.raises(ValueError):
        steps.two_pass_movie_sets(spark, tiny, s=2, chunks=0)
    with pytest.raises(ValueError):
        reports.run_case(spark, tiny, case=3, s=2)
    with pytest.raises(ValueError):
        mine_two_pass(memberships(spark, {1: [1]}), 1, 0)


def test_skewed_chunks(spark, tiny):
    # every second-case basket id is even, so with two chunks one is empty
    m = cases.viewer_memberships(spark, tiny)
    got = as_dict(mine_two_pass(m, 3, 2))
    assert got == {(5,): 3, (10,): 4, (5, 10): 3}


def test_prune_keeps_only_sets_with_all_subsets_frequent(spark):
    pairs = spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 3],), ([2, 4],)], "itemset array<bigint>")
    joined = join_prefix(pairs, 3)
    pruned = prune_candidates(joined, pairs, 3)
    assert rows_of(pruned, "itemset") == [((1, 2, 3),)]


def test_null_keys_and_repeated_rows_are_ignored(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        viewers=[viewer(1, "M"), viewer(1, "M"), viewer(2, "M"), viewer(3, " M"), viewer(4, None)],
        ratings=[rating(1, 5), rating(1, 5), rating(1, None), rating(2, 5), rating(3, 5), rating(4, 5)],
    )
    assert as_dict(cases.frequent_movie_sets(spark, folder, s=2)) == {(5,): 2}

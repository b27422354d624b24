"""The physical plans stay JVM-side, pushed down and free of nested loops."""

from __future__ import annotations

import re

from basketmine.operators.support import set_matches
from basketmine.plans import cases, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_memberships_push_filters_and_prune_columns(spark, sf001):
    text = cases.movie_memberships(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,M)" in text or "EqualTo(gender,M)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in text


def test_repeats_go_before_the_join_on_viewers(spark, sf001):
    """Without a broadcast, ratings are first shuffled on both ids."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(cases.movie_memberships(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"hashpartitioning\(([^)]*?), 8\)", text)
    assert any("user_id" in keys and "movie_id" in keys for keys in shuffles)


def test_no_python_in_any_plan(spark, sf001):
    for df in (
        cases.viewer_baskets(spark, sf001),
        cases.movie_support(spark, sf001),
        quality.ratings_quality_report(spark, sf001),
        quality.latest_ratings(spark, sf001),
    ):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_matches_are_equi_joins_of_memberships(spark):
    m = spark.createDataFrame([(1, 1, 0), (1, 2, 5), (1, 3, 0), (2, 2, 0), (2, 3, 0)], "basket_id bigint, item bigint, since int")
    sets = spark.createDataFrame([([1, 2],), ([2, 3],), ([1, 2, 3],), ([2],), ([1, 3, 4],), ([1, 2],)], "itemset array<bigint>")
    found = set_matches(m, sets, since="since")
    assert "NestedLoopJoin" not in plan(found) and "CartesianProduct" not in plan(found)
    assert sorted((r["basket_id"], tuple(r["itemset"]), r["since"]) for r in found.collect()) == [
        (1, (1, 2), 5), (1, (1, 2, 3), 5), (1, (2,), 5), (1, (2, 3), 5), (2, (2,), 0), (2, (2, 3), 0)
    ]
    assert set_matches(m, sets.limit(0)).count() == 0


def test_matches_only_send_items_that_a_set_needs_next(spark):
    m = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "basket_id bigint, item bigint")
    found = set_matches(m, spark.createDataFrame([([1, 2],)], "itemset array<bigint>"))
    assert "LeftSemi" in plan(found)
    assert [(r["basket_id"], r["itemset"]) for r in found.collect()] == [(1, [1, 2])]

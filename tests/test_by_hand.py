"""Jobs over ten viewers, with results worked out by hand.

Male viewers 1 and 2 rated films 2, 10 and 30, viewer 3 rated 2, 10 and 100, and viewer 4
rated 2, 7 and 100.  Of the female viewers, 5 rated 2, 10 and 30, 6 rated 2 and 10, and 10
rated 2, 10, 30 and 100.
"""

from __future__ import annotations

from conftest import rows_of

from basketmine.plans import rules, steps


def test_triples_add_a_frequent_film_to_a_frequent_pair(spark, tiny):
    """Pairs 2-10, 2-30, 2-100 and 10-30 are held twice, and so is film 100."""
    assert rows_of(steps.candidate_triples(spark, tiny, 2), "itemset") == [((2, 10, 30),), ((2, 10, 100),), ((2, 30, 100),), ((10, 30, 100),)]


def test_candidates_are_counted_in_each_chunk(spark, tiny):
    """Viewers 1 and 3 share films 2 and 10; viewers 2 and 4 share film 2 only."""
    counts = rows_of(steps.chunk_candidate_counts(spark, tiny, 4, 2), "chunk_id", "itemset", "support")
    assert counts == [(0, (2,), 2), (0, (2, 10), 1), (0, (10,), 1), (1, (2,), 2), (1, (2, 10), 2), (1, (10,), 2)]


def test_viewer_groups_in_two_passes(spark, tiny):
    groups = rows_of(steps.two_pass_viewer_groups(spark, tiny, 2, 2), "itemset", "support")
    assert groups == [((5,), 3), ((5, 6), 2), ((5, 6, 10), 2), ((5, 10), 3), ((6,), 2), ((6, 10), 2), ((10,), 4)]


def test_rules_between_viewers(spark, tiny):
    """All three films of viewer 5 are among the four of viewer 10."""
    found = rows_of(rules.viewer_group_rules(spark, tiny, 3), "antecedent", "consequent", "support", "confidence", "lift")
    assert found == [((5,), 10, 3, 1.0, 1.0), ((10,), 5, 3, 0.75, 1.0)]


def test_summaries_of_frequent_sets(spark, tiny):
    assert rows_of(rules.maximal_movie_sets(spark, tiny, 2), "itemset", "support") == [((2, 10, 30), 2), ((2, 100), 2)]
    assert rows_of(rules.closed_movie_sets(spark, tiny, 2), "itemset", "support") == [((2,), 4), ((2, 10), 3), ((2, 10, 30), 2), ((2, 100), 2)]
    lifts = rows_of(rules.movie_pair_lift(spark, tiny, 2), "first", "second", "lift")
    assert [(a, b, round(lift, 9)) for a, b, lift in lifts] == [(2, 10, 1.0), (2, 30, 1.0), (2, 100, 1.0), (10, 30, 1.333333333)]


def test_rules_suggest_what_a_viewer_lacks(spark, tiny):
    """Two of the three who rated films 2 and 10 also rated 30; viewer 3 did not."""
    suggested = rows_of(rules.movie_rule_recommendations(spark, tiny, 2, 0.6), "user_id", "movie_id", "score")
    assert [(u, m, round(s, 9)) for u, m, s in suggested] == [(3, 30, 0.666666667), (4, 10, 0.75)]

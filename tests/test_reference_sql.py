"""Every query with reference SQL returns exactly what DuckDB returns for it,
on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_same

from basketmine.plans import cases, deliveries, estimates, quality, reports, resumable, rules, steps, variants
from basketmine.plans.oracle import reference_sql
from basketmine.streaming import jobs

MODULES = (cases, steps, reports, variants, rules, quality, deliveries, estimates, resumable, jobs)
SQL = reference_sql()


def query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, odd, name):
    assert_same(query(name)(spark, odd), odd, SQL[name])

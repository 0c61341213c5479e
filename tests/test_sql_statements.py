"""Every job with its result stated in SQL returns the same rows as DuckDB over the same tables."""

import pytest

from caseframe.operators import  reconcile
from caseframe.plans import jobs


def test_approx_distinct_within_tolerance(spark, sf001):
    from tests.helpers import duck
    got = jobs.column_stats_approx_job(spark, sf001).collect()
    c = duck(sf001)
    assert len(got) == 5 + 23
    for r in got:
        exact, nulls, rows = c.execute(
            f'SELECT count(DISTINCT "{r.column}"), count(*) - count("{r.column}"), count(*) FROM {r.table}').fetchall()[0]
        assert r.nulls == nulls and r.rows == rows
        assert abs(r.distinct_est - exact) <= 0.05 * exact + 1, (r.table, r.column, r.distinct_est, exact)

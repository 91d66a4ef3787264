"""Every job with reference SQL returns what the SQL states, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from crosspanel.plans import jobs
from crosspanel.plans.oracle import oracle_queries
from tests.compare import compare, duckdb_frame

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    diff = compare(result, duckdb_frame(sf001, SQL[name]))
    assert diff is None, f"{name}: {diff}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    diff = compare(result, duckdb_frame(odd, SQL[name]))
    assert diff is None, f"{name}: {diff}"

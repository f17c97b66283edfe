"""Each report with a DuckDB statement must return the same rows as that statement."""

from __future__ import annotations

import pytest

from carepulse import jobs
from carepulse.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duck

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job = getattr(jobs, name)
    df = job(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    expected = duck(folder, ORACLES[name])
    assert_same_rows(actual, expected, name)

"""The discovered cross-tab holds the same counts as a plain grouped count."""

from __future__ import annotations

import pytest

from carepulse import jobs
from tests.compare import duck

CELLS = """
WITH stays AS (
  SELECT * FROM admissions
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1)
SELECT referral_source, admission_type, count(*) FROM stays
WHERE referral_source IS NOT NULL AND admission_type IS NOT NULL
GROUP BY ALL
"""

TYPES = """
WITH stays AS (
  SELECT * FROM admissions
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1)
SELECT DISTINCT admission_type FROM stays
WHERE admission_type IS NOT NULL AND referral_source IS NOT NULL ORDER BY admission_type
"""


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_cells_match_grouped_count(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = jobs.referral_by_type_discovered(spark, folder)
    rows = df.collect()
    types = [r[0] for r in duck(folder, TYPES)]
    assert df.columns[0] == "referral_source" and df.columns[-1] == "total"
    assert len(df.columns) == len(types) + 2
    cells = {}
    for row in rows:
        counts = list(row)[1:-1]
        assert sum(counts) == row["total"]
        for value, n in zip(types, counts):
            if n:
                cells[(row["referral_source"], value)] = n
    assert cells == {(s, t): n for s, t, n in duck(folder, CELLS)}
    totals = [r["total"] for r in rows]
    assert totals == sorted(totals, reverse=True)

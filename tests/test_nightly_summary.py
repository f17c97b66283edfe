"""The nightly summary gives the same changes however its days are taken in."""

from __future__ import annotations

from pathlib import Path

from carepulse.plans.nightly_summary import last_arrival, read_changes, take_in_days
from carepulse.plans.sql import oracle_queries
from carepulse.sources.tables import read_table
from tests.compare import assert_same_rows, duck


def test_stopped_and_repeated_runs(spark, odd, tmp_path):
    admissions, billing = read_table(spark, odd, "admissions"), read_table(spark, odd, "billing")
    folder, last = str(tmp_path), last_arrival(admissions, billing)
    take_in_days(admissions, billing, folder, last - 400)
    take_in_days(admissions, billing, folder, last - 200)
    Path(folder, "summary", f"v={last - 200}", "_SUCCESS").rename(tmp_path / "aside")  # as a run that stopped leaves it
    for day in (last - 200, last - 199, last - 199, last - 300, last):
        take_in_days(admissions, billing, folder, day)
    assert_same_rows([tuple(r) for r in read_changes(spark, folder).collect()],
                     duck(odd, oracle_queries()["nightly_summary_refresh"]))

"""Merges into the versioned table survive interrupted and unreadable versions."""

from __future__ import annotations

from pathlib import Path

import pytest

from carepulse.streaming.upsert import merge_into_current, read_current


def rows(spark, pairs):
    return spark.createDataFrame(pairs, "id long, at long")


def test_half_written_version_is_ignored(spark, tmp_path):
    table = str(tmp_path / "bills")
    assert read_current(spark, table) is None
    merge_into_current(spark, table, rows(spark, [(i, 1) for i in range(10)]), "id", "at")
    rows(spark, [(99, 1)]).write.parquet(f"{table}/v=2")
    Path(table, "v=2", "_SUCCESS").rename(tmp_path / "aside")  # as an interrupted write leaves it
    assert read_current(spark, table).count() == 10
    merge_into_current(spark, table, rows(spark, [(3, 2), (10, 1)]), "id", "at")
    assert sorted(map(tuple, read_current(spark, table).collect())) == [(i, 2 if i == 3 else 1) for i in range(11)]


def test_unreadable_version_is_an_error(spark, tmp_path):
    table = tmp_path / "bills"
    (table / "v=1").mkdir(parents=True)
    (table / "v=1" / "part-0.parquet").write_text("not a table")  # deliberately corrupted for the test
    (table / "v=1" / "_SUCCESS").touch()
    with pytest.raises(Exception):
        merge_into_current(spark, str(table), rows(spark, [(1, 1)]), "id", "at")
    assert not (table / "v=2").exists()

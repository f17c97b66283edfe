"""Streaming jobs over small feeds whose files come out of order, twice, or after their days are finished."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from carepulse.operators.versions import latest_rows, latest_versions
from carepulse.sources.tables import ADMISSIONS_SCHEMA, BILLING_SCHEMA
from carepulse.streaming import buckets, feeds
from carepulse.streaming.buckets import merge_bills, merge_into_buckets, read_buckets

START = date(2025, 1, 1)


def stay(number: int, day: int, recorded_day: float, branch: int = 1, discharged: int | None = None) -> dict:
    return {"admission_id": number, "branch_id": branch, "admission_date": START + timedelta(day),
            "discharge_date": None if discharged is None else START + timedelta(discharged),
            "recorded_at": datetime(2025, 1, 1) + timedelta(recorded_day)}


def bill(number: int, day: float, net: int | None) -> dict:
    return {"admission_id": number, "billed_at": datetime(2025, 1, 1) + timedelta(day), "net_revenue_idr": net}


def land(spark, schema, rows: list[dict], feed: str) -> None:
    full = [{name: row.get(name) for name in schema.fieldNames()} for row in rows]
    spark.createDataFrame(full, schema).write.mode("append").parquet(feed)


def test_merge_leaves_other_buckets(spark, tmp_path):
    def merge(pairs):
        merge_into_buckets(str(tmp_path), spark.createDataFrame(pairs, "id long, at long"), "id",
                           lambda rows: latest_versions(rows, "id", "at"), buckets=8)

    assert read_buckets(spark, str(tmp_path)) is None
    merge([])
    assert read_buckets(spark, str(tmp_path)) is None
    merge([(i, 1) for i in range(100)] + [(None, 1)])
    merge([(7, 3), (7, 2)])
    assert len(list(Path(tmp_path, "rows", "v=2").glob("key_bucket=*"))) == 1
    merge([(7, 1)])  # older than what is there
    expected = [(None, 1)] + [(i, 3 if i == 7 else 1) for i in range(100)]
    assert sorted(map(tuple, read_buckets(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_larger_tables_get_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    rows = spark.range(400).withColumn("at", F.lit(1))
    for _ in range(2):  # the second merge keeps the buckets of the first
        merge_into_buckets(str(tmp_path), rows, "id", lambda rows: latest_versions(rows, "id", "at"))
        assert read_buckets(spark, str(tmp_path)).count() == 400
    assert max(int(p.name.split("=")[1]) for p in Path(tmp_path, "rows", "v=2").glob("key_bucket=*")) > 30


def test_current_stays_with_few_columns(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for rows in ([stay(1, 0, 2, branch=2, discharged=3), stay(2, 0, 1)], [stay(1, 0, 1, branch=1, discharged=9), stay(2, 0, 3)]):
        land(spark, ADMISSIONS_SCHEMA, rows, feed)
        feeds.await_all(feeds.start_current_admissions(spark, feed, table, str(tmp_path / "progress"), columns=feeds.DUE_COLUMNS))
    found = feeds.read_current_admissions(spark, table)
    assert set(found.columns) == {*feeds.DUE_COLUMNS, "recorded_at"}
    assert sorted(map(tuple, found.select(*feeds.DUE_COLUMNS).collect())) == [(1, 2, START + timedelta(3)), (2, 1, None)]


def test_merge_shuffles_updates_only(spark, tmp_path):
    combined = []

    def combine(rows):
        combined.append(rows)
        return latest_rows(rows, "id", "at")

    for at in (1, 2):
        updates = spark.createDataFrame([(i, at) for i in range(at, 20)], "id long, at long")
        merge_into_buckets(str(tmp_path), updates, "id", combine, buckets=4)
    merged = combined[2:]  # the first two are the updates
    assert len(merged) == 4 and all(rows.rdd.getNumPartitions() == 1 for rows in merged)
    assert not any("Exchange" in latest_rows(rows, "id", "at")._jdf.queryExecution().executedPlan().toString() for rows in merged)
    assert not list(tmp_path.glob("updates/*"))
    assert sorted(map(tuple, read_buckets(spark, str(tmp_path)).collect())) == [(1, 1)] + [(i, 2) for i in range(2, 20)]


def test_merged_bills_are_whole_rows_in_any_order(spark, tmp_path):
    bills = [bill(1, 3, 30), bill(1, 5, None), bill(2, 1, 10), bill(1, 3, 30)]
    for part in (bills[1:2], bills[:1] + bills[2:], bills):
        merge_bills(str(tmp_path), spark.createDataFrame(part, "admission_id long, billed_at timestamp, net_revenue_idr long"))
    rows = read_buckets(spark, str(tmp_path)).select("admission_id", "net_revenue_idr").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, 10)]


def test_stopped_merge_is_run_again(spark, tmp_path):
    def merge(pairs):
        merge_into_buckets(str(tmp_path), spark.createDataFrame(pairs, "id long, at long"), "id",
                           lambda rows: latest_versions(rows, "id", "at"), buckets=2)

    merge([(1, 1), (2, 1)])
    merge([(1, 2), (3, 2)])
    Path(tmp_path, "v=2", "_SUCCESS").rename(tmp_path / "aside")  # as a merge that stopped leaves it
    assert sorted(map(tuple, read_buckets(spark, str(tmp_path)).collect())) == [(1, 1), (2, 1)]
    merge([(1, 2), (3, 2)])
    assert sorted(map(tuple, read_buckets(spark, str(tmp_path)).collect())) == [(1, 2), (2, 1), (3, 2)]


def test_current_stays_from_files_out_of_order(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    assert feeds.read_current_admissions(spark, table).count() == 0
    for rows in ([stay(1, 0, 5, branch=3), stay(2, 1, 1)], [stay(1, 0, 1, branch=2)], [stay(2, 1, 1), stay(3, 1, 2)]):
        land(spark, ADMISSIONS_SCHEMA, rows, feed)
        feeds.await_all(feeds.start_current_admissions(spark, feed, table, str(tmp_path / "progress")))
    current = feeds.read_current_admissions(spark, table)
    assert current.columns == ADMISSIONS_SCHEMA.fieldNames()
    assert sorted(map(tuple, current.select("admission_id", "branch_id").collect())) == [(1, 3), (2, 1), (3, 1)]


def test_daily_counts(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")

    def take(*rows: dict) -> tuple[dict, dict]:
        land(spark, ADMISSIONS_SCHEMA, list(rows), feed)
        feeds.await_all(feeds.start_daily_branch_counts(spark, feed, out, str(tmp_path / "progress")))
        return tuple({(r["branch_id"], (r["admission_date"] - START).days): r["stays"] for r in counts.collect()}
                     for counts in (feeds.read_finished_days(spark, out), feeds.read_daily_branch_counts(spark, out)))

    assert take(stay(1, 0, 0.5), stay(1, 0, 1), stay(2, 0, 1, branch=2)) == ({}, {(1, 0): 1, (2, 0): 1})
    # Day 0 is finished once a row comes that was recorded on day 7. A row as late as that isn't counted.
    finished = {(1, 0): 2, (2, 0): 1}
    assert take(stay(3, 0, 6.9), stay(4, 7, 7), stay(5, 0, 7)) == (finished, {**finished, (1, 7): 1})
    assert [r["admission_id"] for r in feeds.read_late_rows(spark, out).collect()] == [5]
    # An old file with one known and one new stay of the finished day, and a stay that is only planned.
    assert take(stay(3, 0, 2), stay(6, 0, 2), stay(7, 400, 3))[1] == {(1, 0): 3, (2, 0): 1, (1, 7): 1, (1, 400): 1}
    assert take(stay(8, 20, 20))[0] == {(1, 0): 3, (2, 0): 1, (1, 7): 1}


def test_bills_before_their_stays(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for rows in ([bill(1, 30, 50), bill(2, 3, None)], [bill(1, 9, 40), bill(9, 40, 7), bill(3, 11.5, 1)]):
        land(spark, BILLING_SCHEMA, rows, feed)
        feeds.await_all(feeds.start_current_bills(spark, feed, table, str(tmp_path / "progress")))
    bills = feeds.read_bills(spark, table)
    stays = spark.createDataFrame(
        [{name: row.get(name) for name in ADMISSIONS_SCHEMA.fieldNames()} for row in (
            stay(1, 0, 0, discharged=2), stay(2, 0, 0, branch=2, discharged=2), stay(3, 0, 0, discharged=5),
            stay(4, 0, 0, discharged=33), stay(5, 0, 0, discharged=34), stay(6, 0, 0))], ADMISSIONS_SCHEMA)
    assert sorted(map(tuple, feeds.branch_revenue(bills, stays).collect())) == [(1, 2, 51), (2, 1, 0)]
    # Stay 1 was billed at the very moment it was due, and stay 5 isn't due before the last bill.
    late = feeds.overdue_bills(stays, bills).orderBy("admission_id").collect()
    assert [(r["admission_id"], r["first_billed_at"]) for r in late] == [(1, datetime(2025, 1, 10)), (4, None)]
    assert feeds.overdue_bills(stays, bills.where(F.lit(False))).count() == 0

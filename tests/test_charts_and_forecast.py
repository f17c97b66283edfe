"""Chart datasets in display order, and the bed forecast against the beds really held."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators.versions import current_stays
from carepulse.plans.bed_forecast import bed_demand_forecast
from carepulse.plans.chart_series import ordered_series, share_series, write_chart_datasets
from carepulse.plans.sql import oracle_queries
from carepulse.sources.tables import read_table
from tests.compare import duck

DAY = dt.timedelta(1)


def test_charts_are_read_in_display_order(spark, odd, scratch_dir):
    out = f"{scratch_dir}/charts"
    found = write_chart_datasets(current_stays(read_table(spark, odd, "admissions")), out)
    rows, expected = [tuple(r) for r in found.collect()], duck(odd, oracle_queries()["chart_datasets"])
    assert [r[:4] for r in rows] == [r[:4] for r in expected]
    charts = {r[0] for r in rows}
    assert len(charts) == 7
    assert sum(spark.read.parquet(f"{out}/chart={c}").count() for c in charts) == len(rows)


def test_series_follow_a_list_and_unlisted_labels_come_last(spark):
    df = spark.createDataFrame([("zz", 1), ("b", 2), ("a", 3), (None, 4), ("yy", 5)], "label string, n long")
    assert [r["label"] for r in ordered_series(df, "label", ["n"], order=["b", "a"]).collect()] == ["b", "a", None, "yy", "zz"]
    assert [r["n"] for r in ordered_series(df, "label", ["n"], by=F.desc("n")).collect()] == [5, 4, 3, 2, 1]
    assert {r["label"]: r["share_pct"] for r in share_series(df, "label", "n").collect()}["a"] == 20.0


@pytest.fixture(scope="module")
def stays(spark, sf001):
    return current_stays(read_table(spark, sf001, "admissions")).cache()


def test_forecast_beats_the_recent_mean(spark, stays, sf001):
    held, first = Counter(), {}
    for branch, admitted, length in stays.select("branch_id", "admission_date", "length_of_stay_days").collect():
        first[branch] = min(admitted, first.get(branch, admitted))
        held.update((branch, admitted + k * DAY) for k in range(length or 0))
    last = stays.agg(F.max("admission_date")).first()[0]
    start = last - 27 * DAY
    rows = {(r["branch_id"], r["census_date"]): r for r in jobs.bed_demand_forecast(spark, sf001).collect()}
    assert set(rows) == {(b, start + k * DAY) for b, day in first.items() if day < start for k in range(56)}
    assert all(r["occupied_beds"] == (held[key] if key[1] <= last else None) and r["forecast_beds"] >= 0 for key, r in rows.items())
    past = {key: r for key, r in rows.items() if key[1] <= last}
    plain = sum(abs(sum(held[b, start - k * DAY] for k in range(1, 29)) / 28 - r["occupied_beds"]) for (b, _), r in past.items())
    assert sum(abs(r["forecast_beds"] - r["occupied_beds"]) for r in past.values()) < plain


def test_later_stays_leave_the_back_test_alone(spark, stays):
    last = stays.agg(F.max("admission_date")).first()[0]
    start = last - 27 * DAY
    # The last day stays the same, but all other stays of the back-test go or grow.
    changed = (stays.where((F.col("admission_date") < start) | (F.col("admission_date") == last) | (F.col("admission_id") % 3 == 0))
               .withColumn("length_of_stay_days", F.when(F.col("admission_date") >= start, 50).otherwise(F.col("length_of_stay_days"))))
    one, other = ({(r["branch_id"], r["census_date"]): r["forecast_beds"] for r in bed_demand_forecast(s).collect()} for s in (stays, changed))
    assert all(other[key] == pytest.approx(beds) for key, beds in one.items() if key[1] <= last)
    assert any(other[key] != pytest.approx(beds) for key, beds in one.items() if key[1] > last)


def test_forecast_of_a_young_branch_and_of_nothing(spark, stays):
    # Made up: one patient a day for two days each, since three weeks before the back-test, and a last day.
    rows = [(1, dt.date(2025, 1, 1) + k * DAY, 2) for k in range(21 + 28)] + [(2, dt.date(2025, 2, 18), 9), (1, dt.date(2025, 1, 3), None)]
    young = spark.createDataFrame(rows, "branch_id long, admission_date date, length_of_stay_days long")
    found = bed_demand_forecast(young).collect()
    assert len(found) == 56 and {r["branch_id"] for r in found} == {1}
    assert all(r["forecast_beds"] == pytest.approx(2) for r in found)
    assert bed_demand_forecast(young.where("false")).count() == 0

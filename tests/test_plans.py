"""Plan shape: native expressions only, pruned scans, results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from carepulse import jobs
from carepulse.plans import admissions_reports

REPORTS = ["headline_counts", "operations_kpis", "branch_activity", "revisit_gaps", "running_admissions",
           "doctor_scorecard", "branch_scorecard", "readmissions_within_30_days", "daily_bed_census",
           "patient_retention_cohorts", "load_admission_uploads", "data_quality_summary"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.headline_counts(spark, sf0001))
    assert "ReadSchema: struct<admission_id:bigint,patient_id:bigint,doctor_id:bigint,recorded_at:timestamp>" in text


@pytest.mark.parametrize("name", ["running_admissions", "revisit_gaps", "branch_scorecard", "doctor_scorecard"])
def test_results_survive_repartitioning(spark, odd, name, monkeypatch):
    from carepulse.sources import tables

    before = sorted(map(tuple, getattr(jobs, name)(spark, odd).collect()), key=str)
    original = tables.read_table
    monkeypatch.setattr(jobs, "read_table", lambda s, f, n: original(s, f, n).repartition(13))
    after = sorted(map(tuple, getattr(jobs, name)(spark, odd).collect()), key=str)
    assert before == after


def test_frequent_patients_shuffle_each_stay_once(spark, sf0001):
    assert "Expand" not in plan_text(jobs.frequent_patients(spark, sf0001))


def test_patient_days_get_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(admissions_reports, "_TASK_DAYS", 20)
    stays = spark.range(1_000).selectExpr("id % 500 AS patient_id", "date_add(DATE '2025-01-01', cast(id / 500 AS int)) AS admission_date")
    assert admissions_reports.returner_stats(stays).rdd.getNumPartitions() == 51
    assert admissions_reports.revisit_gaps(stays).count() == 500

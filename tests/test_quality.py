"""Metadata, data-quality and approximate reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators.versions import current_stays
from carepulse.sources.tables import read_table
from tests.compare import duck


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_data_quality_summary(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in jobs.data_quality_summary(spark, folder).collect()}
    for table in jobs.QUALITY_TABLES:
        columns = read_table(spark, folder, table).columns
        parts = ", ".join(f"count(*) - count(\"{c}\"), count(DISTINCT \"{c}\")" for c in columns)
        row = duck(folder, f"SELECT count(*), {parts} FROM {table}")[0]
        for i, c in enumerate(columns):
            assert got[(table, c)] == (row[0], row[1 + 2 * i], row[2 + 2 * i]), (table, c)
    assert len(got) == sum(len(read_table(spark, folder, t).columns) for t in jobs.QUALITY_TABLES)


def test_describe_schema(spark, sf001):
    rows = jobs.describe_schema(spark, sf001).collect()
    admissions = [(r.position, r.column_name, r.data_type) for r in rows if r.table_name == "admissions"]
    assert admissions[0] == (1, "admission_id", "bigint")
    assert (6, "admission_date", "date") in admissions and (13, "recorded_at", "timestamp") in admissions
    assert {r.table_name for r in rows} == set(jobs.SHAPE_TABLES)


def test_check_required_columns_normalises_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`Admission ID` long, `PATIENT_ID` long")
    from carepulse.plans.quality import check_columns
    got = {r.column_name: r.present for r in check_columns(spark, df).collect()}
    assert got["admission_id"] and got["patient_id"] and not got["doctor_id"]
    assert len(got) == 11


def test_preview_rows_come_from_the_table(spark, odd):
    table = read_table(spark, odd, "admissions")
    preview = jobs.preview_admissions(spark, odd)
    assert preview.count() == 10 and preview.columns == table.columns
    assert preview.exceptAll(table).count() == 0


def test_table_shapes(spark, odd):
    got = {r.table_name: (r.row_count, r.column_count) for r in jobs.table_shapes(spark, odd).collect()}
    for name in jobs.SHAPE_TABLES:
        df = read_table(spark, odd, name)
        assert got[name] == (df.count(), len(df.columns))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_patients_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r.period: r.patients_estimate for r in jobs.approx_patients_by_month(spark, folder).collect()}
    exact = dict(duck(folder, "SELECT strftime(admission_date, '%Y-%m'), count(DISTINCT patient_id) FROM admissions GROUP BY 1"))
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n, period


def test_approx_stay_quantiles_positions(spark, sf001):
    stays = current_stays(read_table(spark, sf001, "admissions"))
    known = stays.where(F.col("diagnosis_group").isNotNull() & F.col("length_of_stay_days").isNotNull())
    values = {}
    for r in known.groupBy("diagnosis_group").agg(F.sort_array(F.collect_list("length_of_stay_days")).alias("v")).collect():
        values[r.diagnosis_group] = r.v
    rows = jobs.approx_stay_quantiles(spark, sf001).collect()
    assert {r.diagnosis_group for r in rows} == set(values)
    for r in rows:
        v = values[r.diagnosis_group]
        n = len(v)
        assert r.stays == n
        for q, got in ((0.5, r.p50_los), (0.9, r.p90_los)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9

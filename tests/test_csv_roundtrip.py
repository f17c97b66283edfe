"""CSV loading and export: what is written reads back as the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from carepulse.plans.refresh import export_tables
from carepulse.sources.csv_files import load_csv_tables, normalize_headers, parse_dates
from carepulse.sources.tables import read_table


def test_normalize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Admission Date` long, `admission date` long")
    with pytest.raises(ValueError):
        normalize_headers(df)
    assert normalize_headers(spark.createDataFrame([(1,)], "`Admission Date` long")).columns == ["admission_date"]


def test_parse_dates_strict_and_lenient(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",)], "admission_date string")
    lenient = [r.admission_date for r in parse_dates(df, strict=False).collect()]
    assert lenient == [dt.date(2024, 2, 29), None]
    with pytest.raises(Exception):
        parse_dates(df, strict=True).collect()


def test_export_then_load_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="carepulse-export-")
    tables = {name: read_table(spark, odd, name) for name in ("admissions", "billing", "branches")}
    empty = tables["branches"].limit(0)
    manifest = {r.table_name: r for r in export_tables(
        spark, {**{f"{n}.csv": ("input", df) for n, df in tables.items()}, "nothing": ("report", empty),
                "absent": ("panel", None)}, out).collect()}
    assert manifest["nothing"].status == "skipped: empty" and manifest["absent"].status.startswith("skipped")
    assert not os.path.exists(f"{out}/nothing")
    for name in tables:
        assert manifest[f"{name}.csv"].rows == tables[name].count()
    loaded = load_csv_tables(spark, out, names=("admissions", "billing", "branches", "patients"))
    assert "patients" in loaded.failures
    for name, df in tables.items():
        back = loaded.tables[name].select(*df.columns)
        if name == "admissions":
            back = back.withColumn("recorded_at", back["recorded_at"].cast("timestamp"))
        if name == "billing":
            back = back.withColumn("billed_at", back["billed_at"].cast("timestamp"))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_multi_line_values_and_all_date_columns(spark):
    # Names made up for the test.
    out = tempfile.mkdtemp(prefix="carepulse-csv-")
    with open(f"{out}/patients.csv", "w") as file:
        file.write('patient_id,patient_name,gender,birth_date\n1,"Two\nlines",F,1980-02-03\n2,Plain,M,\n')
    loaded = load_csv_tables(spark, out, names=("patients",), mandatory=(), multi_line=True).tables["patients"]
    assert sorted(map(tuple, loaded.collect())) == [(1, "Two\nlines", "F", dt.date(1980, 2, 3)), (2, "Plain", "M", None)]

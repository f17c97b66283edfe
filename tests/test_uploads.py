"""Upload validation against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carepulse.sources import uploads
from carepulse.sources.tables import read_table

COLUMNS = list(uploads.UPLOAD_COLUMNS)
INT = re.compile(r"^-?[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _date_ok(text):
    if not DATE.match(text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def _fields(text):
    parsed = next(csv.reader([text], delimiter=",", quotechar='"', strict=True))
    return [None if f == "" else f for f in parsed]


def brute_force(rows):
    """(accepted by admission id, rejected by (file, line) -> reason)."""
    files = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, {})[line_no] = line
    accepted, rejected = {}, {}
    for file_name, lines in files.items():
        header = lines.get(1)
        names = None
        if header is not None:
            names = [(f or "").lower().replace(" ", "_") for f in _fields(header.removesuffix("\r"))]
        header_ok = names is not None and sorted(names) == sorted(COLUMNS)
        for line_no, line in sorted(lines.items()):
            if line_no == 1:
                continue
            text = line.removesuffix("\r")
            if text.strip() == "":
                continue
            if not header_ok:
                rejected[(file_name, line_no)] = "bad_header"
                continue
            try:
                fields = _fields(text)
            except csv.Error:
                fields = None
            if fields is None or len(fields) != 12:
                rejected[(file_name, line_no)] = "field_count"
                continue
            row = dict(zip(names, fields))
            if not all(row[c] is not None and INT.match(row[c]) for c in COLUMNS[:5]):
                rejected[(file_name, line_no)] = "bad_id"
            elif not (row["admission_date"] is not None and _date_ok(row["admission_date"])) or (
                    row["discharge_date"] is not None and not _date_ok(row["discharge_date"])):
                rejected[(file_name, line_no)] = "bad_date"
            elif row["length_of_stay_days"] is not None and not INT.match(row["length_of_stay_days"]):
                rejected[(file_name, line_no)] = "bad_number"
            else:
                key = int(row["admission_id"])
                if key not in accepted or (file_name, line_no) > accepted[key][0]:
                    accepted[key] = ((file_name, line_no), row)
    return accepted, rejected


def _made_up_lines(spark):
    # Invented upload lines for the test: quoting, a reordered header, a bad header file.
    header = ",".join(COLUMNS)
    reordered = ",".join(reversed(COLUMNS))
    rows = [
        ("a.csv", 1, header),
        ("a.csv", 2, '1,2,3,4,5,2024-01-01,2024-01-03,2,"Walk-in","Flu, seasonal",Standard,"Says ""hi"""'),
        ("a.csv", 3, "1,2,3,4,5,2024-01-01,,,Walk-in,Flu,Standard,Self\r"),
        ("a.csv", 4, "   "),
        ("a.csv", 5, "x,2,3,4,5,2024-01-01,,1,Walk-in,Flu,Standard,Self"),
        ("a.csv", 6, "7,2,3,4,5,2024-02-30,,1,Walk-in,Flu,Standard,Self"),
        ("a.csv", 7, "8,2,3,4,5,2024-02-03,,1.5,Walk-in,Flu,Standard,Self"),
        ("a.csv", 8, "9,2,3,4,5,2024-02-03,,1,Walk-in,Flu,Standard"),
        ("a.csv", 9, ""),
        ("b.csv", 1, reordered),
        ("b.csv", 2, "Self,Standard,Flu,Walk-in,3,2024-03-05,2024-03-02,10,4,3,2,11"),
        ("c.csv", 1, "admission_id,patient_id"),
        ("c.csv", 2, "1,2"),
        ("c.csv", 3, ""),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _check(spark, lines):
    rows = [tuple(r) for r in lines.collect()]
    accepted, rejected = brute_force(rows)
    got_rejected = {(r.file_name, r.line_no): r.reason for r in uploads.upload_quarantine(lines).collect()}
    assert got_rejected == rejected
    got = {r.admission_id: r for r in uploads.load_admission_uploads(lines).collect()}
    assert set(got) == set(accepted)
    for key, (_, row) in accepted.items():
        g = got[key]
        assert g.patient_id == int(row["patient_id"]) and g.branch_id == int(row["branch_id"])
        assert g.admission_date == dt.date.fromisoformat(row["admission_date"])
        assert g.discharge_date == (dt.date.fromisoformat(row["discharge_date"]) if row["discharge_date"] else None)
        assert g.length_of_stay_days == (int(row["length_of_stay_days"]) if row["length_of_stay_days"] else None)
        assert (g.admission_type, g.diagnosis_group, g.room_class, g.referral_source) == (
            row["admission_type"], row["diagnosis_group"], row["room_class"], row["referral_source"])


def test_made_up_lines(spark):
    lines = _made_up_lines(spark)
    _check(spark, lines)
    reasons = {(r.file_name, r.line_no): r.reason for r in uploads.upload_quarantine(lines).collect()}
    assert reasons[("a.csv", 5)] == "bad_id" and reasons[("a.csv", 6)] == "bad_date"
    assert reasons[("a.csv", 7)] == "bad_number" and reasons[("a.csv", 8)] == "field_count"
    assert reasons[("c.csv", 2)] == "bad_header" and ("c.csv", 3) not in reasons
    accepted = {r.admission_id: r for r in uploads.load_admission_uploads(lines).collect()}
    assert accepted[1].length_of_stay_days is None  # line 3 wins over line 2
    assert accepted[11].referral_source == "Self" and accepted[11].patient_id == 2 and accepted[11].branch_id == 10


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_upload_tables(spark, request, folder_fixture):
    _check(spark, read_table(spark, request.getfixturevalue(folder_fixture), "upload_lines"))


def test_file_report_counts(spark, sf001):
    lines = read_table(spark, sf001, "upload_lines")
    report = uploads.upload_file_report(lines)
    total = report.agg(F.sum("accepted"), F.sum("rejected")).first()
    assert total[1] == uploads.upload_quarantine(lines).count()
    assert total[0] >= uploads.load_admission_uploads(lines).count()


def test_empty_first_field_and_long_quoted_field(spark):
    """Made-up upload lines: the header starts with discharge_date, which is empty for a patient still admitted."""
    from carepulse.sources import uploads

    order = ["discharge_date", *[c for c in uploads.UPLOAD_COLUMNS if c != "discharge_date"]]
    long_text = "x,y" * 40_000
    lines = [",".join(order), f',1,2,3,4,5,2025-01-02,3,Walk-in,"{long_text}",Deluxe,"a ""b"""', ",,2,3,4,5,2025-01-02,3,,,,"]
    df = spark.createDataFrame([("f.csv", k + 1, line) for k, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    row = uploads.load_admission_uploads(df).collect()
    assert [(r["admission_id"], r["discharge_date"], r["diagnosis_group"], r["referral_source"]) for r in row] == [
        (1, None, long_text, 'a "b"')]
    assert [r["reason"] for r in uploads.upload_quarantine(df).collect()] == ["bad_id"]

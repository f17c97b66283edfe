"""Written stay tables: categories, the dashboard extract, merged uploads, and the registry's counts."""

from __future__ import annotations

import os

from carepulse.operators.versions import current_bills, current_stays
from carepulse.plans import stay_tables
from carepulse.sources import registry
from carepulse.sources.tables import read_table, read_tables
from carepulse.streaming.upsert import read_current


def test_conformed_categories(spark, scratch_dir):
    # Spellings made up for the test.
    rows = [(1, " emergency\u00a0", "DELUXE", "Self"), (2, "Walk-in", None, "self-pay"), (3, "", "Deluxe room", " clinic")]
    stays = spark.createDataFrame(rows, "admission_id long, admission_type string, room_class string, referral_source string")
    out = f"{scratch_dir}/conformed"
    written = stay_tables.write_conformed_stays(stays, out)
    assert sorted(map(tuple, written.collect())) == [
        (1, "Emergency", "Deluxe", "Self", 2), (2, "Walk-in", None, "self-pay", 0), (3, "", "Deluxe room", "Clinic", 1)]
    unknown = {(r["column_name"], r["value"]) for r in read_current(spark, f"{out}/unknown_categories").collect()}
    assert unknown == {("referral_source", "self-pay"), ("admission_type", ""), ("room_class", "Deluxe room")}
    # Its own table is a valid input.
    again = stay_tables.write_conformed_stays(written.drop("corrected"), out)
    assert again.count() == 3 and again.where("corrected > 0").count() == 0


def test_extract_has_one_row_per_stay(spark, odd):
    stays, bills = current_stays(read_table(spark, odd, "admissions")), current_bills(read_table(spark, odd, "billing"))
    extract = stay_tables.dashboard_extract(stays, bills, **read_tables(spark, odd, ("patients", "doctors", "departments", "branches")))
    assert extract.count() == stays.count() == extract.select("admission_id").distinct().count()


def test_uploads_merge_once(spark, odd, scratch_dir):
    stays, lines = current_stays(read_table(spark, odd, "admissions")), read_table(spark, odd, "upload_lines")
    out = f"{scratch_dir}/merge"
    first = stay_tables.merge_uploads(stays, lines, out).agg({"stays_added": "sum", "stays_after": "sum"}).first()
    merged = read_current(spark, f"{out}/stays")
    assert merged.count() == merged.select("admission_id").distinct().count() == first["sum(stays_after)"]
    uploaded = spark.read.parquet(f"{out}/merges/1/admissions").count()
    assert first["sum(stays_added)"] + spark.read.parquet(f"{out}/merges/1/clashes").count() == uploaded
    # A merge that stopped while writing left a version without its mark of success.
    merged.limit(5).write.parquet(f"{out}/stays/v=2")
    os.remove(f"{out}/stays/v=2/_SUCCESS")
    again = stay_tables.merge_uploads(read_current(spark, f"{out}/stays").drop("added"), lines, out)
    assert again.where("stays_added > 0").count() == 0
    assert read_current(spark, f"{out}/stays").count() == first["sum(stays_after)"]


def test_existing_stays_are_filtered_before_they_are_grouped(spark, scratch_dir, capsys):
    versions = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "admission_id long, recorded_at long")
    spark.createDataFrame([(1,), (3,)], "admission_id long").write.parquet(f"{scratch_dir}/uploaded")
    taken = stay_tables.taken_ids(current_stays(versions), spark.read.parquet(f"{scratch_dir}/uploaded"))
    assert [r["admission_id"] for r in taken.collect()] == [1]
    taken.explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")


def test_registry_counts(spark, odd, scratch_dir):
    patients = read_table(spark, odd, "patients")
    counts = registry.write_patient_registry(patients, read_table(spark, odd, "admissions"), f"{scratch_dir}/registry").first()
    assert tuple(counts) == (patients.count(), patients.distinct().count(), patients.count() - patients.distinct().count())

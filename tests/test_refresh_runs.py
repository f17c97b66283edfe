"""Whole runs: every exported table reads back with the rows of its report."""

from __future__ import annotations

import os
import tempfile

from carepulse.plans import refresh, revenue_panels
from carepulse.plans.admissions_reports import branch_activity
from carepulse.operators.versions import current_bills, current_stays
from carepulse.sources.tables import INPUT_TABLES, read_table, read_tables


def test_export_manifest_matches_reports(spark, odd):
    out = tempfile.mkdtemp(prefix="carepulse-export-run-")
    manifest = {r.table_name: r for r in refresh.export_report_tables(
        spark, read_tables(spark, odd, INPUT_TABLES), out).collect()}
    assert {"admissions", "billing", "branches", "doctors", "departments", "patients"} <= set(manifest)
    written = [r for r in manifest.values() if r.status == "written"]
    assert len(written) >= 30
    stays = current_stays(read_table(spark, odd, "admissions"))
    assert manifest["admissions"].rows == stays.count()
    assert manifest["billing"].rows == read_table(spark, odd, "billing").count()
    assert manifest["branch_activity"].rows == branch_activity(stays).count()
    for r in written:
        assert r.rows == spark.read.option("header", True).csv(r.path).count(), r.table_name


def test_warehouse_run_writes_every_report(spark, odd):
    out = tempfile.mkdtemp(prefix="carepulse-warehouse-run-")
    for name, df in read_tables(spark, odd, refresh.WAREHOUSE_TABLES).items():
        df.createOrReplaceTempView(name)
    manifest = {r.table_name: r for r in refresh.warehouse_report_run(spark, out).collect()}
    expected = {*refresh.SUMMARY_REPORTS, *refresh.EXPORTED_REPORTS, "column_types",
                *[f"preview_{name}" for name in refresh.WAREHOUSE_TABLES]}
    assert set(manifest) == expected and all(r.status == "written" for r in manifest.values())
    assert manifest["branch_activity"].rows == branch_activity(current_stays(read_table(spark, odd, "admissions"))).count()


def test_dashboard_refresh_writes_reports_charts_and_skips_what_is_empty(spark, odd):
    out = tempfile.mkdtemp(prefix="carepulse-refresh-run-")
    tables = read_tables(spark, odd, INPUT_TABLES)
    tables["patients"] = tables["patients"].where("false")
    tables["billing"] = tables["billing"].drop("payment_method")
    manifest = {r.table_name: r for r in refresh.dashboard_refresh(spark, tables, out).collect()}
    assert set(manifest) == {*INPUT_TABLES, *refresh.EXPORTED_REPORTS, *refresh.PANELS, *refresh.SUMMARY_REPORTS, *refresh.CHARTS}
    assert manifest["patients"].status == "skipped: empty" and not os.path.exists(f"{out}/csv/patients")
    assert manifest["payment_mix"].status == "skipped: not available"
    for r in manifest.values():
        if r.status == "written":
            reader = spark.read.option("header", True).csv if "/csv/" in r.path else spark.read.parquet
            assert reader(r.path).count() == r.rows > 0, r.table_name


def test_stays_and_bills_are_joined_once(spark, odd, tmp_path):
    tables = read_tables(spark, odd, INPUT_TABLES)
    # A bill without a stay, and a stay without a bill.
    tables["billing"] = tables["billing"].where("admission_id % 7 <> 0").unionByName(
        tables["billing"].limit(1).selectExpr("-5L AS admission_id", "* EXCEPT (admission_id)"))
    inputs = refresh.materialise(spark, tables, str(tmp_path))
    stays, bills = current_stays(tables["admissions"]), current_bills(tables["billing"])
    for got, expected in ((inputs.stays, stays), (inputs.bills, bills)):
        assert got.schema.names == expected.schema.names
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    panel = revenue_panels.patient_lifetime_value(inputs.billed, inputs.bills)
    assert "Join" not in panel._jdf.queryExecution().optimizedPlan().toString()
    plain = revenue_panels.patient_lifetime_value(stays, bills)
    assert panel.exceptAll(plain).count() == 0 and plain.exceptAll(panel).count() == 0


def test_exports_are_compressed(spark, tmp_path):
    refresh.write_csv(spark.range(100), f"{tmp_path}/ids")
    assert {f.name.split(".", 1)[1] for f in tmp_path.glob("ids/part-*")} == {"csv.gz"}
    assert spark.read.option("header", True).csv(f"{tmp_path}/ids").count() == 100

"""Whole runs: the dashboard refresh, the warehouse report run and the CSV export.

The current stays and bills feed almost every report. A full run writes them
once as Parquet tables below its output folder (which cuts the lineage, and
survives the loss of executors, unlike a cache) and computes every report
from those tables. Reports are written a few at a time from driver threads;
each write is a distributed job, and only row counts come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.versions import current_bills, current_stays
from carepulse.plans import admissions_reports as R
from carepulse.plans import chart_series as C
from carepulse.plans import quality as Q
from carepulse.plans import revenue_panels as P
from carepulse.sources.tables import INPUT_TABLES, scan_table


@dataclass
class Inputs:
    """The tables a run works on; ``stays`` and ``bills`` are current versions, and ``billed`` joins each stay to its bill."""

    admissions: DataFrame
    billing: DataFrame
    branches: DataFrame
    doctors: DataFrame
    departments: DataFrame
    patients: DataFrame
    stays: DataFrame
    bills: DataFrame
    billed: DataFrame


def materialise(spark: SparkSession, tables: dict[str, DataFrame], work: str) -> Inputs:
    """Resolve current stays and bills once, write them joined to ``work`` and read them back.

    The join keeps stays without a bill and bills without a stay, so one table holds both, and no report joins them again.
    """
    stays, bills = current_stays(tables["admissions"], whole=True), current_bills(tables["billing"], whole=True)
    named = bills.select(*[F.col(c).alias(f"bill_{c}") for c in bills.columns], F.lit(True).alias("is_bill"))
    (stays.withColumn("is_stay", F.lit(True))
     .join(named, F.col("admission_id") == F.col("bill_admission_id"), "full_outer")
     .write.mode("overwrite").parquet(f"{work}/stays_and_bills", compression="zstd"))
    both = spark.read.parquet(f"{work}/stays_and_bills")
    of_bill = {c: F.col(f"bill_{c}").alias(c) for c in bills.columns}
    return Inputs(**{name: tables[name] for name in INPUT_TABLES},
                  stays=both.where("is_stay").select(*stays.columns),
                  bills=both.where("is_bill").select(*of_bill.values()),
                  billed=both.where("is_stay").select(*stays.columns, *[of_bill[c] for c in bills.columns if c not in stays.columns]))


# The 28 admissions reports a refresh exports (the one-row summaries are shown, not exported).
EXPORTED_REPORTS: dict[str, Callable[[Inputs], DataFrame]] = {
    "volume_by_month": lambda i: R.volume_by_month(i.stays),
    "volume_by_year": lambda i: R.volume_by_year(i.stays),
    "volume_growth": lambda i: R.volume_growth(i.stays),
    "admission_type_mix": lambda i: R.admission_type_mix(i.stays),
    "referral_mix": lambda i: R.referral_mix(i.stays),
    "referral_by_type": lambda i: R.referral_by_type(i.stays),
    "branch_activity": lambda i: R.branch_activity(i.stays),
    "branch_volume_growth": lambda i: R.branch_volume_growth(i.stays),
    "branch_emergency_rank": lambda i: R.branch_emergency_rank(i.stays),
    "room_mix": lambda i: R.room_mix(i.stays),
    "type_by_room": lambda i: R.type_by_room(i.stays),
    "upsell_candidates": lambda i: R.upsell_candidates(i.stays),
    "top_diagnoses": lambda i: R.top_diagnoses(i.stays),
    "long_stay_diagnoses": lambda i: R.long_stay_diagnoses(i.stays),
    "stay_bands": lambda i: R.stay_bands(i.stays),
    "visit_segments": lambda i: R.visit_segments(i.stays),
    "frequent_patients": lambda i: R.frequent_patients(i.stays),
    "revisit_gaps": lambda i: R.revisit_gaps(i.stays),
    "fastest_returners": lambda i: R.fastest_returners(i.stays),
    "doctor_load": lambda i: R.doctor_load(i.stays),
    "doctor_emergency_rank": lambda i: R.doctor_emergency_rank(i.stays),
    "department_activity": lambda i: R.department_activity(i.stays),
    "long_stay_departments": lambda i: R.long_stay_departments(i.stays),
    "running_admissions": lambda i: R.running_admissions(i.stays),
    "volume_by_weekday": lambda i: R.volume_by_weekday(i.stays),
    "long_stay_branches": lambda i: R.long_stay_branches(i.stays),
    "digital_share_by_month": lambda i: R.digital_share_by_month(i.stays),
    "channel_comparison": lambda i: R.channel_comparison(i.stays),
}

# The reports that are shown on screen rather than exported.
SUMMARY_REPORTS: dict[str, Callable[[Inputs], DataFrame]] = {
    "headline_counts": lambda i: R.headline_counts(i.stays),
    "operations_kpis": lambda i: R.operations_kpis(i.stays),
    "doctor_load_spread": lambda i: R.doctor_load_spread(i.stays),
}

# The 13 revenue panels.
PANELS: dict[str, Callable[[Inputs], DataFrame]] = {
    "revenue_kpis": lambda i: P.revenue_kpis(i.billed, i.bills),
    "revenue_by_month": lambda i: P.revenue_by_month(i.billed, i.bills),
    "branch_scorecard": lambda i: P.branch_scorecard(i.branches, i.billed, i.bills),
    "doctor_scorecard": lambda i: P.doctor_scorecard(i.doctors, i.billed, i.bills),
    "department_scorecard": lambda i: P.department_scorecard(i.billed, i.bills),
    "diagnosis_revenue": lambda i: P.diagnosis_revenue(i.billed, i.bills),
    "room_revenue": lambda i: P.room_revenue(i.billed, i.bills),
    "payment_mix": lambda i: P.payment_mix(i.bills),
    "referral_revenue": lambda i: P.referral_revenue(i.billed, i.bills),
    "lifetime_value_segments": lambda i: P.lifetime_value_segments(i.billed, i.bills),
    "branch_revenue_growth": lambda i: P.branch_revenue_growth(i.billed, i.bills, i.branches),
    "specialty_revenue": lambda i: P.specialty_revenue(i.doctors, i.billed, i.bills),
    "bed_utilization": lambda i: P.bed_utilization(i.branches, i.billed, i.bills),
}

# Chart datasets, kept as tables next to the exports.
CHARTS: dict[str, Callable[[Inputs], DataFrame]] = {
    "kpi_rows": lambda i: C.kpi_rows(R.operations_kpis(i.stays)),
    "yearly_metrics_long": lambda i: C.yearly_metrics_long(i.stays),
    "busiest_branches": lambda i: C.busiest_branches(i.stays),
    "branches_by_emergency_rate": lambda i: C.branches_by_emergency_rate(i.stays),
    "busiest_doctors": lambda i: C.busiest_doctors(i.stays),
    "top_revenue_diagnoses": lambda i: P.top_revenue_diagnoses(i.billed, i.bills),
    "room_revenue_shares": lambda i: P.room_revenue_shares(i.billed, i.bills),
    "weekday_series": lambda i: C.weekday_series(i.stays),
}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.LongType()),
    T.StructField("path", T.StringType()),
])


def write_csv(df: DataFrame, path: str) -> None:
    """One folder of gzipped CSV files with a header row; quotes inside values are doubled.

    CSV readers unpack gzip on their own, and the files are several times smaller.

    Values are written exactly: Spark's writer would otherwise trim the
    blanks around text, and padded spellings are data here.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path, compression="gzip"))


def _in_parallel(tasks: list[Callable[[], tuple]], parallelism: int) -> list[tuple]:
    """Run independent Spark jobs from a few driver threads; the scheduler interleaves them."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _hadoop_path(spark: SparkSession, path: str):
    """A path with the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Writes ``df`` with ``write`` and returns its number of rows, counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


Make = Callable[[], DataFrame]


def export_tables(spark: SparkSession, tables: dict[str, tuple[str, Make | DataFrame | None]], folder: str,
                  parallelism: int = 4) -> DataFrame:
    """Write every non-empty table as a CSV folder and return a manifest.

    ``tables`` maps a name to its kind and the table, or a function that builds
    it. None, or a ValueError for lack of input columns, lists it as skipped.
    Each table is computed once, and its rows are counted while it is written.
    The folder of one that turns out empty is removed again if this run made it. Up to
    ``parallelism`` tables are built and written at the same time.
    """
    def export(name: str, kind: str, make: Make | DataFrame | None):
        def run() -> tuple:
            try:
                df = make() if callable(make) else make
            except ValueError:
                df = None
            if df is None:
                return (name, kind, "skipped: not available", None, None, None)
            path, files = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}")
            own = not files.exists(path)
            rows = _counted_write(df, lambda out: write_csv(out, path.toString()))
            if rows:
                return (name, kind, "written", rows, len(df.columns), path.toString())
            if own:
                files.delete(path, True)
            return (name, kind, "skipped: empty", 0, len(df.columns), None)
        return run

    entries = _in_parallel([export(name, kind, make) for name, (kind, make) in tables.items()], parallelism)
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def _write_parquet(name: str, kind: str, make: Make, path: str):
    def run() -> tuple:
        df = make()
        rows = _counted_write(df, lambda out: out.write.mode("overwrite").parquet(path))
        return (name, kind, "written", rows, len(df.columns), path)
    return run


def export_report_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Export the six inputs, the 28 admissions reports and the 13 panels as CSV."""
    inputs = materialise(spark, tables, f"{out.rstrip('/')}/_work")
    return export_tables(spark, _export_set(inputs), f"{out.rstrip('/')}/csv")


def _export_set(inputs: Inputs) -> dict[str, tuple[str, Make]]:
    exported: dict[str, tuple[str, Make]] = {
        "admissions": ("input", lambda: R.enrich_admissions(inputs.stays)),
        **{name: ("input", partial(getattr, inputs, name)) for name in INPUT_TABLES if name != "admissions"},
    }
    for kind, group in (("report", EXPORTED_REPORTS), ("panel", PANELS)):
        exported.update({name: (kind, partial(fn, inputs)) for name, fn in group.items()})
    return exported


def dashboard_refresh(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """The whole dashboard run over loaded tables.

    Checks the admissions columns, resolves current stays and bills, exports
    inputs, reports and panels as CSV, writes the summaries and chart
    datasets as Parquet, and returns one manifest of everything written.
    """
    out = out.rstrip("/")
    check = Q.check_columns(spark, tables["admissions"])
    missing = [r["column_name"] for r in check.where(~F.col("present")).collect()]
    if missing:
        raise ValueError(f"admissions lacks required columns: {missing}")
    inputs = materialise(spark, tables, f"{out}/_work")
    manifest = export_tables(spark, _export_set(inputs), f"{out}/csv")
    tasks = [_write_parquet(name, kind, partial(fn, inputs), f"{out}/{kind}/{name}")
             for kind, group in (("summary", SUMMARY_REPORTS), ("chart", CHARTS)) for name, fn in group.items()]
    extras = _in_parallel(tasks, 4)
    return manifest.unionByName(spark.createDataFrame(extras, MANIFEST_SCHEMA))


WAREHOUSE_TABLES = ("admissions", "billing", "branches", "doctors", "departments")


def warehouse_report_run(spark: SparkSession, out: str, prefix: str = "") -> DataFrame:
    """The SQL-style run against catalog tables: previews, column types, then 31 reports.

    Tables are resolved by (optionally qualified) name in the session
    catalog. Previews, the schema listing and every report are written as
    Parquet under ``out``; the manifest lists them with their row counts.
    """
    out = out.rstrip("/")
    tables = {name: scan_table(spark, f"{prefix}{name}") for name in WAREHOUSE_TABLES}
    current_stays(tables["admissions"], whole=True).write.mode("overwrite").parquet(f"{out}/_work/current_stays")
    stays = spark.read.parquet(f"{out}/_work/current_stays")
    outputs: dict[str, tuple[str, Make]] = {
        f"preview_{name}": ("preview", partial(Q.preview, df)) for name, df in tables.items()}
    outputs["column_types"] = ("schema", partial(Q.describe_schema, spark, tables))
    inputs = Inputs(admissions=tables["admissions"], billing=tables["billing"], branches=tables["branches"],
                    doctors=tables["doctors"], departments=tables["departments"], patients=None, stays=stays,
                    bills=None, billed=None)
    for group in (SUMMARY_REPORTS, EXPORTED_REPORTS):
        outputs.update({name: ("report", partial(fn, inputs)) for name, fn in group.items()})
    tasks = [_write_parquet(name, kind, make, f"{out}/{name}") for name, (kind, make) in outputs.items()]
    return spark.createDataFrame(_in_parallel(tasks, 4), MANIFEST_SCHEMA)

"""Ready-to-run jobs: each reads the tables it needs from a folder and returns a report.

Every job has the signature ``job(spark, folder) -> DataFrame`` where
``folder`` holds one ``<table>.parquet`` dataset per table. Jobs only build
lazy plans; the caller decides whether to show, write or collect. Jobs that
produce tables (uploads, registry, conformed stays, the dashboard extract) write
them to a new folder below the shared work folder and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.versions import current_bills, current_stays
from carepulse.plans import admissions_reports as R
from carepulse.plans import chart_series as C
from carepulse.plans import bed_forecast, clusters, drilldown, nightly_summary
from carepulse.plans import branch_comparisons as comparisons
from carepulse.plans import expected_bills as estimates
from carepulse.plans import quality as Q
from carepulse.plans import revenue_panels as P
from carepulse.plans import stay_history as history
from carepulse.plans import stay_insights as SI
from carepulse.plans import stay_tables as ST
from carepulse.plans import trends as TR
from carepulse.session import work_folder
from carepulse.sources import registry, uploads
from carepulse.sources.tables import INPUT_TABLES, read_table, read_tables


def _stays(spark: SparkSession, folder: str) -> DataFrame:
    return current_stays(read_table(spark, folder, "admissions"))


def _bills(spark: SparkSession, folder: str) -> DataFrame:
    return current_bills(read_table(spark, folder, "billing"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_folder(spark)}/{name}-{uuid.uuid4().hex}"


# ------------------------------------------------------- admissions reports ---

def headline_counts(spark, folder): return R.headline_counts(_stays(spark, folder))
def operations_kpis(spark, folder): return R.operations_kpis(_stays(spark, folder))
def volume_by_month(spark, folder): return R.volume_by_month(_stays(spark, folder))
def volume_by_year(spark, folder): return R.volume_by_year(_stays(spark, folder))
def volume_growth(spark, folder): return R.volume_growth(_stays(spark, folder))
def admission_type_mix(spark, folder): return R.admission_type_mix(_stays(spark, folder))
def referral_mix(spark, folder): return R.referral_mix(_stays(spark, folder))
def referral_by_type(spark, folder): return R.referral_by_type(_stays(spark, folder))
def referral_by_type_discovered(spark, folder): return R.referral_by_type_discovered(_stays(spark, folder))
def branch_activity(spark, folder): return R.branch_activity(_stays(spark, folder))
def branch_volume_growth(spark, folder): return R.branch_volume_growth(_stays(spark, folder))
def branch_emergency_rank(spark, folder): return R.branch_emergency_rank(_stays(spark, folder))
def branch_emergency_dense_rank(spark, folder): return R.branch_emergency_dense_rank(_stays(spark, folder))
def room_mix(spark, folder): return R.room_mix(_stays(spark, folder))
def type_by_room(spark, folder): return R.type_by_room(_stays(spark, folder))
def upsell_candidates(spark, folder): return R.upsell_candidates(_stays(spark, folder))
def top_diagnoses(spark, folder): return R.top_diagnoses(_stays(spark, folder))
def long_stay_diagnoses(spark, folder): return R.long_stay_diagnoses(_stays(spark, folder))
def stay_bands(spark, folder): return R.stay_bands(_stays(spark, folder))
def stay_bands_banded(spark, folder): return R.stay_bands_banded(_stays(spark, folder))
def visit_segments(spark, folder): return R.visit_segments(_stays(spark, folder))
def frequent_patients(spark, folder): return R.frequent_patients(_stays(spark, folder))
def revisit_gaps(spark, folder): return R.revisit_gaps(_stays(spark, folder))
def fastest_returners(spark, folder): return R.fastest_returners(_stays(spark, folder))
def doctor_load(spark, folder): return R.doctor_load(_stays(spark, folder))
def doctor_emergency_rank(spark, folder): return R.doctor_emergency_rank(_stays(spark, folder))
def doctor_load_spread(spark, folder): return R.doctor_load_spread(_stays(spark, folder))
def department_activity(spark, folder): return R.department_activity(_stays(spark, folder))
def long_stay_departments(spark, folder): return R.long_stay_departments(_stays(spark, folder))
def running_admissions(spark, folder): return R.running_admissions(_stays(spark, folder))
def volume_by_weekday(spark, folder): return R.volume_by_weekday(_stays(spark, folder))
def long_stay_branches(spark, folder): return R.long_stay_branches(_stays(spark, folder))
def digital_share_by_month(spark, folder): return R.digital_share_by_month(_stays(spark, folder))
def channel_comparison(spark, folder): return R.channel_comparison(_stays(spark, folder))
def enrich_admissions(spark, folder): return R.enrich_admissions(_stays(spark, folder))


# ----------------------------------------------------------- revenue panels ---

def revenue_kpis(spark, folder): return P.revenue_kpis(_stays(spark, folder), _bills(spark, folder))
def revenue_by_month(spark, folder): return P.revenue_by_month(_stays(spark, folder), _bills(spark, folder))


def branch_scorecard(spark, folder):
    return P.branch_scorecard(_table(spark, folder, "branches"), _stays(spark, folder), _bills(spark, folder))


def doctor_scorecard(spark, folder):
    return P.doctor_scorecard(_table(spark, folder, "doctors"), _stays(spark, folder), _bills(spark, folder))


def doctor_department_scorecard(spark, folder):
    return P.doctor_department_scorecard(_table(spark, folder, "doctors"), _stays(spark, folder),
                                         _bills(spark, folder))


def department_scorecard(spark, folder): return P.department_scorecard(_stays(spark, folder), _bills(spark, folder))
def diagnosis_revenue(spark, folder): return P.diagnosis_revenue(_stays(spark, folder), _bills(spark, folder))
def room_revenue(spark, folder): return P.room_revenue(_stays(spark, folder), _bills(spark, folder))
def payment_mix(spark, folder): return P.payment_mix(_bills(spark, folder))
def unpaid_bill_ageing(spark, folder): return P.unpaid_bill_ageing(_stays(spark, folder), _bills(spark, folder))
def referral_revenue(spark, folder): return P.referral_revenue(_stays(spark, folder), _bills(spark, folder))


def patient_lifetime_value(spark, folder):
    return P.patient_lifetime_value(_stays(spark, folder), _bills(spark, folder))


def lifetime_value_segments(spark, folder):
    return P.lifetime_value_segments(_stays(spark, folder), _bills(spark, folder))


def branch_revenue_growth(spark, folder):
    return P.branch_revenue_growth(_stays(spark, folder), _bills(spark, folder), _table(spark, folder, "branches"))


def specialty_revenue(spark, folder):
    return P.specialty_revenue(_table(spark, folder, "doctors"), _stays(spark, folder), _bills(spark, folder))


def bed_utilization(spark, folder):
    return P.bed_utilization(_table(spark, folder, "branches"), _stays(spark, folder), _bills(spark, folder))


def branch_month_revenue(spark, folder):
    return P.branch_month_revenue(_stays(spark, folder), _bills(spark, folder))


# ------------------------------------------------------------ chart datasets ---

def kpi_rows(spark, folder): return C.kpi_rows(R.operations_kpis(_stays(spark, folder)))
def yearly_metrics_long(spark, folder): return C.yearly_metrics_long(_stays(spark, folder))
def busiest_branches(spark, folder): return C.busiest_branches(_stays(spark, folder))
def branches_by_emergency_rate(spark, folder): return C.branches_by_emergency_rate(_stays(spark, folder))
def busiest_doctors(spark, folder): return C.busiest_doctors(_stays(spark, folder))
def weekday_series(spark, folder): return C.weekday_series(_stays(spark, folder))


def chart_datasets(spark, folder):
    return C.write_chart_datasets(_stays(spark, folder), _new_folder(spark, "charts"))


def top_revenue_diagnoses(spark, folder):
    return P.top_revenue_diagnoses(_stays(spark, folder), _bills(spark, folder))


def room_revenue_shares(spark, folder):
    return P.room_revenue_shares(_stays(spark, folder), _bills(spark, folder))


# ------------------------------------------------- data quality and metadata ---

QUALITY_TABLES = ("admissions", "billing", "patients", "doctors", "branches", "departments", "upload_lines")
SHAPE_TABLES = ("admissions", "billing", "patients", "doctors", "branches", "departments")


def data_quality_summary(spark, folder):
    return Q.data_quality_summary(read_tables(spark, folder, QUALITY_TABLES))


def describe_schema(spark, folder):
    return Q.describe_schema(spark, read_tables(spark, folder, SHAPE_TABLES))


def table_shapes(spark, folder):
    return Q.table_shapes(read_tables(spark, folder, SHAPE_TABLES))


def check_required_columns(spark, folder):
    return Q.check_columns(spark, _table(spark, folder, "admissions"))


def preview_admissions(spark, folder): return Q.preview(_table(spark, folder, "admissions"))
def stay_length_mismatches(spark, folder): return Q.stay_length_mismatches(_stays(spark, folder))


def orphan_bills(spark, folder):
    return Q.orphan_bills(_bills(spark, folder), _table(spark, folder, "admissions"))


def late_arrival_audit(spark, folder): return Q.late_arrival_audit(_table(spark, folder, "admissions"))


# ------------------------------------------------------------------ sources ---

def load_admission_uploads(spark, folder):
    out = _new_folder(spark, "uploads")
    uploads.ingest_uploads(_table(spark, folder, "upload_lines"), out)
    return spark.read.parquet(f"{out}/admissions")


def upload_quarantine(spark, folder):
    out = _new_folder(spark, "uploads")
    uploads.ingest_uploads(_table(spark, folder, "upload_lines"), out)
    return spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "reason")


def upload_merge_run(spark, folder):
    return ST.merge_uploads(_stays(spark, folder), _table(spark, folder, "upload_lines"), _new_folder(spark, "merged_stays"))


def patient_registry_load(spark, folder):
    out = _new_folder(spark, "registry")
    registry.write_patient_registry(_table(spark, folder, "patients"), _table(spark, folder, "admissions"), out)
    return spark.read.parquet(f"{out}/patients")


# ------------------------------------------- patients and clinicians by branch ---

def stays_by_age_band(spark, folder):
    return SI.stays_by_age_band(_stays(spark, folder), _bills(spark, folder), _table(spark, folder, "patients"))


def patient_catchment(spark, folder):
    return SI.patient_catchment(_stays(spark, folder), _table(spark, folder, "patients"), _table(spark, folder, "branches"))


def doctor_share_of_branch(spark, folder): return SI.doctor_share_of_branch(_stays(spark, folder), _bills(spark, folder))
def care_episodes(spark, folder): return SI.care_episodes(_stays(spark, folder), _bills(spark, folder))
def key_integrity_audit(spark, folder): return SI.key_integrity_audit(read_tables(spark, folder, SHAPE_TABLES))


def month_close_restatement(spark, folder):
    return SI.month_close_restatement(_table(spark, folder, "admissions"), _table(spark, folder, "billing"))


def conform_stay_categories(spark, folder):
    return ST.write_conformed_stays(_stays(spark, folder), _new_folder(spark, "conformed_stays"))


def stay_dashboard_extract(spark, folder):
    tables = read_tables(spark, folder, ("patients", "doctors", "departments", "branches"))
    extract = ST.dashboard_extract(_stays(spark, folder), _bills(spark, folder), **tables)
    return ST.write_dashboard_extract(extract, _new_folder(spark, "dashboard_extract"))


def stay_history(spark, folder):
    return history.write_stay_history(_table(spark, folder, "admissions"), _table(spark, folder, "billing"), _new_folder(spark, "stay_history"))


def nightly_summary_refresh(spark, folder):
    """Takes in all days but the last, and then the last one as a nightly run would."""
    admissions, billing = _table(spark, folder, "admissions"), _table(spark, folder, "billing")
    out = _new_folder(spark, "nightly_summary")
    last = nightly_summary.last_arrival(admissions, billing) or 0
    for day in (last - 1, last):
        nightly_summary.take_in_days(admissions, billing, out, day)
    return nightly_summary.read_changes(spark, out)


# ----------------------------------------------------------- fair comparisons ---

def expected_bills(spark, folder): return estimates.expected_bills(_stays(spark, folder), _bills(spark, folder))


def case_mix_stay_index(spark, folder): return comparisons.case_mix_stay_index(_stays(spark, folder))


def revenue_growth_drivers(spark, folder):
    return comparisons.revenue_growth_drivers(_stays(spark, folder), _bills(spark, folder))


def first_year_value_by_source(spark, folder):
    return comparisons.first_year_value_by_source(_stays(spark, folder), _bills(spark, folder))


def region_time_drilldown(spark, folder):
    return drilldown.region_time_drilldown(_stays(spark, folder), _bills(spark, folder), _table(spark, folder, "branches"))


# ------------------------------------------------------------------- trends ---

def daily_bed_census(spark, folder): return TR.daily_bed_census(_stays(spark, folder))
def readmissions_within_30_days(spark, folder): return TR.readmissions_within_days(_stays(spark, folder))
def patient_retention_cohorts(spark, folder): return TR.patient_retention_cohorts(_stays(spark, folder))
def approx_patients_by_month(spark, folder): return TR.approx_patients_by_month(_table(spark, folder, "admissions"))
def approx_stay_quantiles(spark, folder): return TR.approx_stay_quantiles(_stays(spark, folder))
def bed_demand_forecast(spark, folder): return bed_forecast.bed_demand_forecast(_stays(spark, folder))


def patient_value_clusters(spark, folder):
    return clusters.patient_value_clusters(P.patient_lifetime_value(_stays(spark, folder), _bills(spark, folder)))

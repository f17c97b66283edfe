"""Eight made-up admissions that pin ties, nulls, idle entities and zero divisors."""

from __future__ import annotations

import datetime as dt

import pytest

from carepulse.plans import admissions_reports as R
from carepulse.plans import revenue_panels as P

ADMISSIONS = [
    (1, 1, 1, 1, 1, "2024-01-07", 1, "Emergency", "A", "Standard", "Corporate Partner"),
    (2, 1, 1, 1, 1, "2024-01-07", 3, "Walk-in", "A", "Deluxe", "Corporate Partner"),
    (3, 1, 2, 2, 2, "2024-03-01", 4, "Emergency", "B", "Executive", "Digital Appointment"),
    (4, 2, 2, 2, 2, "2024-03-04", 6, "Emergency", "B", "Standard", "Insurance Network"),
    (5, 2, 1, 2, 1, "2025-01-06", 7, "Emergency", "A", "Standard", "Digital Appointment"),
    (6, 3, 2, 2, 3, "2025-01-31", 0, "Emergency", "B", "Deluxe", "Insurance Network"),
    (7, 4, 1, 1, 3, "2025-02-01", None, None, None, "Standard", None),
    (8, 5, 2, 2, 3, "2025-02-02", 4, "Referral", "B", "Standard", "Insurance Network"),
]
BILLING = [(1, 100, "Paid"), (2, 200, "Paid"), (3, 300, "Pending"), (4, 401, "Paid"), (5, 500, "Pending"),
           (6, 600, "Paid")]


@pytest.fixture(scope="module")
def edge(spark):
    stays = spark.createDataFrame(
        [a[:5] + (dt.date.fromisoformat(a[5]), None) + a[6:] for a in ADMISSIONS],
        "admission_id long, patient_id long, doctor_id long, department_id long, branch_id long, "
        "admission_date date, discharge_date date, length_of_stay_days long, admission_type string, "
        "diagnosis_group string, room_class string, referral_source string")
    bills = spark.createDataFrame(
        [(a, n, n, 0, 0, n, "Cash", s, dt.datetime(2025, 3, 1)) for a, n, s in BILLING],
        "admission_id long, gross_charge_idr long, net_revenue_idr long, insurance_covered_idr long, "
        "discount_idr long, out_of_pocket_idr long, payment_method string, payment_status string, billed_at timestamp")
    branches = spark.createDataFrame([(b, f"B{b}", "C", "P", "A", cap, 2000) for b, cap in ((1, 10), (2, 1), (3, 0), (4, 5))],
                                     "branch_id long, branch_name string, city string, province string, "
                                     "hospital_tier string, bed_capacity long, opening_year long")
    doctors = spark.createDataFrame([(1, "D1", "Cardiology", "F", 10), (2, "D2", "Neurology", "M", 20),
                                     (3, "D3", "Cardiology", "F", 30)],
                                    "doctor_id long, doctor_name string, specialty string, gender string, "
                                    "years_experience long")
    return stays, bills, branches, doctors


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_operations_kpis(edge):
    r = R.operations_kpis(edge[0]).first()
    assert (r.admissions, r.patients, r.avg_los, r.emergency_pct) == (8, 5, 3.57, 62.5)


def test_volume_growth_skips_missing_months(edge):
    r = rows_by(R.volume_growth(edge[0]), "period")
    assert r["2024-01"].growth_pct is None and r["2024-03"].previous_admissions == 2
    assert r["2024-03"].growth_pct == 0.0


def test_branch_volume_growth(edge):
    rows = R.branch_volume_growth(edge[0]).collect()
    assert [(r.branch_id, r.base_admissions, r.target_admissions, r.growth_pct) for r in rows] == [(1, 2, 1, -50.0)]


def test_emergency_ranks(edge):
    ranks = {r.branch_id: r.emergency_rank for r in R.branch_emergency_rank(edge[0]).collect()}
    dense = {r.branch_id: r.emergency_rank for r in R.branch_emergency_dense_rank(edge[0]).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3} and dense == {1: 1, 2: 1, 3: 2}


def test_upsell(edge):
    got = {r.referral_source: r.room_pct for r in R.upsell_candidates(edge[0]).collect()}
    assert got == {"Corporate Partner": 50.0, "Insurance Network": 66.7}
    filtered = {r.referral_source: r.room_pct for r in R.upsell_candidates(edge[0], denominator="filtered").collect()}
    assert filtered == {"Corporate Partner": 100.0, "Insurance Network": 100.0}


def test_stay_bands(edge):
    bands = rows_by(R.stay_bands(edge[0]), "diagnosis_group")
    assert tuple(bands["A"])[1:] == (2, 0, 1, 3) and tuple(bands["B"])[1:] == (0, 3, 0, 4)
    banded = rows_by(R.stay_bands_banded(edge[0]), "diagnosis_group")
    assert banded["B"].total == 3 and banded["B"].other_stays == 1 and None not in banded


def test_visit_segments(edge):
    got = {r.segment: r.patients for r in R.visit_segments(edge[0]).collect()}
    assert got == {"1 visit": 3, "2 visits": 1, "3-5 visits": 1}


def test_revisit_gaps(edge):
    got = sorted((r.patient_id, r.gap_days) for r in R.revisit_gaps(edge[0]).collect())
    assert got == [(1, 0), (1, 54), (2, 308)]


def test_weekday_index(edge):
    sunday = rows_by(R.volume_by_weekday(edge[0]), "day_name")["Sunday"]
    monday_first = rows_by(R.volume_by_weekday(edge[0], week_start="monday"), "day_name")["Sunday"]
    assert (sunday.admissions, sunday.day_index, monday_first.day_index) == (3, 1, 6)


def test_channels(edge):
    assert {r.channel: r.admissions for r in R.channel_comparison(edge[0]).collect()} == {
        "Digital": 2, "Non-Digital": 6}


def test_revenue_kpis(edge):
    r = P.revenue_kpis(edge[0], edge[1]).first()
    assert (r.net, r.avg_net, r.paid_pct) == (2101, 350.0, 50.0)


def test_branch_scorecard(edge):
    stays, bills, branches, _ = edge
    card = rows_by(P.branch_scorecard(branches, stays, bills), "branch_id")
    assert card[2].net_per_admission == 351.0 and card[3].net_per_admission == 200.0
    assert (card[4].admissions, card[4].net, card[4].net_per_admission, card[4].emergency_pct) == (0, 0, None, None)
    assert card[3].admissions_per_bed is None


def test_doctor_grains(edge):
    stays, bills, _, doctors = edge
    by_doctor = P.doctor_scorecard(doctors, stays, bills).collect()
    assert sorted(r.doctor_id for r in by_doctor) == [1, 2, 3]
    by_department = P.doctor_department_scorecard(doctors, stays, bills).collect()
    assert sorted((r.doctor_id, r.department_id) for r in by_department) == [(1, 1), (1, 2), (2, 2)]


def test_specialty_experience(edge):
    stays, bills, _, doctors = edge
    got = rows_by(P.specialty_revenue(doctors, stays, bills), "specialty")
    plain = rows_by(P.specialty_revenue(doctors, stays, bills, weight="doctor"), "specialty")
    assert got["Cardiology"].avg_experience == 14.0 and plain["Cardiology"].avg_experience == 20.0
    assert got["Cardiology"].doctors == 2


def test_bed_utilization(edge):
    stays, bills, branches, _ = edge
    got = {r.branch_id: r.utilization_pct for r in P.bed_utilization(branches, stays, bills).collect()}
    assert got == {1: 0.3, 2: 2.7, 3: None, 4: 0.0}
    idle = rows_by(P.bed_utilization(branches, stays, bills), "branch_id")[4]
    assert (idle.bed_days, idle.net, idle.net_per_bed) == (0, None, None)


def test_revenue_kpis_without_payment_status(spark, odd):
    from carepulse.operators.versions import current_bills, current_stays
    from carepulse.plans.revenue_panels import revenue_kpis
    from carepulse.sources.tables import read_table

    bills = current_bills(read_table(spark, odd, "billing")).drop("payment_status")
    assert revenue_kpis(current_stays(read_table(spark, odd, "admissions")), bills).first()["paid_pct"] == 0

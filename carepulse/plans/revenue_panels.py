"""Revenue panels: stays joined with their current bill.

Functions take ``stays`` and ``bills`` (current versions) plus dimension
tables where needed. Facts are aggregated by the dimension key *before* they
meet the dimension, so a dimension join never sees fact-sized input. Money
sums skip nulls and are 0 when nothing is billed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.rounding import percent, ratio
from carepulse.operators.ranking import dense_rank_desc, small_rank, top_k
from carepulse.operators.shares import growth_pct, with_previous, with_shares
from carepulse.operators.versions import billed_stays
from carepulse.session import written

LOS = M.LOS
GROSS, NET, INSURED, DISCOUNT, OOP = (
    "gross_charge_idr", "net_revenue_idr", "insurance_covered_idr", "discount_idr", "out_of_pocket_idr")


def _money(*pairs: tuple[str, str]):
    return [M.sum_or_zero(column).alias(name) for name, column in pairs]


# ------------------------------------------------------------------ summary ---

def revenue_kpis(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """One-row revenue summary: volumes, mean stay, totals, mean bill, emergency and paid shares.

    Bills without a payment status count as unpaid, also if the table has no such column.
    """
    ab = billed_stays(stays, bills)
    paid = M.count_value("payment_status", M.PAID) if "payment_status" in bills.columns else F.count_if(F.lit(False))
    base = ab.agg(
        M.rows().alias("admissions"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("doctor_id").alias("doctors"),
        M.mean_rounded(LOS, 1).alias("avg_los"),
        *_money(("gross", GROSS), ("net", NET), ("insured", INSURED), ("discount", DISCOUNT),
                ("out_of_pocket", OOP)),
        M.mean_rounded(NET, 0).alias("avg_net"),
        M.mean_rounded(GROSS, 0).alias("avg_gross"),
        M.count_value("admission_type", M.EMERGENCY).alias("__emergencies"),
        paid.alias("__paid"))
    return base.select(
        "admissions", "patients", "doctors", "avg_los", "gross", "net", "insured", "discount",
        "out_of_pocket", "avg_net", "avg_gross",
        percent(F.col("__emergencies"), F.col("admissions"), 1).alias("emergency_pct"),
        percent(F.col("__paid"), F.col("admissions"), 1).alias("paid_pct"))


def revenue_by_month(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Monthly stays and revenue with month-over-month net growth."""
    monthly = (billed_stays(stays, bills)
               .groupBy(M.period().alias("period"), M.year_of().alias("year"), M.month_of().alias("month"))
               .agg(M.rows().alias("admissions"), *_money(("gross", GROSS), ("net", NET)),
                    F.avg(NET).alias("avg_net")))
    return (with_previous(monthly, "net", "period", "previous_net")
            .withColumn("growth_pct", growth_pct("net", "previous_net"))
            .select("period", "year", "month", "admissions", "gross", "net", "avg_net", "previous_net", "growth_pct")
            .orderBy("period"))


def branch_month_revenue(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Stays and net revenue per branch and month, with growth on the branch's previous month."""
    monthly = (billed_stays(stays, bills)
               .groupBy("branch_id", M.period().alias("period"))
               .agg(M.rows().alias("admissions"), *_money(("net", NET))))
    return (with_previous(monthly, "net", "period", "previous_net", partition_by=["branch_id"])
            .withColumn("growth_pct", growth_pct("net", "previous_net"))
            .orderBy("branch_id", "period"))


# --------------------------------------------------------------- scorecards ---

def _branch_facts(stays: DataFrame, bills: DataFrame) -> DataFrame:
    return billed_stays(stays, bills).groupBy("branch_id").agg(
        M.rows().alias("admissions"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("doctor_id").alias("doctors"),
        F.sum(LOS).alias("__los_sum"), F.count(LOS).alias("__los_n"),
        M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
        *_money(("gross", GROSS), ("net", NET)))


def branch_scorecard(branches: DataFrame, stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Scorecard for every complete branch row, idle branches included, with dense ranks."""
    listed = branches.where(
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull() & F.col("city").isNotNull()
        & F.col("province").isNotNull() & F.col("hospital_tier").isNotNull() & F.col("bed_capacity").isNotNull()
    ).select("branch_id", "branch_name", "city", "province", "hospital_tier", "bed_capacity")
    joined = listed.join(_branch_facts(stays, bills), "branch_id", "left")
    zero = F.lit(0).cast("long")
    card = joined.select(
        "branch_id", "branch_name", "city", "province", "hospital_tier", "bed_capacity",
        F.coalesce("admissions", zero).alias("admissions"),
        F.coalesce("patients", zero).alias("patients"),
        F.coalesce("doctors", zero).alias("doctors"),
        ratio(F.col("__los_sum"), F.col("__los_n"), 1).alias("avg_los"),
        F.coalesce("emergencies", zero).alias("emergencies"),
        F.coalesce("gross", zero).alias("gross"),
        F.coalesce("net", zero).alias("net"))
    card = card.select(
        "*",
        percent(F.col("emergencies"), F.col("admissions"), 1).alias("emergency_pct"),
        ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission"),
        ratio(F.col("admissions"), F.col("bed_capacity"), 2).alias("admissions_per_bed"))
    card = small_rank(card, [F.desc("net")], "net_rank", dense=True)
    card = small_rank(card, [F.desc("admissions")], "volume_rank", dense=True)
    return card.orderBy("net_rank", "branch_id")


def _doctor_facts(stays: DataFrame, bills: DataFrame, keys: list[str]) -> DataFrame:
    return billed_stays(stays, bills).groupBy(*keys).agg(
        M.rows().alias("admissions"),
        F.sum(LOS).alias("__los_sum"), F.count(LOS).alias("__los_n"),
        M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
        *_money(("gross", GROSS), ("net", NET)))


def _complete_doctors(doctors: DataFrame) -> DataFrame:
    return doctors.where(F.col("doctor_name").isNotNull() & F.col("specialty").isNotNull()
                         & F.col("gender").isNotNull() & F.col("years_experience").isNotNull())


def doctor_scorecard(doctors: DataFrame, stays: DataFrame, bills: DataFrame,
                     by_department: bool | None = False) -> DataFrame:
    """Scorecard for every complete doctor row, idle doctors included, with dense ranks.

    ``by_department=True`` switches to doctor × department grain (see
    ``doctor_department_scorecard``). Ranks are computed with a distributed
    dense rank because the doctor list grows with the data.
    """
    if by_department is None:
        by_department = "department_id" not in doctors.columns
    if by_department:
        return doctor_department_scorecard(doctors, stays, bills)
    listed = _complete_doctors(doctors).select("doctor_id", "doctor_name", "specialty", "gender", "years_experience")
    joined = listed.join(_doctor_facts(stays, bills, ["doctor_id"]), "doctor_id", "left")
    zero = F.lit(0).cast("long")
    card = joined.select(
        "doctor_id", "doctor_name", "specialty", "gender", "years_experience",
        F.coalesce("admissions", zero).alias("admissions"),
        ratio(F.col("__los_sum"), F.col("__los_n"), 1).alias("avg_los"),
        F.coalesce("emergencies", zero).alias("emergencies"),
        F.coalesce("gross", zero).alias("gross"),
        F.coalesce("net", zero).alias("net"))
    # Ranking reads the card several times.
    card = written(card.withColumn("net_per_admission", ratio(F.col("net"), F.col("admissions"), 0)), "doctor-card")
    card = dense_rank_desc(card, "net", "net_rank", tie="doctor_id")
    return dense_rank_desc(card, "admissions", "volume_rank", tie="doctor_id")


def doctor_department_scorecard(doctors: DataFrame, stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Doctor scorecard per doctor and the department recorded on each stay.

    Only doctors with stays appear; ``net_rank`` is a dense rank over all rows.
    """
    listed = _complete_doctors(doctors).select("doctor_id", "doctor_name", "specialty")
    facts = _doctor_facts(stays, bills, ["doctor_id", "department_id"])
    card = listed.join(facts, "doctor_id", "inner").select(
        "doctor_id", "department_id", "doctor_name", "specialty", "admissions",
        ratio(F.col("__los_sum"), F.col("__los_n"), 1).alias("avg_los"),
        "emergencies", "net",
        ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission"))
    return dense_rank_desc(written(card, "doctor-card"), "net", "net_rank", tie="doctor_id")


def department_scorecard(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Per-department volume, patients, doctors, stay, emergency share, revenue and rank."""
    card = (billed_stays(stays, bills).groupBy("department_id")
            .agg(M.rows().alias("admissions"),
                 F.countDistinct("patient_id").alias("patients"),
                 F.countDistinct("doctor_id").alias("doctors"),
                 M.mean_rounded(LOS, 1).alias("avg_los"),
                 M.count_value("admission_type", M.EMERGENCY).alias("__emergencies"),
                 *_money(("net", NET)))
            .select("department_id", "admissions", "patients", "doctors", "avg_los",
                    percent(F.col("__emergencies"), F.col("admissions"), 1).alias("emergency_pct"),
                    "net", ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission")))
    return small_rank(card, [F.desc("net")], "net_rank", dense=True).orderBy(F.desc("net"), "department_id")


# ---------------------------------------------------------------- categories ---

def diagnosis_revenue(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Revenue, insurance and out-of-pocket per diagnosis group, with ratios and rank."""
    card = (billed_stays(stays, bills).where(F.col("diagnosis_group").isNotNull())
            .groupBy("diagnosis_group")
            .agg(M.rows().alias("admissions"), M.mean_rounded(LOS, 1).alias("avg_los"),
                 *_money(("gross", GROSS), ("net", NET), ("insured", INSURED), ("out_of_pocket", OOP)))
            .select("*",
                    ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission"),
                    ratio(F.col("gross"), F.col("admissions"), 0).alias("gross_per_admission"),
                    percent(F.col("insured"), F.col("gross"), 1).alias("insured_pct")))
    return small_rank(card, [F.desc("net")], "net_rank", dense=True).orderBy("net_rank", "diagnosis_group")


def room_revenue(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Volume and revenue per room class with shares of stays and of net revenue."""
    card = (billed_stays(stays, bills).where(F.col("room_class").isNotNull())
            .groupBy("room_class")
            .agg(M.rows().alias("admissions"), M.mean_rounded(LOS, 1).alias("avg_los"),
                 *_money(("gross", GROSS), ("net", NET)))
            .select("*",
                    ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission"),
                    ratio(F.col("gross"), F.col("admissions"), 0).alias("gross_per_admission")))
    card = with_shares(card, {"admissions": "share_pct", "net": "net_share_pct"})
    return card.orderBy(F.desc("net"), "room_class")


def payment_mix(bills: DataFrame) -> DataFrame:
    """Current bills per payment method and status: counts, money and shares.

    Bills whose stay is unknown still count. Raises when the billing table
    has no payment columns.
    """
    missing = [c for c in ("payment_method", "payment_status") if c not in bills.columns]
    if missing:
        raise ValueError(f"payment_mix needs billing columns {missing}")
    card = (bills.where(F.col("payment_method").isNotNull() & F.col("payment_status").isNotNull())
            .groupBy("payment_method", "payment_status")
            .agg(M.rows().alias("transactions"),
                 *_money(("gross", GROSS), ("net", NET), ("out_of_pocket", OOP)))
            .withColumn("net_per_transaction", ratio(F.col("net"), F.col("transactions"), 0)))
    return with_shares(card, {"transactions": "share_pct"}).orderBy(
        F.desc("net"), "payment_method", "payment_status")


UNPAID_STATUSES = ("Pending", "Partial")


def unpaid_bill_ageing(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Open current bills per branch, payment method and age bucket.

    A bill is open when its status is Pending or Partial. Its age is counted
    in days from its billing day to the last billing day in the table, so the
    report is reproducible for a given snapshot. Buckets: 0-30, 31-60, 61-90,
    91+ days, and unknown without a billing time. Bills whose stay is not in
    admissions are kept with a null ``branch_id``.
    """
    last_day = bills.agg(F.max("billed_at")).scalar()
    age = F.col("age_days")
    bucket = (F.when(age.isNull(), "unknown").when(age <= 30, "0-30").when(age <= 60, "31-60")
              .when(age <= 90, "61-90").otherwise("91+"))
    open_bills = (bills.where(F.col("payment_status").isin(*UNPAID_STATUSES))
                  .join(stays.select("admission_id", "branch_id"), "admission_id", "left")
                  .withColumn("age_days", F.datediff(F.to_date(last_day), F.to_date("billed_at")))
                  .withColumn("age_bucket", bucket))
    order = F.array_position(F.array(*[F.lit(b) for b in ("0-30", "31-60", "61-90", "91+", "unknown")]),
                             F.col("age_bucket"))
    return (open_bills.groupBy("branch_id", "payment_method", "age_bucket")
            .agg(M.rows().alias("bills"), *_money(("net", NET), ("out_of_pocket", OOP)),
                 F.max("age_days").alias("oldest_days"))
            .orderBy(F.asc_nulls_last("branch_id"), F.asc_nulls_last("payment_method"), order))


def referral_revenue(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Volume, revenue, stay and executive-room share per referral source."""
    card = (billed_stays(stays, bills).where(F.col("referral_source").isNotNull())
            .groupBy("referral_source")
            .agg(M.rows().alias("admissions"), *_money(("net", NET)),
                 M.mean_rounded(LOS, 1).alias("avg_los"),
                 M.count_value("room_class", M.EXECUTIVE_ROOM).alias("executive"))
            .select("*",
                    ratio(F.col("net"), F.col("admissions"), 0).alias("net_per_admission"),
                    percent(F.col("executive"), F.col("admissions"), 1).alias("executive_pct")))
    card = with_shares(card, {"admissions": "share_pct", "net": "net_share_pct"})
    return card.orderBy(F.desc("net"), "referral_source")


# ------------------------------------------------------------------ patients ---

def patient_lifetime_value(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Per patient: stays, bed days, first and last visit, span, revenue and loyalty segment."""
    per_patient = billed_stays(stays, bills).groupBy("patient_id").agg(
        M.rows().alias("admissions"),
        M.sum_or_zero(LOS).alias("bed_days"),
        F.min("admission_date").alias("first_visit"),
        F.max("admission_date").alias("last_visit"),
        *_money(("net", NET), ("gross", GROSS), ("out_of_pocket", OOP)))
    return per_patient.select(
        "patient_id", "admissions", "bed_days", "first_visit", "last_visit",
        M.days_between("last_visit", "first_visit").alias("span_days"),
        "net", "gross", "out_of_pocket",
        M.loyalty_segment(F.col("admissions")).alias("segment"))


def lifetime_value_segments(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Loyalty segments with mean visits, bed days, lifetime value and revenue shares."""
    segments = patient_lifetime_value(stays, bills).groupBy("segment").agg(
        M.rows().alias("patients"),
        F.avg("admissions").alias("avg_visits"),
        F.avg("bed_days").alias("avg_bed_days"),
        F.avg("net").alias("avg_ltv"),
        F.sum("net").alias("net"))
    segments = with_shares(segments, {"patients": "share_pct", "net": "net_share_pct"})
    return segments.orderBy(F.desc("avg_ltv"), "segment")


# ------------------------------------------------------------------ branches ---

def branch_revenue_growth(stays: DataFrame, bills: DataFrame, branches: DataFrame,
                          base: int = 2024, target: int = 2025) -> DataFrame:
    """Branch stays and net revenue in ``target`` against ``base``, with branch names."""
    in_base = M.year_range("admission_date", base)
    in_target = M.year_range("admission_date", target)
    zero = F.lit(0).cast("long")
    facts = (billed_stays(stays, bills).where(in_base | in_target)
             .groupBy("branch_id")
             .agg(F.count_if(in_base).alias("base_admissions"),
                  F.coalesce(F.sum(F.when(in_base, F.col(NET))), zero).alias("base_net"),
                  F.count_if(in_target).alias("target_admissions"),
                  F.coalesce(F.sum(F.when(in_target, F.col(NET))), zero).alias("target_net"))
             .where((F.col("base_admissions") > 0) & (F.col("target_admissions") > 0))
             .withColumn("admissions_growth_pct", growth_pct("target_admissions", "base_admissions"))
             .withColumn("net_growth_pct", growth_pct("target_net", "base_net")))
    names = branches.select("branch_id", "branch_name")
    return facts.join(names, "branch_id", "left").orderBy(F.desc_nulls_last("net_growth_pct"), "branch_id")


def bed_utilization(branches: DataFrame, stays: DataFrame, bills: DataFrame,
                    period_days: int = 365) -> DataFrame:
    """Bed days used against one year of bed capacity, with revenue per bed.

    All years' bed days are divided by one period of capacity and the result
    is not capped. A branch without stays has 0 bed days and a null ``net``.
    """
    listed = branches.where(F.col("branch_name").isNotNull() & F.col("hospital_tier").isNotNull()
                            & F.col("bed_capacity").isNotNull() & F.col("opening_year").isNotNull()
                            ).select("branch_id", "branch_name", "hospital_tier", "bed_capacity", "opening_year")
    facts = billed_stays(stays, bills).groupBy("branch_id").agg(
        M.rows().alias("admissions"), F.sum(LOS).alias("__los_sum"), F.count(LOS).alias("__los_n"),
        M.sum_or_zero(NET).alias("net"))
    zero = F.lit(0).cast("long")
    joined = listed.join(facts, "branch_id", "left").select(
        "branch_id", "branch_name", "hospital_tier", "bed_capacity", "opening_year",
        F.coalesce("admissions", zero).alias("admissions"),
        ratio(F.col("__los_sum"), F.col("__los_n"), 1).alias("avg_los"),
        F.coalesce("__los_sum", zero).alias("bed_days"),
        "net")
    return joined.select(
        "branch_id", "branch_name", "hospital_tier", "bed_capacity", "opening_year", "admissions", "avg_los",
        "bed_days",
        percent(F.col("bed_days"), F.col("bed_capacity") * period_days, 1).alias("utilization_pct"),
        "net",
        ratio(F.col("net"), F.col("bed_capacity"), 0).alias("net_per_bed"),
    ).orderBy(F.desc_nulls_last("utilization_pct"), "branch_id")


# ---------------------------------------------------------------- specialties ---

def specialty_revenue(doctors: DataFrame, stays: DataFrame, bills: DataFrame,
                      weight: str = "stay") -> DataFrame:
    """Doctors, stays, experience, stay length and revenue per specialty, idle doctors included.

    Experience is averaged over doctor-stay pairs, so a busy doctor weighs by
    stays and an idle one counts once (``weight='doctor'`` gives each doctor
    weight 1). Facts are summed per doctor before meeting the doctor table.
    """
    facts = billed_stays(stays, bills).groupBy("doctor_id").agg(
        M.rows().alias("__stays"), F.sum(LOS).alias("__los_sum"), F.count(LOS).alias("__los_n"),
        F.sum(NET).alias("__net"))
    joined = doctors.where(F.col("specialty").isNotNull()).select(
        "doctor_id", "specialty", "years_experience").join(facts, "doctor_id", "left")
    w = F.greatest(F.coalesce(F.col("__stays"), F.lit(0)), F.lit(1)) if weight == "stay" else F.lit(1)
    has_exp = F.col("years_experience").isNotNull()
    zero = F.lit(0).cast("long")
    card = joined.groupBy("specialty").agg(
        F.countDistinct("doctor_id").alias("doctors"),
        F.coalesce(F.sum("__stays"), zero).alias("admissions"),
        (F.sum(F.when(has_exp, w * F.col("years_experience"))).cast("double")
         / F.sum(F.when(has_exp, w)).cast("double")).alias("avg_experience"),
        ratio(F.sum("__los_sum"), F.sum("__los_n"), 1).alias("avg_los"),
        F.coalesce(F.sum("__net"), zero).alias("net"))
    card = card.withColumn("net_per_admission", ratio(F.col("net"), F.col("admissions"), 0))
    return with_shares(card, {"net": "net_share_pct"}).orderBy(F.desc("net"), "specialty")


# -------------------------------------------------------------------- charts ---

def top_revenue_diagnoses(stays: DataFrame, bills: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` diagnosis groups with the largest net revenue."""
    card = (billed_stays(stays, bills).where(F.col("diagnosis_group").isNotNull())
            .groupBy("diagnosis_group")
            .agg(M.rows().alias("admissions"), *_money(("net", NET)))
            .withColumn("net_per_admission", ratio(F.col("net"), F.col("admissions"), 0)))
    return top_k(card, [F.desc("net"), F.asc("diagnosis_group")], n)


def room_revenue_shares(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Net revenue per room class as label, value and share, for a pie chart."""
    card = (billed_stays(stays, bills).where(F.col("room_class").isNotNull())
            .groupBy(F.col("room_class").alias("label"))
            .agg(*_money(("value", NET))))
    return with_shares(card, {"value": "share_pct"}).orderBy(F.desc("value"), "label")

"""The admissions reports.

Every function takes ``stays`` -- one row per admission, the current version
(see ``carepulse.operators.versions.current_stays``) -- and returns a lazy
DataFrame. Category values are matched exactly as stored; a null category is
its own group unless a report says otherwise. Ratios are rounded half away
from zero with exact integer arithmetic.

Orderings stated by a report are applied with ``orderBy``; for top-k reports
ties are broken by the group key so the cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.rounding import percent, ratio, round_double, scaled_quotient
from carepulse.operators.expand import explode_range, repeat_rows
from carepulse.operators.ranking import small_rank, top_k
from carepulse.operators.shares import growth_pct, with_previous, with_shares, with_totals
from carepulse.session import written

LOS = M.LOS

#: Patient days that one task puts in order.
_TASK_DAYS = 500_000


# --------------------------------------------------------------- headline ---

def headline_counts(stays: DataFrame) -> DataFrame:
    """Number of stays, distinct patients and distinct active doctors."""
    return stays.agg(
        M.rows().alias("admissions"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("doctor_id").alias("doctors"),
    )


def operations_kpis(stays: DataFrame) -> DataFrame:
    """One-row operations summary with mean stay, emergency share and load per doctor."""
    base = stays.agg(
        M.rows().alias("admissions"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("doctor_id").alias("doctors"),
        F.countDistinct("branch_id").alias("branches"),
        F.countDistinct("department_id").alias("departments"),
        M.mean_rounded(LOS, 2).alias("avg_los"),
        M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
    )
    return base.select(
        "admissions", "patients", "doctors", "branches", "departments", "avg_los", "emergencies",
        percent(F.col("emergencies"), F.col("admissions"), 2).alias("emergency_pct"),
        ratio(F.col("admissions"), F.col("doctors"), 2).alias("admissions_per_doctor"),
    )


# ------------------------------------------------------------ time series ---

def volume_by_month(stays: DataFrame) -> DataFrame:
    """Stays per calendar month, chronological."""
    return (stays.groupBy(M.year_of().alias("year"), M.month_of().alias("month"), M.period().alias("period"))
            .agg(M.rows().alias("admissions"))
            .orderBy("period"))


def volume_by_year(stays: DataFrame) -> DataFrame:
    """Every year present: stays, mean stay, emergencies and digital bookings."""
    return (stays.groupBy(M.year_of().alias("year"))
            .agg(M.rows().alias("admissions"),
                 M.mean_rounded(LOS, 2).alias("avg_los"),
                 M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
                 M.count_value("referral_source", M.DIGITAL_APPOINTMENT).alias("digital"))
            .orderBy("year"))


def volume_growth(stays: DataFrame) -> DataFrame:
    """Month-over-month change; missing months are skipped, not filled."""
    monthly = stays.groupBy(M.period().alias("period")).agg(M.rows().alias("admissions"))
    lagged = with_previous(monthly, "admissions", "period", "previous_admissions")
    return (lagged
            .withColumn("delta", F.col("admissions") - F.col("previous_admissions"))
            .withColumn("growth_pct", percent(F.col("delta"), F.col("previous_admissions"), 1))
            .select("period", "admissions", "previous_admissions", "delta", "growth_pct")
            .orderBy("period"))


def digital_share_by_month(stays: DataFrame) -> DataFrame:
    """Monthly share of stays booked as digital appointments."""
    return (stays.groupBy(M.period().alias("period"))
            .agg(M.rows().alias("admissions"),
                 M.count_value("referral_source", M.DIGITAL_APPOINTMENT).alias("digital"))
            .withColumn("digital_pct", percent(F.col("digital"), F.col("admissions"), 1))
            .orderBy("period"))


def volume_by_weekday(stays: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Stays and mean stay per weekday; index Sunday 1..Saturday 7, or Monday 0..Sunday 6."""
    index = M.sunday_first_index() if week_start == "sunday" else M.monday_first_index()
    return (stays.groupBy(M.day_name().alias("day_name"), index.alias("day_index"))
            .agg(M.rows().alias("admissions"), M.mean_rounded(LOS, 2).alias("avg_los"))
            .orderBy("day_index"))


# ------------------------------------------------------------ category mix ---

def _mix(stays: DataFrame, key: str) -> DataFrame:
    counts = stays.groupBy(key).agg(M.rows().alias("admissions"))
    return with_shares(counts, {"admissions": "share_pct"}).orderBy(F.desc("admissions"), F.asc_nulls_last(key))


def admission_type_mix(stays: DataFrame) -> DataFrame:
    """Share of stays per admission type as stored (null is a group)."""
    return _mix(stays, "admission_type")


def referral_mix(stays: DataFrame) -> DataFrame:
    """Share of stays per referral source as stored (null is a group)."""
    return _mix(stays, "referral_source")


def _fixed_crosstab(stays: DataFrame, key: str, column: str, values: dict[str, str]) -> DataFrame:
    counts = [M.count_value(column, value).alias(name) for name, value in values.items()]
    return (stays.groupBy(key).agg(*counts, M.rows().alias("total"))
            .orderBy(F.desc("total"), F.asc_nulls_last(key)))


def referral_by_type(stays: DataFrame) -> DataFrame:
    """Referral source against the four admission types; total counts every stay."""
    return _fixed_crosstab(stays, "referral_source", "admission_type", {
        "walk_in": "Walk-in", "referral": "Referral", "follow_up": "Follow-up", "emergency": "Emergency"})


def type_by_room(stays: DataFrame) -> DataFrame:
    """Admission type against the three room classes; total counts every stay."""
    return _fixed_crosstab(stays, "admission_type", "room_class", {
        "standard": "Standard", "deluxe": "Deluxe", "executive": "Executive"})


def referral_by_type_discovered(stays: DataFrame) -> DataFrame:
    """Referral source against every admission type that occurs, one column per type.

    Like a notebook cross-tab: stays with a null source or type are left out,
    empty cells are 0 and ``total`` is the row sum. Discovering the columns
    costs one small distinct-values job when the plan is built.
    """
    known = stays.where(F.col("referral_source").isNotNull() & F.col("admission_type").isNotNull())
    limit = int(stays.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
    found = [r[0] for r in known.select("admission_type").distinct().orderBy("admission_type").limit(limit + 1).collect()]
    if len(found) > limit:
        raise ValueError(f"more than {limit} distinct admission types; use referral_by_type")
    # Values that differ only in case or blanks become distinct columns; Spark
    # resolves names case-insensitively, so later spellings get a suffix.
    names, seen = [], {}
    for value in found:
        key = value.lower()
        seen[key] = seen.get(key, 0) + 1
        names.append(value if seen[key] == 1 else f"{value} ({seen[key]})")
    counts = [F.count_if(F.col("admission_type") == F.lit(v)).alias(f"__c{i}") for i, v in enumerate(found)]
    grouped = known.groupBy("referral_source").agg(*counts, M.rows().alias("__total"))
    ordered = grouped.orderBy(F.desc("__total"), "referral_source")
    return ordered.toDF("referral_source", *names, "total")


def room_mix(stays: DataFrame) -> DataFrame:
    """Stays, share and mean stay per room class as stored."""
    counts = stays.groupBy("room_class").agg(M.rows().alias("admissions"), M.mean_rounded(LOS, 2).alias("avg_los"))
    return (with_shares(counts, {"admissions": "share_pct"})
            .select("room_class", "admissions", "share_pct", "avg_los")
            .orderBy(F.desc("admissions"), F.asc_nulls_last("room_class")))


def upsell_candidates(stays: DataFrame, room: str = "Standard",
                      sources: tuple[str, ...] = ("Corporate Partner", "Insurance Network"),
                      denominator: str = "source") -> DataFrame:
    """Share of each listed source's stays placed in ``room``: room-upgrade targets.

    ``denominator='source'`` divides by all the source's stays;
    ``'filtered'`` divides by its stays in the room (always 100).
    """
    grouped = (stays.where(F.col("referral_source").isin(list(sources)))
               .groupBy("referral_source")
               .agg(M.count_value("room_class", room).alias("room_admissions"),
                    M.rows().alias("source_admissions"))
               .where(F.col("room_admissions") > 0))
    divisor = F.col("source_admissions") if denominator == "source" else F.col("room_admissions")
    return grouped.withColumn("room_pct", percent(F.col("room_admissions"), divisor, 1))


# --------------------------------------------------------------- branches ---

def branch_activity(stays: DataFrame) -> DataFrame:
    """Per-branch volume, mean stay, emergencies, active doctors and patients."""
    return (stays.groupBy("branch_id")
            .agg(M.rows().alias("admissions"),
                 M.mean_rounded(LOS, 2).alias("avg_los"),
                 M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
                 F.countDistinct("doctor_id").alias("doctors"),
                 F.countDistinct("patient_id").alias("patients"))
            .select("branch_id", "admissions", "avg_los", "emergencies",
                    percent(F.col("emergencies"), F.col("admissions"), 1).alias("emergency_pct"),
                    "doctors", "patients")
            .orderBy(F.desc("admissions"), F.asc_nulls_last("branch_id")))


def branch_volume_growth(stays: DataFrame, base: int = 2024, target: int = 2025) -> DataFrame:
    """Stays in ``target`` against ``base`` for branches with stays in both years.

    One conditional aggregate replaces a self-join of the two yearly slices.
    """
    in_years = stays.where(M.year_range("admission_date", base) | M.year_range("admission_date", target))
    return (in_years.groupBy("branch_id")
            .agg(F.count_if(M.year_range("admission_date", base)).alias("base_admissions"),
                 F.count_if(M.year_range("admission_date", target)).alias("target_admissions"))
            .where((F.col("base_admissions") > 0) & (F.col("target_admissions") > 0))
            .withColumn("growth_pct",
                        percent(F.col("target_admissions") - F.col("base_admissions"), F.col("base_admissions"), 1))
            .orderBy(F.desc("growth_pct"), "branch_id"))


def _emergencies_by(stays: DataFrame, key: str) -> DataFrame:
    return (stays.where(F.col("admission_type") == M.EMERGENCY)
            .groupBy(key).agg(M.rows().alias("emergencies")))


def branch_emergency_rank(stays: DataFrame, dense: bool = False) -> DataFrame:
    """Branches with emergencies, ranked by their number (ties share a rank)."""
    ranked = small_rank(_emergencies_by(stays, "branch_id"), [F.desc("emergencies")], "emergency_rank", dense)
    return ranked.orderBy("emergency_rank", "branch_id")


def branch_emergency_dense_rank(stays: DataFrame) -> DataFrame:
    """As ``branch_emergency_rank`` with dense ranks (1, 1, 2)."""
    return branch_emergency_rank(stays, dense=True)


def _above_average(stays: DataFrame, key: str, compare_rounded_global: bool) -> DataFrame:
    """Groups whose mean stay, rounded to 2 decimals, beats the overall mean.

    The comparison and the difference are exact: with the group mean
    ``q/100`` (already rounded) and the overall mean ``S/N``,
    ``q/100 > S/N`` is ``q·N > 100·S``.
    """
    groups = stays.groupBy(key).agg(
        M.rows().alias("admissions"), F.sum(LOS).alias("__sum"), F.count(LOS).alias("__n"),
        F.max(LOS).alias("max_los"))
    g = with_totals(groups, {"__sum": "__g_sum", "__n": "__g_n"})
    q = scaled_quotient(F.col("__sum"), F.col("__n"), 2)
    wide = "decimal(38,0)"
    if compare_rounded_global:
        qg = scaled_quotient(F.col("__g_sum"), F.col("__g_n"), 2)
        keep = q > qg
        delta = (q - qg).cast("double") / 100.0
    else:
        keep = q.cast(wide) * F.col("__g_n").cast(wide) > F.col("__g_sum").cast(wide) * F.lit(100).cast(wide)
        delta = ratio(q.cast(wide) * F.col("__g_n").cast(wide) - F.col("__g_sum").cast(wide) * F.lit(100).cast(wide),
                      F.col("__g_n").cast(wide) * F.lit(100).cast(wide), 2)
    return (g.where(keep)
            .withColumn("avg_los", q.cast("double") / 100.0)
            .withColumn("global_avg_los", ratio(F.col("__g_sum"), F.col("__g_n"), 2))
            .withColumn("delta", delta))


def long_stay_diagnoses(stays: DataFrame) -> DataFrame:
    """Diagnosis groups whose rounded mean stay exceeds the unrounded overall mean."""
    return (_above_average(stays, "diagnosis_group", compare_rounded_global=False)
            .select("diagnosis_group", "admissions", "avg_los", "max_los")
            .orderBy(F.desc("avg_los"), F.asc_nulls_last("diagnosis_group")))


def long_stay_branches(stays: DataFrame) -> DataFrame:
    """Branches whose rounded mean stay exceeds the unrounded overall mean, with the difference."""
    return (_above_average(stays, "branch_id", compare_rounded_global=False)
            .select("branch_id", "avg_los", "global_avg_los", "delta")
            .orderBy(F.desc("delta"), "branch_id"))


def long_stay_departments(stays: DataFrame) -> DataFrame:
    """Departments whose rounded mean stay exceeds the rounded overall mean, with the difference."""
    return (_above_average(stays, "department_id", compare_rounded_global=True)
            .select("department_id", "avg_los", "global_avg_los", "delta")
            .orderBy(F.desc("delta"), "department_id"))


def running_admissions(stays: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Cumulative stay count per branch, one row per stay.

    Same-day stays take consecutive numbers, so the rows for a branch and
    day are exactly the integers after the branch's earlier stays. They are
    produced from counts per (branch, day): a window over at most one row per
    calendar day per branch gives the count before each day, and the day's
    range of numbers is expanded in bounded chunks. No task sorts a busy
    branch's stays.
    """
    daily = stays.groupBy("branch_id", "admission_date").agg(M.rows().alias("__n"))
    window = (Window.partitionBy("branch_id").orderBy("admission_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = (daily.withColumn("__last", F.sum("__n").over(window))
                  .withColumn("__first", F.col("__last") - F.col("__n") + 1))
    kwargs = {"chunk_size": chunk_size} if chunk_size else {}
    rows = explode_range(cumulative, "__first", "__last", "running_count", **kwargs)
    return rows.select("branch_id", "admission_date", F.col("running_count").cast("long"))


# --------------------------------------------------------------- diagnoses ---

def top_diagnoses(stays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent diagnosis groups; shares are of all stays (before the cut)."""
    counts = stays.groupBy("diagnosis_group").agg(M.rows().alias("admissions"), M.mean_rounded(LOS, 2).alias("avg_los"))
    shared = with_shares(counts, {"admissions": "share_pct"})
    return top_k(shared, [F.desc("admissions"), F.asc_nulls_last("diagnosis_group")], n)


def stay_bands(stays: DataFrame, total: str = "all") -> DataFrame:
    """Short (1-3 days), normal (4-6) and long (7+) stays per diagnosis group.

    ``total='all'`` counts every stay of the group (null is a group);
    ``total='banded'`` lists non-null groups, adds ``other_stays`` (zero,
    negative or null length) and totals the three bands only.
    """
    los = F.col(LOS)
    bands = [F.count_if(los.between(1, 3)).alias("short_stays"),
             F.count_if(los.between(4, 6)).alias("normal_stays"),
             F.count_if(los >= 7).alias("long_stays")]
    if total == "banded":
        grouped = (stays.where(F.col("diagnosis_group").isNotNull())
                   .groupBy("diagnosis_group")
                   .agg(*bands, F.count_if(los.isNull() | (los <= 0)).alias("other_stays")))
        grouped = grouped.withColumn("total", F.col("short_stays") + F.col("normal_stays") + F.col("long_stays"))
    else:
        grouped = stays.groupBy("diagnosis_group").agg(*bands, M.rows().alias("total"))
    return grouped.orderBy(F.desc("long_stays"), F.asc_nulls_last("diagnosis_group"))


def stay_bands_banded(stays: DataFrame) -> DataFrame:
    """Stay bands with an explicit other band and a total over the three bands."""
    return stay_bands(stays, total="banded")


# ---------------------------------------------------------------- patients ---

def visit_segments(stays: DataFrame) -> DataFrame:
    """Patients bucketed by number of stays: 1, 2, 3-5, 6 or more."""
    per_patient = stays.groupBy("patient_id").agg(M.rows().alias("__visits"))
    segments = per_patient.groupBy(M.visit_segment(F.col("__visits")).alias("segment")).agg(M.rows().alias("patients"))
    return with_shares(segments, {"patients": "share_pct"}).orderBy(F.desc("patients"), "segment")


def frequent_patients(stays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` patients with most stays, with bed days, first and last visit and variety.

    A patient's sets of diagnoses and branches are small. Counting distinct values would shuffle every stay once for each.
    """
    per_patient = stays.groupBy("patient_id").agg(
        M.rows().alias("admissions"),
        F.sum(LOS).alias("bed_days"),
        F.min("admission_date").alias("first_visit"),
        F.max("admission_date").alias("last_visit"),
        F.size(F.collect_set("diagnosis_group")).cast("long").alias("diagnoses"),
        F.size(F.collect_set("branch_id")).cast("long").alias("branches"))
    return top_k(per_patient, [F.desc("admissions"), F.asc_nulls_last("patient_id")], n)


def _patient_days(stays: DataFrame) -> DataFrame:
    """Stays per (patient, admission day) with the patient's previous admission day.

    Aggregating to days first bounds every patient's window by the calendar,
    however many stays a patient has. The days are written and counted, so that
    there are as many tasks as they need: such small rows compress well, and
    Spark would give one task far more of them the more there are.
    """
    days = written(stays.groupBy("patient_id", "admission_date").agg(M.rows().alias("__n")), "patient_days")
    window = Window.partitionBy("patient_id").orderBy("admission_date")
    return (days.repartition(days.count() // _TASK_DAYS + 1, "patient_id")
            .withColumn("previous_date", F.lag("admission_date").over(window)))


def revisit_gaps(stays: DataFrame) -> DataFrame:
    """Every stay after a patient's first, with days since the previous admission.

    A day with n stays yields, besides its gap to the previous day, n − 1
    rows with gap 0 (the same-day returns).
    """
    days = _patient_days(stays)
    crossing = (days.where(F.col("previous_date").isNotNull())
                .select("patient_id", "admission_date", "previous_date",
                        M.days_between("admission_date", "previous_date").alias("gap_days")))
    same_day = repeat_rows(
        days.where(F.col("__n") > 1).select(
            "patient_id", "admission_date", F.col("admission_date").alias("previous_date"),
            F.lit(0).cast("long").alias("gap_days"), (F.col("__n") - 1).alias("__copies")),
        "__copies").drop("__copies")
    return crossing.unionByName(same_day)


def returner_stats(stays: DataFrame) -> DataFrame:
    """Per returning patient: number of gaps, their sum, smallest and largest.

    Gaps telescope, so their sum is last visit − first visit; the smallest gap
    is 0 whenever a day holds two stays.
    """
    days = _patient_days(stays)
    gap = M.days_between("admission_date", "previous_date")
    per_patient = days.groupBy("patient_id").agg(
        F.sum("__n").alias("__stays"),
        F.min("admission_date").alias("__first"),
        F.max("admission_date").alias("__last"),
        F.max("__n").alias("__busiest_day"),
        F.min(gap).alias("__min_gap"),
        F.max(gap).alias("__max_gap"))
    return (per_patient.where(F.col("__stays") > 1)
            .select("patient_id",
                    (F.col("__stays") - 1).alias("revisits"),
                    M.days_between("__last", "__first").alias("gap_sum"),
                    F.when(F.col("__busiest_day") > 1, F.lit(0).cast("long")).otherwise(F.col("__min_gap")).alias("min_gap"),
                    F.coalesce(F.col("__max_gap"), F.lit(0).cast("long")).alias("max_gap")))


def fastest_returners(stays: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` returning patients with the smallest rounded mean gap between admissions."""
    stats = returner_stats(stays).select(
        "patient_id", "revisits", ratio(F.col("gap_sum"), F.col("revisits"), 1).alias("avg_gap"),
        "min_gap", "max_gap")
    return top_k(stats, [F.asc("avg_gap"), F.asc("patient_id")], n)


# ----------------------------------------------------------------- doctors ---

def doctor_load(stays: DataFrame) -> DataFrame:
    """Per-doctor volume, mean stay, emergencies, branches and diagnosis variety."""
    return (stays.groupBy("doctor_id")
            .agg(M.rows().alias("admissions"),
                 M.mean_rounded(LOS, 2).alias("avg_los"),
                 M.count_value("admission_type", M.EMERGENCY).alias("emergencies"),
                 F.countDistinct("branch_id").alias("branches"),
                 F.countDistinct("diagnosis_group").alias("diagnoses"))
            .orderBy(F.desc("admissions"), F.asc_nulls_last("doctor_id")))


def doctor_emergency_rank(stays: DataFrame, n: int = 10, dense: bool = False) -> DataFrame:
    """The ``n`` doctors with most emergencies, ranked among all doctors.

    Every doctor with more emergencies than a kept one precedes it in the
    order, so is kept too: ranking the kept rows gives their rank among all.
    """
    kept = top_k(_emergencies_by(stays, "doctor_id"), [F.desc("emergencies"), F.asc("doctor_id")], n)
    return small_rank(kept, [F.desc("emergencies")], "emergency_rank", dense).orderBy("emergency_rank", "doctor_id")


def doctor_load_spread(stays: DataFrame) -> DataFrame:
    """Smallest, largest, mean and sample deviation of stays per active doctor."""
    loads = stays.groupBy("doctor_id").agg(M.rows().alias("__load"))
    return loads.agg(
        F.min("__load").alias("min_load"),
        F.max("__load").alias("max_load"),
        ratio(F.sum("__load"), F.count("__load"), 1).alias("avg_load"),
        round_double(F.stddev_samp("__load"), 1).alias("stddev_load"))


# ------------------------------------------------------------- departments ---

def department_activity(stays: DataFrame) -> DataFrame:
    """Per-department volume, stay length, emergency share and doctors."""
    return (stays.groupBy("department_id")
            .agg(M.rows().alias("admissions"),
                 M.mean_rounded(LOS, 2).alias("avg_los"),
                 F.max(LOS).alias("max_los"),
                 M.count_value("admission_type", M.EMERGENCY).alias("__emergencies"),
                 F.countDistinct("doctor_id").alias("doctors"))
            .select("department_id", "admissions", "avg_los", "max_los",
                    percent(F.col("__emergencies"), F.col("admissions"), 1).alias("emergency_pct"),
                    "doctors")
            .orderBy(F.desc("admissions"), F.asc_nulls_last("department_id")))


# ----------------------------------------------------------------- channels ---

def channel_comparison(stays: DataFrame) -> DataFrame:
    """Digital against non-digital bookings: volume, stay, executive and emergency shares."""
    return (stays.groupBy(M.channel().alias("channel"))
            .agg(M.rows().alias("admissions"),
                 M.mean_rounded(LOS, 2).alias("avg_los"),
                 M.count_value("room_class", M.EXECUTIVE_ROOM).alias("__executive"),
                 M.count_value("admission_type", M.EMERGENCY).alias("__emergencies"))
            .select("channel", "admissions", "avg_los",
                    percent(F.col("__executive"), F.col("admissions"), 1).alias("executive_pct"),
                    percent(F.col("__emergencies"), F.col("admissions"), 1).alias("emergency_pct"))
            .orderBy("channel"))


def enrich_admissions(stays: DataFrame) -> DataFrame:
    """Stays plus the helper columns the export and charts use."""
    return stays.select(
        "*",
        M.period().alias("period"),
        M.year_of().alias("year"),
        M.stay_band().alias("los_band"),
        M.day_name().alias("day_name"),
        M.monday_first_index().alias("day_index"),
        M.channel().alias("channel"))

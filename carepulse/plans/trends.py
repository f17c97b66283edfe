"""Trend and cohort analytics over stays.

Per-patient and per-branch questions are answered on aggregates by
(entity, day) or (entity, month) first. After that step an entity holds at
most one row per calendar unit, so the per-entity windows that follow stay
small however skewed the raw rows are, and no step emits pairs of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.rounding import percent
from carepulse.operators.expand import explode_range

LOS = M.LOS


def daily_bed_census(stays: DataFrame) -> DataFrame:
    """Occupied beds per branch and day.

    A stay holds a bed on each day from its admission date for its stored
    length (null, zero or negative lengths hold none). Each stay adds +1 on
    its first day and −1 on the day after its last; per branch, a running sum
    of those day deltas gives the occupancy, which is constant until the next
    delta day and is expanded to one row per day.
    """
    valid = stays.where(F.col(LOS) > 0).select(
        "branch_id", F.unix_date("admission_date").cast("long").alias("__start"),
        (F.unix_date("admission_date").cast("long") + F.col(LOS)).alias("__end"))
    deltas = (valid.select("branch_id", F.col("__start").alias("__day"), F.lit(1).cast("long").alias("__delta"))
              .unionByName(valid.select("branch_id", F.col("__end").alias("__day"),
                                        F.lit(-1).cast("long").alias("__delta")))
              .groupBy("branch_id", "__day").agg(F.sum("__delta").alias("__delta")))
    window = Window.partitionBy("branch_id").orderBy("__day")
    levels = (deltas
              .withColumn("occupied_beds", F.sum("__delta").over(window.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__next", F.lead("__day").over(window))
              .where((F.col("occupied_beds") > 0) & F.col("__next").isNotNull())
              .withColumn("__last", F.col("__next") - 1))
    days = explode_range(levels, "__day", "__last", "__census_day")
    return days.select("branch_id", F.date_from_unix_date(F.col("__census_day").cast("int")).alias("census_date"),
                       "occupied_beds")


def readmissions_within_days(stays: DataFrame, days: int = 30) -> DataFrame:
    """Share of discharges followed within ``days`` by another stay of the same patient, per branch.

    A discharge counts for its own branch; the return may be at any branch,
    with an admission date from the discharge date to ``days`` later, both
    inclusive. Admissions are counted per (patient, day), and a range window
    over those day counts gives, for each (patient, discharge day), the
    number of admissions in the interval; the discharged stay itself is
    subtracted when its own admission date falls inside.
    """
    admitted = stays.groupBy("patient_id", F.unix_date("admission_date").alias("__day")).agg(
        M.rows().alias("__admitted"))
    discharges = stays.where(F.col("discharge_date").isNotNull()).select(
        "branch_id", "patient_id", F.unix_date("discharge_date").alias("__day"),
        F.unix_date("admission_date").alias("__own"))
    discharges = discharges.withColumn(
        "__own_inside", ((F.col("__own") >= F.col("__day")) & (F.col("__own") <= F.col("__day") + days)).cast("int"))
    grouped = discharges.groupBy("branch_id", "patient_id", "__day", "__own_inside").agg(M.rows().alias("__stays"))
    probes = grouped.select("patient_id", "__day").distinct()
    timeline = (admitted.withColumn("__probe", F.lit(False))
                .unionByName(probes.select("patient_id", "__day", F.lit(0).cast("long").alias("__admitted"),
                                           F.lit(True).alias("__probe"))))
    window = Window.partitionBy("patient_id").orderBy("__day").rangeBetween(0, days)
    reached = (timeline.withColumn("__in_range", F.sum("__admitted").over(window))
               .where("__probe").select("patient_id", "__day", "__in_range"))
    scored = grouped.join(reached, ["patient_id", "__day"], "inner").withColumn(
        "__readmitted", F.when(F.col("__in_range") - F.col("__own_inside") >= 1, F.col("__stays")).otherwise(0))
    return (scored.groupBy("branch_id")
            .agg(F.sum("__stays").cast("long").alias("discharges"),
                 F.sum("__readmitted").cast("long").alias("readmissions"))
            .withColumn("readmission_pct", percent(F.col("readmissions"), F.col("discharges"), 1))
            .orderBy("branch_id"))


def patient_retention_cohorts(stays: DataFrame) -> DataFrame:
    """Monthly cohorts of new patients and how many of them have stays in each later month.

    Each patient's set of active months is gathered with a partially
    aggregated ``collect_set`` (bounded by the number of calendar months),
    the cohort is its smallest month, and cohort sizes come from month 0.
    """
    month_index = F.year("admission_date") * 12 + F.month("admission_date") - 1
    per_patient = stays.groupBy("patient_id").agg(F.collect_set(month_index).alias("__months"))
    active = per_patient.select(F.array_min("__months").alias("__cohort"), F.explode("__months").alias("__month"))
    counts = (active.groupBy("__cohort", (F.col("__month") - F.col("__cohort")).cast("long").alias("months_since"))
              .agg(M.rows().alias("patients")))
    sizes = counts.where(F.col("months_since") == 0).select("__cohort", F.col("patients").alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor(F.col("__cohort") / 12).cast("int"),
                            (F.col("__cohort") % 12 + 1).cast("int"))
    return (counts.join(sizes, "__cohort", "inner")
            .select(label.alias("cohort_period"), "months_since", "patients", "cohort_size")
            .orderBy("cohort_period", "months_since"))


def approx_patients_by_month(admissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per month with a HyperLogLog++ sketch.

    Repeated rows cannot change a distinct count, so the raw rows are
    sketched directly, without resolving versions first.
    """
    return (admissions.groupBy(M.period().alias("period"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"))
            .orderBy("period"))


def approx_stay_quantiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile stay length per diagnosis group.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    every partition summarises its own rows and only summaries are shuffled;
    the rank error is at most n / ``accuracy``.
    """
    known = stays.where(F.col("diagnosis_group").isNotNull() & F.col(LOS).isNotNull())
    grouped = known.groupBy("diagnosis_group").agg(
        F.count(LOS).alias("stays"),
        F.percentile_approx(LOS, [0.5, 0.9], accuracy).alias("__q"))
    return grouped.select("diagnosis_group", "stays",
                          F.col("__q")[0].cast("long").alias("p50_los"),
                          F.col("__q")[1].cast("long").alias("p90_los")).orderBy("diagnosis_group")

"""Comparisons that take out what branches and channels can't help: their mix of patients, and time.

All of them group stays first. What follows runs on one row per branch and
group, or per patient and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import LOS, rows, sum_or_zero, year_range
from carepulse.functions.rounding import percent, ratio
from carepulse.operators.versions import billed_stays
from carepulse.plans.stay_insights import folded

NET = "net_revenue_idr"


def case_mix_stay_index(stays: DataFrame) -> DataFrame:
    """Each branch's bed days against those that its mix of diagnoses and admission types takes elsewhere.

    A stay is expected to last as long as the mean of all stays with the same
    diagnosis and type, spelling aside. An index above 100 means longer.
    """
    mix = (stays.where(F.col(LOS).isNotNull())
           .groupBy("branch_id", folded(F.col("diagnosis_group")).alias("diagnosis"), folded(F.col("admission_type")).alias("type"))
           .agg(rows().alias("stays"), F.sum(LOS).alias("days")))
    alike = Window.partitionBy("diagnosis", "type")
    expected = F.col("stays") * F.sum("days").over(alike) / F.sum("stays").over(alike)
    card = (mix.withColumn("expected", expected).groupBy("branch_id")
            .agg(F.sum("stays").alias("stays"), F.sum("days").alias("bed_days"), F.sum("expected").alias("expected_bed_days")))
    index = F.when(F.col("expected_bed_days") != 0, 100 * F.col("bed_days") / F.col("expected_bed_days"))
    return card.withColumn("stay_index", index).orderBy(F.desc_nulls_last("stay_index"), "branch_id")


def revenue_growth_drivers(stays: DataFrame, bills: DataFrame, base: int = 2024, target: int = 2025) -> DataFrame:
    """Each branch's change in net revenue, split into more stays, another mix of stays, and dearer stays.

    The mix is that of diagnosis and room. A group without stays in ``base``
    counts as dear as the branch's mean stay of that year. The three effects
    add up to the change, rounding aside.
    """
    before, after = year_range("admission_date", base), year_range("admission_date", target)
    net = F.coalesce(F.col(NET), F.lit(0))
    groups = (billed_stays(stays, bills).where(before | after).groupBy("branch_id", "diagnosis_group", "room_class")
              .agg(F.count_if(before).alias("n0"), F.count_if(after).alias("n1"),
                   F.sum(F.when(before, net).otherwise(0)).alias("net0"), F.sum(F.when(after, net).otherwise(0)).alias("net1")))
    branch = Window.partitionBy("branch_id")
    mean = F.sum("net0").over(branch) / F.sum("n0").over(branch)
    priced = (groups.withColumn("stays0", F.sum("n0").over(branch)).where("stays0 > 0").withColumn("mean", mean)
              .withColumn("price", F.when(F.col("n0") > 0, F.col("net0") / F.col("n0")).otherwise(F.col("mean"))))
    return (priced.groupBy("branch_id")
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("net0").alias("net0"), F.sum("net1").alias("net1"),
                 F.round(F.sum(F.col("n1") * (F.col("price") - F.col("mean")))).alias("mix_effect"),
                 F.round(F.sum(F.col("net1") - F.col("n1") * F.col("price"))).alias("price_effect"))
            .where("n1 > 0")
            .select("branch_id", (F.col("net1") - F.col("net0")).alias("net_change"),
                    ratio((F.col("n1") - F.col("n0")) * F.col("net0"), F.col("n0"), 0).alias("volume_effect"),
                    "mix_effect", "price_effect")
            .orderBy(F.desc("net_change"), "branch_id"))


def first_year_value_by_source(stays: DataFrame, bills: DataFrame, days: int = 365) -> DataFrame:
    """What patients bring in their first year, by the channel of their first stay.

    Only patients whose first year is over count: those first admitted
    ``days`` or more before the latest admission.
    """
    last = stays.agg(F.max("admission_date")).scalar()
    by_day = (billed_stays(stays, bills).groupBy("patient_id", "admission_date")
              .agg(rows().alias("stays"), sum_or_zero(NET).alias("net"), F.min(F.struct("admission_id", "referral_source")).alias("first")))
    patient = Window.partitionBy("patient_id")
    started = F.min("admission_date").over(patient)
    source = F.min(F.struct("admission_date", "first")).over(patient)["first"]["referral_source"]
    first_years = (by_day.withColumn("started", started).withColumn("first_source", source)
                   .where((F.datediff("admission_date", "started") < days) & (F.datediff(last, "started") >= days))
                   .groupBy("patient_id", "first_source").agg(F.sum("stays").alias("stays"), F.sum("net").alias("net")))
    return (first_years.groupBy("first_source")
            .agg(rows().alias("patients"), F.sum("stays").alias("stays"), F.sum("net").alias("net"), F.count_if(F.col("stays") > 1).alias("returning"))
            .select("first_source", "patients", "stays", "net", ratio(F.col("net"), F.col("patients"), 0).alias("net_per_patient"),
                    percent(F.col("returning"), F.col("patients"), 1).alias("returning_pct"))
            .orderBy(F.desc("net_per_patient"), F.asc_nulls_last("first_source")))

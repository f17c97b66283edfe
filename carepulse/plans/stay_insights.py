"""Reports that follow patients and clinicians across branches, and compare what was known when.

``stays`` and ``bills`` are current versions. ``admissions`` and ``billing``
are the tables as stored, with every version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import LOS, mean_rounded, period, rows, sum_or_zero
from carepulse.functions.rounding import percent
from carepulse.operators.versions import billed_stays, current_bills, current_stays

_DAY_MICROS = 86_400_000_000

#: Days after the end of a stay within which the next one continues the same episode.
EPISODE_GAP_DAYS = 30

#: References between the tables: from, key column, to.
REFERENCES = (
    ("admissions", "patient_id", "patients"),
    ("admissions", "doctor_id", "doctors"),
    ("admissions", "department_id", "departments"),
    ("admissions", "branch_id", "branches"),
    ("doctors", "department_id", "departments"),
    ("billing", "admission_id", "admissions"),
)


def folded(text: Column) -> Column:
    """Lower case, without white space at the ends."""
    return F.regexp_replace(F.lower(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def stays_by_age_band(stays: DataFrame, bills: DataFrame, patients: DataFrame) -> DataFrame:
    """Stays, mean stay and net revenue per branch and age band of the patient at admission."""
    born, admitted = F.col("birth_date"), F.col("admission_date")
    birthday_ahead = F.month(admitted) * 100 + F.day(admitted) < F.month(born) * 100 + F.day(born)
    age = F.year(admitted) - F.year(born) - birthday_ahead.cast("int")
    band = (F.when(born.isNull() | (born > admitted), "unknown").when(age < 18, "0-17").when(age < 40, "18-39")
            .when(age < 65, "40-64").otherwise("65+"))
    known = patients.select("patient_id", "birth_date").dropDuplicates(["patient_id"])
    return (billed_stays(stays, bills).join(known, "patient_id", "left")
            .groupBy("branch_id", band.alias("age_band"))
            .agg(rows().alias("admissions"), mean_rounded(LOS, 1).alias("avg_los"),
                 sum_or_zero("net_revenue_idr").alias("net")))


def patient_catchment(stays: DataFrame, patients: DataFrame, branches: DataFrame) -> DataFrame:
    """Stays per patient city and branch city, with the share of each patient city that is treated elsewhere."""
    homes = (patients.select("patient_id", F.nullif(folded(F.col("city")), F.lit("")).alias("patient_city"))
             .dropDuplicates(["patient_id"]))
    sites = branches.select("branch_id", F.nullif(folded(F.col("city")), F.lit("")).alias("branch_city"))
    pairs = (stays.join(homes, "patient_id", "left").join(sites, "branch_id", "left")
             .groupBy("patient_city", "branch_city").agg(rows().alias("admissions")))
    # One row per pair of cities is left by now.
    home = Window.partitionBy("patient_city")
    placed = F.sum(F.when(F.col("branch_city").isNotNull(), F.col("admissions"))).over(home)
    away = F.sum(F.when(F.col("branch_city") != F.col("patient_city"), F.col("admissions")).otherwise(0)).over(home)
    return pairs.withColumn("outside_pct", F.when(F.col("patient_city").isNotNull(), percent(away, placed)))


def doctor_share_of_branch(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Each doctor's share of a branch's stays and net revenue."""
    branch = Window.partitionBy("branch_id")
    return (billed_stays(stays, bills).groupBy("branch_id", "doctor_id")
            .agg(rows().alias("admissions"), sum_or_zero("net_revenue_idr").alias("net"))
            .withColumn("share_pct", percent(F.col("admissions"), F.sum("admissions").over(branch)))
            .withColumn("net_share_pct", percent(F.col("net"), F.sum("net").over(branch)))
            .orderBy(F.desc("share_pct"), "branch_id", "doctor_id"))


def key_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys per reference between the tables that lead nowhere.

    Rows are counted per key before the join, so a key that many rows share is
    one row there.
    """

    def audit(source: str, key: str, target: str) -> DataFrame:
        used = tables[source].groupBy(F.col(key).alias("key")).agg(rows().alias("n"))
        known = tables[target].select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        lost = F.col("key").isNotNull() & F.col("known").isNull()
        return used.join(known, "key", "left").agg(
            sum_or_zero("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("null_rows"),
            F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0).cast("long")).alias("unmatched_rows"),
            F.count_if(lost).alias("unmatched_keys"),
        ).select(F.lit(source).alias("from_table"), F.lit(key).alias("key_column"), F.lit(target).alias("to_table"), "*")

    audits = [audit(*reference) for reference in REFERENCES]
    report = audits[0]
    for more in audits[1:]:
        report = report.unionByName(more)
    return report


def care_episodes(stays: DataFrame, bills: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's closely following stays joined into episodes of care.

    A stay without a discharge date, or with one before its admission, ends on
    the day it began.
    """
    began = Window.partitionBy("patient_id").orderBy("admission_date", "admission_id")
    end = F.greatest("admission_date", "discharge_date")
    last_end = F.max("ends").over(began.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("admission_date", last_end) > gap_days, F.lit(True))
    return (billed_stays(stays, bills).withColumn("ends", end).withColumn("opens", opens.cast("int"))
            .withColumn("episode", F.sum("opens").over(began.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("patient_id", "episode")
            .agg(F.min("admission_date").alias("episode_start"), F.max("ends").alias("episode_end"),
                 rows().alias("admissions"), sum_or_zero(LOS).alias("bed_days"),
                 F.size(F.collect_set("branch_id")).cast("long").alias("branches"),
                 sum_or_zero("net_revenue_idr").alias("net"))
            .drop("episode"))


def _versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """Distinct versions per key, with the times from and until which each was the latest (``since``, ``until``)."""
    versions = df.dropDuplicates([key, order]).withColumn("since", F.unix_micros(order))
    return versions.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since"))).drop(order)


def month_close_restatement(admissions: DataFrame, billing: DataFrame) -> DataFrame:
    """Each month's stays and net revenue as known when the month closed, against today's figures.

    A version counts as known at a close if it had arrived by then and the
    next one had not.
    """
    close = F.unix_date(F.add_months(F.trunc("admission_date", "month"), 1)).cast("long") * _DAY_MICROS

    def known(since: str, until: str) -> Column:
        return (F.col(since) < F.col("close")) & (F.col(until).isNull() | (F.col(until) >= F.col("close")))

    then = (_versions(admissions.select("admission_id", "admission_date", "recorded_at"), "admission_id", "recorded_at")
            .withColumn("close", close).where(known("since", "until"))
            .select("admission_id", period().alias("period"), "close"))
    bills = (_versions(billing.select("admission_id", "net_revenue_idr", "billed_at"), "admission_id", "billed_at")
             .select(F.col("admission_id").alias("billed_id"), "net_revenue_idr", "since", "until"))
    closed = (then.join(bills, (F.col("admission_id") == F.col("billed_id")) & known("since", "until"), "left")
              .groupBy("period").agg(rows().alias("closed_admissions"), sum_or_zero("net_revenue_idr").alias("closed_net")))
    current = (billed_stays(current_stays(admissions), current_bills(billing))
               .groupBy(period().alias("period")).agg(rows().alias("admissions"), sum_or_zero("net_revenue_idr").alias("net")))
    change = F.col("net") - F.col("closed_net")
    return (closed.join(current, "period", "full").na.fill(0)
            .select("period", "closed_admissions", "admissions",
                    (F.col("admissions") - F.col("closed_admissions")).alias("admissions_change"),
                    "closed_net", "net", percent(change, F.col("closed_net")).alias("net_change_pct"))
            .orderBy("period"))

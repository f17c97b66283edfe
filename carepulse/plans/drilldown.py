"""One table with every level of place and time, for dashboards that can't add up distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.measures import period, rows, sum_or_zero
from carepulse.operators.bitmaps import distinct_counts, id_bitmaps
from carepulse.operators.versions import billed_stays
from carepulse.session import written

PLACES = ("network", "province", "branch")
TIMES = ("all", "year", "month")
_KEYS = ["place_level", "province", "branch_id", "time_level", "period"]


def _at_all_levels(df: DataFrame) -> DataFrame:
    """Each row of a province, branch and month once per pair of levels."""
    levels = F.explode(F.array(*[F.struct(F.lit(p).alias("place_level"), F.lit(t).alias("time_level")) for p in PLACES for t in TIMES]))
    place, time = F.col("level.place_level"), F.col("level.time_level")
    return df.withColumn("level", levels).select(
        place.alias("place_level"), F.when(place != "network", F.col("province")).alias("province"),
        F.when(place == "branch", F.col("branch_id")).alias("branch_id"), time.alias("time_level"),
        F.when(time == "year", F.left("month", F.lit(4))).when(time == "month", F.col("month")).alias("period"),
        *[c for c in df.columns if c not in ("province", "branch_id", "month")])


def region_time_drilldown(stays: DataFrame, bills: DataFrame, branches: DataFrame) -> DataFrame:
    """Stays, distinct patients and doctors, and net revenue per place and time at nine pairs of levels.

    Stays of an unknown branch have no province and count all the same.
    Counts and bitmaps are made per branch and month, and merged upwards.
    """
    facts = written(billed_stays(stays, bills).select("branch_id", period().alias("month"), "patient_id", "doctor_id", "net_revenue_idr"),
                    "drilldown")
    places = branches.select("branch_id", "province")
    sums = facts.groupBy("branch_id", "month").agg(rows().alias("stays"), sum_or_zero("net_revenue_idr").alias("net"))
    bitmaps = id_bitmaps(facts, ["branch_id", "month"], {"patient_id": "patients", "doctor_id": "doctors"})
    totals = (_at_all_levels(sums.join(places, "branch_id", "left")).groupBy(*_KEYS)
              .agg(F.sum("stays").alias("stays"), F.sum("net").alias("net")))
    people = distinct_counts(_at_all_levels(bitmaps.join(places, "branch_id", "left")), _KEYS, ["patients", "doctors"])
    same = [totals[c].eqNullSafe(people[c]) for c in _KEYS]
    zero = F.lit(0).cast("long")
    return (totals.join(people, same, "left")
            .select(*[totals[c] for c in _KEYS], "stays", F.coalesce("patients", zero).alias("patients"),
                    F.coalesce("doctors", zero).alias("doctors"), "net"))

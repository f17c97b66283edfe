"""A branch and month summary that takes in each day's new rows and hands on what changed.

Below one folder lie three tables:

* ``summary/v=<day>``: stays and net revenue per branch and month, as of the end
  of that day. Writing it completes the day. Days are numbered from 1970-01-01.
* ``changes/v=<day>``: the summary rows that changed in the days up to then.
* ``known``: the latest stay and bill of every admission, in buckets. It is one
  run behind. Each run first adds the rows of the run before, which may happen
  twice without harm, so that a run that stopped anywhere can be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.streaming.buckets import merge_into_buckets, read_buckets
from carepulse.streaming.upsert import committed_versions

_DAY_MICROS = 86_400_000_000

GROUP = ["branch_id", "period"]


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / _DAY_MICROS).cast("int")


def _arrivals(admissions: DataFrame, billing: DataFrame, after: int, through: int) -> DataFrame:
    """Stays and bills that arrived in a span of days: per admission and day the latest of each."""
    stay = F.struct("recorded_at", "branch_id", F.date_format("admission_date", "yyyy-MM").alias("period"))
    bill = F.struct("billed_at", F.coalesce("net_revenue_idr", F.lit(0)).alias("net"))
    stays = admissions.select("admission_id", _day("recorded_at").alias("day"), stay.alias("stay"))
    bills = billing.select("admission_id", _day("billed_at").alias("day"), bill.alias("bill"))
    # Limits on the times themselves reach the Parquet scan.
    first, last = (F.timestamp_micros(F.lit((day + 1) * _DAY_MICROS)) for day in (after, through))
    return (stays.where((F.col("stay.recorded_at") >= first) & (F.col("stay.recorded_at") < last))
            .unionByName(bills.where((F.col("bill.billed_at") >= first) & (F.col("bill.billed_at") < last)),
                         allowMissingColumns=True)
            .groupBy("admission_id", "day").agg(F.max("stay").alias("stay"), F.max("bill").alias("bill")))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("admission_id").agg(F.max("stay").alias("stay"), F.max("bill").alias("bill"))


def _differences(arrivals: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the arrivals of each day add to and take from each branch and month."""
    if known is not None:
        touched = arrivals.select("admission_id").distinct()
        arrivals = arrivals.unionByName(known.join(touched, "admission_id", "left_semi").withColumn("day", F.lit(-1)))
    by_day = Window.partitionBy("admission_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def part(stay: str, bill: str, sign: int) -> Column:
        net = F.coalesce(F.col(f"{bill}.net"), F.lit(0))
        return F.struct(F.col(f"{stay}.branch_id").alias("branch_id"), F.col(f"{stay}.period").alias("period"),
                        F.when(F.col(stay).isNotNull(), sign).cast("long").alias("stays_change"),
                        (net * sign).alias("net_change"))

    return (arrivals.select("day", F.max("stay").over(so_far).alias("stay"), F.max("bill").over(so_far).alias("bill"),
                            F.max("stay").over(before).alias("old_stay"), F.max("bill").over(before).alias("old_bill"))
            .where(F.col("day") >= 0)
            .select("day", F.inline(F.array(part("stay", "bill", 1), part("old_stay", "old_bill", -1))))
            .where(F.col("stays_change").isNotNull())
            .groupBy("day", *GROUP).agg(F.sum("stays_change").alias("stays_change"), F.sum("net_change").alias("net_change"))
            .where((F.col("stays_change") != 0) | (F.col("net_change") != 0)))


def take_in_days(admissions: DataFrame, billing: DataFrame, folder: str, through: int) -> None:
    """Takes in all days after the last one taken in, up to day number ``through``.

    Stays arrive on the UTC day of ``recorded_at``, and bills on that of
    ``billed_at``. Days that were taken in before aren't read again.
    """
    spark = admissions.sparkSession
    done = committed_versions(spark, f"{folder}/summary")
    if done and through <= done[-1]:
        return
    if done:
        merge_into_buckets(f"{folder}/known", _latest(_arrivals(admissions, billing, ([-1] + done)[-2], done[-1])),
                           "admission_id", _latest)
    last = done[-1] if done else -1
    changes = _differences(_arrivals(admissions, billing, last, through), read_buckets(spark, f"{folder}/known"))

    # A group's changes are one row a day at most, on top of its total so far.
    totals = Window.partitionBy(*GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if done:
        summary = spark.read.parquet(f"{folder}/summary/v={last}")
        changes = changes.unionByName(summary.select(F.lit(-1).alias("day"), *GROUP, F.col("stays").alias("stays_change"),
                                                     F.col("net").alias("net_change")))
    (changes.withColumns({"stays": F.sum("stays_change").over(totals), "net": F.sum("net_change").over(totals)})
     .write.mode("overwrite").parquet(f"{folder}/changes/v={through}"))
    (spark.read.parquet(f"{folder}/changes/v={through}").groupBy(*GROUP)
     .agg(F.max_by("stays", "day").alias("stays"), F.max_by("net", "day").alias("net"))
     .write.mode("overwrite").parquet(f"{folder}/summary/v={through}"))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The summary rows that changed, by day: the values at its end, and the differences from the day before."""
    versions = [f"{folder}/changes/v={day}" for day in committed_versions(spark, f"{folder}/summary")]
    return spark.read.parquet(*versions).where(F.col("day") >= 0).select(
        F.date_from_unix_date("day").alias("load_date"), *GROUP, "stays", "stays_change", "net", "net_change")


def last_arrival(admissions: DataFrame, billing: DataFrame) -> int | None:
    """Number of the day on which the latest stay or bill arrived."""
    return (admissions.select(_day("recorded_at").alias("day")).union(billing.select(_day("billed_at")))
            .agg(F.max("day")).first()[0])

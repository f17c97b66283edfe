"""Streaming jobs over the admissions and bills feeds.

Feeds are folders that branches (or an upstream job) keep adding Parquet
files to. Every job reads its feed with ``readStream`` and a declared schema,
and keeps its progress in a checkpoint folder, so that a stopped job resumes
where it left off. What a job knows so far is in tables, not in the memory of
executors. A batch that is replayed after a failure, and files that come out
of order, leave the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepulse.operators.versions import latest_rows, latest_versions
from carepulse.sources.tables import ADMISSIONS_SCHEMA, BILLING_SCHEMA
from carepulse.streaming.buckets import merge_into_buckets, read_buckets
from carepulse.streaming.upsert import latest_version_number

_DAY_MICROS = 86_400_000_000

#: Files that one micro-batch takes from a feed.
FILES_PER_BATCH = 1_000

BILL_SCHEMA = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("first_billed_at", T.TimestampType()),
    T.StructField("billed_at", T.TimestampType()),
    T.StructField("net_revenue_idr", T.LongType()),
])

COUNTED_STAY_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("admission_id", T.LongType()),
    T.StructField("finished", T.BooleanType()),
])

DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("stays", T.LongType()),
])


def _start(spark: SparkSession, feed: str, schema: T.StructType, checkpoint: str,
           take: Callable[[DataFrame, int], None], files_per_batch: int, available_now: bool) -> StreamingQuery:
    """Hands the feed's new files to ``take`` in micro-batches, until it is drained or for ever."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _midnight(day: Column, days_later: int) -> Column:
    """Midnight UTC that starts the day ``days_later`` days after ``day``."""
    return F.timestamp_micros((F.unix_date(day) + days_later).cast("long") * _DAY_MICROS)


# ---------------------------------------------------------- current stays ---

def start_current_admissions(spark: SparkSession, feed: str, table: str, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
                             columns: Sequence[str] | None = None) -> StreamingQuery:
    """Keep the current version of every stay: the row with the latest ``recorded_at``.

    Each micro-batch is merged into the table, where an older version never
    replaces a newer one and re-sent copies change nothing. With ``columns``,
    the table has only these, ``admission_id`` and ``recorded_at``.
    """
    kept = {"admission_id", "recorded_at", *(columns or ADMISSIONS_SCHEMA.fieldNames())}
    latest = latest_versions if columns else latest_rows

    def merge(batch: DataFrame, _: int) -> None:
        merge_into_buckets(table, batch, "admission_id", lambda rows: latest(rows, "admission_id", "recorded_at"))

    schema = T.StructType([field for field in ADMISSIONS_SCHEMA if field.name in kept])
    return _start(spark, feed, schema, checkpoint, merge, files_per_batch, available_now)


def read_current_admissions(spark: SparkSession, table: str) -> DataFrame:
    """The current stays table. It has no rows before the first batch."""
    rows = read_buckets(spark, table)
    return spark.createDataFrame([], ADMISSIONS_SCHEMA) if rows is None else rows


# ---------------------------------------------------------- current bills ---

def _one_bill(bills: DataFrame) -> DataFrame:
    return bills.groupBy("admission_id").agg(
        F.min("first_billed_at").alias("first_billed_at"),
        F.max_by("net_revenue_idr", "billed_at").alias("net_revenue_idr"),
        F.max("billed_at").alias("billed_at")).select(*BILL_SCHEMA.fieldNames())


def start_current_bills(spark: SparkSession, feed: str, table: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep one row per billed stay: when it was first billed, and its latest bill.

    Bills whose stay isn't known yet are kept like all others. The reports
    below look stays up when they run, so such bills count as soon as their
    stay arrives.
    """
    def merge(batch: DataFrame, _: int) -> None:
        merge_into_buckets(table, batch.withColumn("first_billed_at", F.col("billed_at"))
                           .select(*BILL_SCHEMA.fieldNames()), "admission_id", _one_bill)

    return _start(spark, feed, BILLING_SCHEMA, checkpoint, merge, files_per_batch, available_now)


def read_bills(spark: SparkSession, table: str) -> DataFrame:
    """The current bills table. It has no rows before the first batch."""
    rows = read_buckets(spark, table)
    return spark.createDataFrame([], BILL_SCHEMA) if rows is None else rows


def branch_revenue(bills: DataFrame, stays: DataFrame) -> DataFrame:
    """Per branch: stays with a bill, and the net revenue of their latest bills.

    ``stays`` has one row per stay. Bills without a stay are left out.
    """
    return (bills.join(stays.select("admission_id", "branch_id"), "admission_id").groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("billed_stays"),
                 F.coalesce(F.sum("net_revenue_idr"), F.lit(0).cast("long")).alias("net")))


#: Columns of a stay that ``overdue_bills`` reads.
DUE_COLUMNS = ("admission_id", "branch_id", "discharge_date")


def overdue_bills(stays: DataFrame, bills: DataFrame, days: int = 7) -> DataFrame:
    """Discharged stays that had no bill ``days`` days after discharge.

    The clock is the latest bill of all: stays due after it are left out, and
    without any bill no stay is due. A stay that was billed too late keeps its
    row, with the time of its first bill.
    """
    now = bills.agg(F.max("billed_at")).first()[0]
    return (stays.where(F.col("discharge_date").isNotNull())
            .select(*DUE_COLUMNS, _midnight(F.col("discharge_date"), days).alias("due_at"))
            .where(F.col("due_at") <= F.lit(now).cast("timestamp"))
            .join(bills.select("admission_id", "first_billed_at"), "admission_id", "left")
            .where(F.col("first_billed_at").isNull() | (F.col("first_billed_at") >= F.col("due_at"))))


# ------------------------------------------------------ daily branch counts ---

def _read_versions(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """What all batches wrote to ``folder``, with the batch as column ``v``."""
    try:
        return spark.read.schema(T.StructType([*schema, T.StructField("v", T.LongType())])).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn("v", F.lit(0).cast("long"))  # nothing written yet


def _count_stays(stays: DataFrame) -> DataFrame:
    return stays.groupBy("branch_id", "admission_date").agg(F.count(F.lit(1)).alias("stays"))


def start_daily_branch_counts(spark: SparkSession, feed: str, out: str, checkpoint: str, late_days: int = 7,
                              files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Stays per branch and day of admission, with late rows set aside.

    A row is late when ``recorded_at`` is ``late_days`` or more after midnight
    UTC of its ``admission_date``. Late rows go to ``<out>/late``. A day is
    finished once a batch holds a row recorded that long after it, and then its
    counts are appended to ``<out>/days``. Stays of open days are carried from
    batch to batch in ``<out>/stays``.

    If a file comes so late that its days are finished, the stays that were not
    counted yet add a further row to such a day.
    """
    keys = ["branch_id", "admission_date", "admission_id"]

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        closes_at = _midnight(F.col("admission_date"), late_days)
        late = F.col("recorded_at") >= closes_at
        batch.where(late).write.mode("overwrite").parquet(f"{out}/late/v={batch_id}")

        seen = batch.agg(F.min("admission_date").alias("first"), F.max("admission_date").alias("last"),
                         F.max("recorded_at").alias("now")).first()
        earlier = _read_versions(session, f"{out}/stays", COUNTED_STAY_SCHEMA)
        counted = earlier.where(F.col("finished") & (F.col("v") < batch_id)
                                & F.col("admission_date").between(F.lit(seen["first"]), F.lit(seen["last"])))
        carried = earlier.where(~F.col("finished") & (F.col("v") == batch_id - 1))
        stays = (batch.where(~late).select(*keys).join(counted.select(*keys), keys, "left_anti")
                 .unionByName(carried.select(*keys)).distinct())
        (stays.withColumn("finished", closes_at <= F.lit(seen["now"])).sortWithinPartitions("finished", "admission_date")
         .write.mode("overwrite").parquet(f"{out}/stays/v={batch_id}"))

        finished = session.read.parquet(f"{out}/stays/v={batch_id}").where("finished")
        _count_stays(finished).write.mode("overwrite").parquet(f"{out}/days/v={batch_id}")

    out = out.rstrip("/")
    return _start(spark, feed, ADMISSIONS_SCHEMA, checkpoint, count, files_per_batch, available_now)


def read_finished_days(spark: SparkSession, out: str) -> DataFrame:
    """Counts of the days that are finished."""
    days = _read_versions(spark, f"{out.rstrip('/')}/days", DAILY_COUNT_SCHEMA)
    return days.groupBy("branch_id", "admission_date").agg(F.sum("stays").alias("stays"))


def read_daily_branch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts of all days so far: the finished ones, and the open ones as of the last batch."""
    stays = _read_versions(spark, f"{out.rstrip('/')}/stays", COUNTED_STAY_SCHEMA)
    last = latest_version_number(spark, f"{out.rstrip('/')}/days")
    open_days = _count_stays(stays.where(~F.col("finished") & (F.col("v") == F.lit(last))))
    return (read_finished_days(spark, out).unionByName(open_days)
            .groupBy("branch_id", "admission_date").agg(F.sum("stays").alias("stays")))


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows that came too late to be counted."""
    return _read_versions(spark, f"{out.rstrip('/')}/late", ADMISSIONS_SCHEMA).drop("v")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their feeds, then stop them."""
    for query in queries:
        query.awaitTermination()
        query.stop()

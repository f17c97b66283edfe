"""Keyed tables in hash buckets, where a merge rewrites only the buckets it touches.

``<table>/rows/v=<n>/key_bucket=<b>`` holds a whole bucket as merge ``n`` left
it. ``<table>/v=<n>`` says for every bucket which merge wrote it last. That
small list is written after the rows, so readers see a merge as a whole or not
at all, and a merge that stopped halfway can be run again. A merge deals its
updates out to the buckets under ``<table>/updates`` first, so rows that are in
the table already are never shuffled.

How two rows of a key become one is up to the caller. The rule must give the
same result in any order and when rows come twice. Then a replayed batch and
files out of order change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.versions import latest_rows
from carepulse.streaming.upsert import latest_version_number, read_current, write_version

#: Least buckets of a new table.
BUCKETS = 16

#: Rows that a bucket of a new table gets at first. One task merges a bucket, so there is room for it to grow.
BUCKET_ROWS = 250_000


def _layout(spark: SparkSession, table: str) -> dict[int, int]:
    """The merge that last wrote each bucket. Empty buckets have merge 0."""
    layout = read_current(spark, table)
    return {} if layout is None else {row["bucket"]: row["version"] for row in layout.collect()}


def _rows(spark: SparkSession, table: str, layout: dict[int, int]) -> DataFrame | None:
    folders = [f"{table}/rows/v={version}/key_bucket={bucket}" for bucket, version in sorted(layout.items()) if version]
    return spark.read.parquet(*folders) if folders else None


def read_buckets(spark: SparkSession, table: str) -> DataFrame | None:
    """The table after its last whole merge, or None if nothing was merged yet."""
    return _rows(spark, table.rstrip("/"), _layout(spark, table.rstrip("/")))


def _hadoop_path(spark: SparkSession, folder: str):
    """A path with the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _buckets_in(spark: SparkSession, folder: str) -> list[int]:
    """The buckets that have rows in ``folder``."""
    path, files = _hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(path)]
    return sorted(int(n.removeprefix("key_bucket=")) for n in names if n.startswith("key_bucket="))


def _merge_bucket(spark: SparkSession, table: str, bucket: int, version: int, updates: str, out: str,
                  combine: Callable[[DataFrame], DataFrame]) -> None:
    rows = spark.read.parquet(updates)
    if version:
        rows = rows.unionByName(_rows(spark, table, {bucket: version}))
    # With all rows in one partition, grouping them needs no shuffle.
    combine(rows.coalesce(1)).write.mode("overwrite").parquet(out, compression="zstd")


def merge_into_buckets(table: str, updates: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame],
                       buckets: int | None = None) -> None:
    """Merges ``updates`` into the table. ``combine`` turns rows into one row per ``key``.

    A table keeps the number of buckets that its first merge gave it. Unless
    ``buckets`` says how many, they follow from the number of rows in that merge.
    """
    spark, table = updates.sparkSession, table.rstrip("/")
    layout = _layout(spark, table)
    if not layout:
        layout = dict.fromkeys(range(buckets or max(BUCKETS, updates.count() // BUCKET_ROWS)), 0)
    version = (latest_version_number(spark, table) or 0) + 1
    # A key with very many updates becomes one row here, before the buckets are put together.
    rows = combine(updates).withColumn("key_bucket", F.pmod(F.hash(key), F.lit(len(layout))))
    held = any(layout.values())
    dealt = f"{table}/updates/{version}-{uuid.uuid4().hex}" if held else f"{table}/rows/v={version}"
    rows.write.mode("overwrite").partitionBy("key_bucket").parquet(dealt, compression="zstd")
    touched = _buckets_in(spark, dealt)
    if not touched:
        return
    if held:
        # Only updates are shuffled. A bucket's rows stay together, and one task merges them. The tasks run side by side.
        with ThreadPoolExecutor(max_workers=len(touched)) as pool:
            list(pool.map(lambda b: _merge_bucket(spark, table, b, layout[b], f"{dealt}/key_bucket={b}",
                                                  f"{table}/rows/v={version}/key_bucket={b}", combine), touched))
        path, files = _hadoop_path(spark, dealt)
        files.delete(path, True)  # made by this merge, and merged now
    layout |= dict.fromkeys(touched, version)
    write_version(table, spark.createDataFrame(list(layout.items()), "bucket int, version int").coalesce(1))


def merge_bills(table: str, bills: DataFrame) -> None:
    """Merges issued and re-issued bills into a table with the latest bill of each stay."""
    merge_into_buckets(table, bills, "admission_id", lambda rows: latest_rows(rows, "admission_id", "billed_at"))

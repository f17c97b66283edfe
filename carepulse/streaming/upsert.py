"""Merging batches of rows into a keyed current table on plain Parquet.

The table is a folder of versions, ``<table>/v=<n>``, each a complete copy
of the current rows. A merge reads the newest version, unions the new rows,
keeps the latest row per key (``latest_rows``) and writes version n + 1.
A version counts once its ``_SUCCESS`` file is there, which Spark writes when
the whole job has committed. So readers never see half a merge, and a failed
merge can simply be run again: it overwrites what the failed one left.

Because "latest per key" is associative, commutative and idempotent,
merging the same rows twice, or batches in another order, gives the same
table. Old versions are kept for audit and time travel; pruning them is
left to the table's owner.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.versions import latest_rows


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """The numbers of all committed versions, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    versions = [s.getPath() for s in files.listStatus(folder) if re.fullmatch(r"v=\d+", s.getPath().getName())]
    return sorted(int(v.getName()[2:]) for v in versions
                  if files.exists(spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")))


def latest_version_number(spark: SparkSession, table: str) -> int | None:
    """The newest committed version number, or None for an empty table."""
    return max(committed_versions(spark, table), default=None)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of the table. A version that can't be read is an error."""
    number = latest_version_number(spark, table)
    return None if number is None else spark.read.parquet(f"{table.rstrip('/')}/v={number}")


def write_version(table: str, rows: DataFrame) -> int:
    """Writes ``rows``, which may come from the table itself, as its next version. Returns its number."""
    number = (latest_version_number(rows.sparkSession, table) or 0) + 1
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={number}")
    return number


def merge_into_current(spark: SparkSession, table: str, updates: DataFrame, key: str, order: str) -> int:
    """Merge ``updates`` into the table, keeping the latest ``order`` per ``key``.

    Returns the new version number.
    """
    current = read_current(spark, table)
    combined = updates if current is None else current.select(*updates.columns).unionByName(updates)
    return write_version(table, latest_rows(combined, key, order))

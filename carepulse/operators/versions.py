"""Current versions of re-sent and corrected rows.

Admissions arrive more than once: exact re-sends, and corrections with a
later ``recorded_at``. Bills are re-issued with a later ``billed_at``. Every
report works on the latest version per key.

The latest version is taken with one grouped aggregation rather than a
``row_number`` window: each column becomes ``max_by(column, order)``. That

* keeps map-side partial aggregation, so a key sent many times (or one hot
  key holding a large share of the rows) collapses before the shuffle
  instead of landing whole in one sort task, and
* lets Catalyst drop the ``max_by`` of every column a report does not use,
  so the Parquet scan reads only the needed columns.

Rows sharing both key and order value are identical copies, so taking each
column independently yields one consistent row.

Tables that are written whole need every column. For them ``latest_rows``
keeps the row as one value, so that the shuffle carries each order value once
and not once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    others = [c for c in df.columns if c not in (key, order)]
    aggregates = [F.max(order).alias(order)]
    aggregates += [F.max_by(c, order).alias(c) for c in others]
    return df.groupBy(key).agg(*aggregates).select(*df.columns)


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """What ``latest_versions`` returns, for callers that use all columns."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("latest"))
    return latest.select(*[key if c == key else F.col("latest")[c].alias(c) for c in df.columns])


def _current(df: DataFrame, order: str, whole: bool) -> DataFrame:
    if order not in df.columns:
        return df.dropDuplicates(["admission_id"])
    return (latest_rows if whole else latest_versions)(df, "admission_id", order)


def current_stays(admissions: DataFrame, whole: bool = False) -> DataFrame:
    """Stays: per ``admission_id``, the admissions row with the latest ``recorded_at``.

    ``whole`` suits callers that use all columns.
    """
    return _current(admissions, "recorded_at", whole)


def current_bills(billing: DataFrame, whole: bool = False) -> DataFrame:
    """Bills: per ``admission_id``, the billing row with the latest ``billed_at``. ``whole`` is as for stays."""
    return _current(billing, "billed_at", whole)


def billed_stays(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Each stay with its current bill, if any; bills without a stay drop out.

    Stays that carry all columns of their bill already come back as they are.

    Both sides are already hash-partitioned on ``admission_id`` by their
    version aggregation, so the left join adds no further shuffle.
    """
    bill_columns = [c for c in bills.columns if c not in stays.columns or c == "admission_id"]
    if bill_columns == ["admission_id"]:
        return stays
    return stays.join(bills.select(*bill_columns), "admission_id", "left")

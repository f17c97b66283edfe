"""Turning counts back into rows, spread across tasks.

Several per-stay outputs (running counts, same-day revisit gaps) carry no
stay id, so they can be computed on counts per (entity, day) and expanded
at the end. Expanding a count of n into n rows with ``explode(sequence())``
happens inside the task that holds the count; one very busy entity-day would
therefore produce all of its rows in one task. Ranges wider than
``chunk_size`` are cut into chunks first and the chunk rows are
round-robin repartitioned (an explicit partition count, which adaptive
execution leaves alone), so every task emits a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def explode_range(df: DataFrame, start: str, stop: str, out: str,
                  chunk_size: int = DEFAULT_CHUNK, partitions: int | None = None) -> DataFrame:
    """One row per integer ``out`` in ``[start, stop]`` for each input row.

    Rows whose range is empty (``stop < start``) or null produce nothing.
    """
    keep = [c for c in df.columns]
    width = F.col(stop) - F.col(start) + 1
    valid = df.where(width >= 1)
    narrow = (valid.where(width <= chunk_size)
              .select(*keep, F.explode(F.sequence(F.col(start), F.col(stop))).alias(out)))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (valid.where(width > chunk_size)
              .select(*keep, F.explode(F.sequence(F.lit(0).cast("long"),
                                                  F.floor((width - 1) / chunk_size).cast("long"))).alias("__chunk"))
              .withColumn("__lo", F.col(start) + F.col("__chunk") * chunk_size)
              .withColumn("__hi", F.least(F.col(stop), F.col("__lo") + (chunk_size - 1)))
              .repartition(n))
    wide = chunks.select(*keep, F.explode(F.sequence(F.col("__lo"), F.col("__hi"))).alias(out))
    return narrow.unionByName(wide)


def repeat_rows(df: DataFrame, copies: str, chunk_size: int = DEFAULT_CHUNK,
                partitions: int | None = None) -> DataFrame:
    """Each row repeated ``copies`` times (rows with fewer than 1 copy vanish)."""
    staged = df.withColumn("__first", F.lit(1).cast("long")).withColumn("__last", F.col(copies).cast("long"))
    out = explode_range(staged, "__first", "__last", "__copy", chunk_size, partitions)
    return out.drop("__first", "__last", "__copy")

"""Exact distinct counts that can be added up, as bitmaps of ids.

A set of ids is held as one bitmap per range of 32,768 ids. Sets of finer
groups merge by OR into those of coarser ones, so that many levels of a report
need one pass over the rows. That suits ids that are handed out in sequence.
Ids scattered over a wide range would take a bitmap each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task turns into bitmaps.
_TASK_ROWS = 500_000


def id_bitmaps(df: DataFrame, groups: list[str], ids: dict[str, str]) -> DataFrame:
    """The distinct ids of each group: ``groups``, kind, bucket, bitmap.

    ``ids`` maps an id column to the name of its kind. Null ids are left out.

    ``df`` is read twice, first to count rows and ranges of ids. There are as
    many tasks as these need: bitmaps of few ids are tiny once compressed, so
    Spark would give one task far more of them than fit its memory. Each range
    ends up in one partition, where its bitmaps merge without another shuffle.
    """
    bucket = {column: F.bitmap_bucket_number(F.col(column).cast("long")) for column in ids}
    total, *ranges = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(b) for b in bucket.values()]).first()
    pairs = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), bucket[column].alias("bucket"),
                                         F.bitmap_bit_position(F.col(column).cast("long")).alias("position"))
                                for column, kind in ids.items()]))
    return (df.select(*groups, pairs.alias("p")).select(*groups, "p.*").where("position IS NOT NULL")
            .repartition(total * len(ids) // _TASK_ROWS + 1, *groups, "kind", "bucket")
            .groupBy(*groups, "kind", "bucket").agg(F.bitmap_construct_agg("position").alias("bitmap"))
            .repartition(max(1, sum(ranges)), "kind", "bucket"))


def distinct_counts(bitmaps: DataFrame, groups: list[str], kinds: list[str]) -> DataFrame:
    """Number of distinct ids of each kind per group, from bitmaps of these or finer groups: ``groups``, and ``kinds``."""
    merged = bitmaps.groupBy(*groups, "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("ids"))
    return merged.groupBy(*groups).agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("ids"))), F.lit(0)).cast("long").alias(kind)
                                         for kind in kinds])

"""Ranks, row numbers and top-k that stay distributed.

``rank()``/``dense_rank()`` over a window without ``partitionBy`` sort every
row in a single task. That is fine for a bounded set of groups (branches,
departments, room classes), and those reports use ``small_rank``. For sets
that grow with the data, such as doctors, rows are sorted into ranges, one per
task, and written. Each range is then numbered on its own, and one row per range
tells how many numbers the ranges before it take. A tie-breaker in the sort
keeps many equal values from sharing one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import written

_RANGE = "__range"


def small_rank(df: DataFrame, order: list[Column], name: str, dense: bool = False) -> DataFrame:
    """Rank over all rows of a small, bounded set of groups."""
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(Window.orderBy(*order)).cast("long"))


def _in_ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` written in ranges of ``order``, with the number of each row's range."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written(df.repartitionByRange(n, *order).withColumn(_RANGE, F.spark_partition_id()), "ranges")


def dense_rank_desc(df: DataFrame, value: str, name: str, tie: str, partitions: int | None = None) -> DataFrame:
    """Attach the dense rank of ``value`` (largest 1, null for null) without a single-task sort.

    ``tie`` is a column that tells rows with the same value apart.
    """
    ranged = _in_ranges(df, [F.col(value).desc(), F.col(tie)], partitions)
    before = Window.orderBy(_RANGE)
    sizes = (ranged.where(F.col(value).isNotNull()).groupBy(_RANGE)
             .agg(F.max(value).alias("first"), F.min(value).alias("last"), F.countDistinct(value).alias("ranks"))
             # A value that goes on from the range before keeps its rank.
             .withColumn("ranks_before", F.coalesce(F.sum("ranks").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("goes_on", F.coalesce((F.lag("last").over(before) == F.col("first")).cast("long"), F.lit(0)))
             .select(_RANGE, (F.col("ranks_before") - F.sum("goes_on").over(before)).alias("__before")))
    own = F.dense_rank().over(Window.partitionBy(_RANGE).orderBy(F.col(value).desc()))
    rank = F.when(F.col(value).isNotNull(), own + F.col("__before")).cast("long")
    return ranged.join(sizes, _RANGE, "left").withColumn(name, rank).select(*df.columns, name)


def numbered(df: DataFrame, groups: list[str], order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Attach each row's number (from 1) in ``order`` within its group, for few groups of any size.

    ``order`` should leave no ties.
    """
    ranged = _in_ranges(df, [*[F.col(g) for g in groups], *order], partitions)
    before = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy(_RANGE, *groups).agg(F.count(F.lit(1)).alias("rows"))
             .select(_RANGE, *groups, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before")))
    own = F.row_number().over(Window.partitionBy(_RANGE, *groups).orderBy(*order))
    return (ranged.join(sizes, [_RANGE, *groups]).withColumn(name, (own + F.col("__before")).cast("long"))
            .select(*df.columns, name))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``: a distributed take-ordered, not a full sort."""
    return df.orderBy(*order).limit(k)

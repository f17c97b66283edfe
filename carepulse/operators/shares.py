"""Shares of a total and growth against the previous row.

A share needs the grand total next to every group. The grouped rows are
written once, and the total comes from them. So the rows behind the groups
are read once, and no window without a partition moves all groups into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import percent
from carepulse.session import written


def with_totals(groups: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Attach the sum over all rows of each column in ``totals``, under the name given for it."""
    groups = written(groups, "groups")
    sums = groups.agg(*[F.sum(column).alias(name) for column, name in totals.items()])
    return groups.withColumns({name: sums.select(name).scalar() for name in totals.values()})


def with_shares(groups: DataFrame, shares: dict[str, str], decimals: int = 1) -> DataFrame:
    """Attach 100 · column / sum(column) for each column in ``shares``, half away from zero; null if the sum is 0."""
    totals = {column: f"__total_{column}" for column in shares}
    return (with_totals(groups, totals)
            .withColumns({name: percent(F.col(column), F.col(totals[column]), decimals) for column, name in shares.items()})
            .drop(*totals.values()))


def with_previous(df: DataFrame, value: str, order: str, previous_name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Attach the value of the nearest earlier row (by ``order``) as ``previous_name``.

    Intended for calendar series (one row per month, optionally per branch),
    whose partitions are bounded by the number of periods, not by the data.
    """
    window = Window.orderBy(order) if not partition_by else Window.partitionBy(*partition_by).orderBy(order)
    return df.withColumn(previous_name, F.lag(value).over(window))


def growth_pct(current: str, previous: str, decimals: int = 1) -> Column:
    """100 · (current − previous) / previous; null when previous is null or 0."""
    return percent(F.col(current) - F.col(previous), F.col(previous), decimals)

"""What each stay's bill should come to, judged by other stays like it.

Bills grow with the days of care: days of stay, and one for the admission. So
the estimate is a price per day of care, times the stay's days. The price
starts as that of all stays and is refined by room class, then admission type,
then short or long stay. Each step takes the price of the stays that agree so
far, and leans on the step before as if that were ``WEIGHT`` further days. A
stay's own bill is taken out of every price, so a wrong bill can't hide itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import written

#: Longest stay, in days, of each band but the last.
BANDS = (1, 3, 7, 14, 30)

#: Days of care that the wider group counts for in a narrower one.
WEIGHT = 50

STEPS = ("room", "kind", "stay_band")


def _stay_band(days: Column) -> Column:
    """Number of the band. Stays of unknown length are a band of their own."""
    band = F.when(days.isNull(), -1)
    for number, longest in enumerate(BANDS):
        band = band.when(days <= longest, number)
    return band.otherwise(len(BANDS))


def _category(name: str) -> Column:
    return F.lower(F.trim(F.coalesce(name, F.lit(""))))


def expected_bills(stays: DataFrame, bills: DataFrame) -> DataFrame:
    """Every stay with its net revenue and an estimate of it: ``net`` and ``estimated_net``.

    ``stays`` and ``bills`` have one row per stay. The estimate is null only if
    no other stay has a bill.
    """
    days = F.col("length_of_stay_days")
    described = written(
        stays.select("admission_id", "branch_id", F.date_format("admission_date", "yyyy-MM").alias("period"),
                     _category("room_class").alias("room"), _category("admission_type").alias("kind"),
                     _stay_band(days).alias("stay_band"), (F.greatest(days, F.lit(0)) + 1).alias("days"))
        .join(bills.select("admission_id", F.col("net_revenue_idr").alias("net")), "admission_id", "left")
        # Decimals keep the sums exact, so that taking a bill out again leaves no trace of it.
        .withColumns({"own_net": F.coalesce(F.col("net").cast("decimal(19,0)"), F.lit(0)),
                      "own_days": F.when(F.col("net").isNotNull(), F.col("days")).otherwise(0)}),
        "described-stays")
    groups = described.groupBy(*STEPS).agg(F.sum("own_net").alias("net_3"), F.sum("own_days").alias("days_3"))
    for step in range(len(STEPS)):
        wider = Window.partitionBy(*(STEPS[:step] or [F.lit(0)]))  # over groups, which are few
        groups = groups.withColumns({f"net_{step}": F.sum("net_3").over(wider), f"days_{step}": F.sum("days_3").over(wider)})

    price = None
    for step in range(len(STEPS) + 1):
        net = (F.col(f"net_{step}") - F.col("own_net")).cast("double")
        cared = F.col(f"days_{step}") - F.col("own_days")
        price = F.when(cared > 0, net / cared) if price is None else (net + WEIGHT * price) / (cared + WEIGHT)
    estimate = price * F.col("days")
    return described.join(groups, list(STEPS)).select(
        "admission_id", "branch_id", "period", "net", F.when(estimate < 0, 0.0).otherwise(estimate).alias("estimated_net"))

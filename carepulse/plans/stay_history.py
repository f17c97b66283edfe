"""Every version of each stay and its bill, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAY_COLUMNS = ("patient_id", "doctor_id", "department_id", "branch_id", "admission_date", "discharge_date", "length_of_stay_days",
                "admission_type", "diagnosis_group", "room_class", "referral_source")
BILL_COLUMNS = ("gross_charge_idr", "discount_idr", "net_revenue_idr", "insurance_covered_idr", "out_of_pocket_idr",
                "payment_method", "payment_status")


def stay_history(admissions: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per stay and moment at which it or its bill was recorded anew.

    A row holds from ``valid_from`` until ``valid_to``, or until now where
    that is null, and shows the latest stay and bill known then. A stay's
    first row is that of its first record. An earlier bill shows from then on.
    Copies add no rows, and bills of unknown stays are left out.
    """
    stays = admissions.select("admission_id", F.col("recorded_at").alias("valid_from"), F.struct(*STAY_COLUMNS).alias("stay"))
    bills = billing.select("admission_id", F.col("billed_at").alias("valid_from"), F.struct(*BILL_COLUMNS).alias("bill"))
    moments = (stays.unionByName(bills, allowMissingColumns=True).groupBy("admission_id", "valid_from")
               .agg(F.first("stay", ignorenulls=True).alias("stay"), F.first("bill", ignorenulls=True).alias("bill")))
    order = Window.partitionBy("admission_id").orderBy("valid_from")
    known = moments.select("admission_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                           F.last("stay", ignorenulls=True).over(order).alias("stay"),
                           F.last("bill", ignorenulls=True).over(order).alias("bill"))
    return known.where("stay IS NOT NULL").select("admission_id", "valid_from", "valid_to", "stay.*", "bill.*")


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The stays known at a moment (a timestamp as text), one row each, with their bills of that time."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def write_stay_history(admissions: DataFrame, billing: DataFrame, out: str) -> DataFrame:
    """Writes the history as a new table, and returns it read back."""
    stay_history(admissions, billing).write.parquet(out)
    return admissions.sparkSession.read.parquet(out)

"""Estimated bills keep their error bounds and never see the stay's own bill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators.versions import current_bills, current_stays
from carepulse.plans.expected_bills import expected_bills
from carepulse.sources.tables import read_table


@pytest.mark.parametrize("folder_fixture", ["sf0001", "sf001"])
def test_error_bounds(spark, request, folder_fixture):
    rows = jobs.expected_bills(spark, request.getfixturevalue(folder_fixture)).where("net IS NOT NULL").toPandas()
    plain = (rows["net"] - rows["net"].mean()).abs().sum()
    assert (rows["estimated_net"] - rows["net"]).abs().sum() <= 0.75 * plain
    assert abs(rows["estimated_net"].sum() / rows["net"].sum() - 1) <= 0.05


def test_own_bill_is_not_used(spark, odd):
    stays, bills = (f(read_table(spark, odd, t)) for f, t in ((current_stays, "admissions"), (current_bills, "billing")))
    before = expected_bills(stays, bills)
    assert before.where("estimated_net IS NULL OR estimated_net < 0").count() == 0 and before.count() == stays.count()
    chosen = before.where("net IS NOT NULL").orderBy("admission_id").first()
    own = F.col("admission_id") == chosen["admission_id"]
    for changed in (bills.where(~own), bills.withColumn("net_revenue_idr", F.when(own, 10 ** 15).otherwise(F.col("net_revenue_idr")))):
        assert expected_bills(stays, changed).where(own).first()["estimated_net"] == chosen["estimated_net"]


def test_one_bill_only(spark):
    stays = spark.createDataFrame([(1, 1, None, "Deluxe", None, 2), (2, 1, None, " deluxe", None, 5), (3, 1, None, None, None, None)],
                                  "admission_id long, branch_id long, admission_date date, room_class string, "
                                  "admission_type string, length_of_stay_days long")
    one = spark.createDataFrame([(1, 300), (2, None)], "admission_id long, net_revenue_idr long")
    rows = expected_bills(stays, one).orderBy("admission_id").collect()
    assert [r["estimated_net"] and round(r["estimated_net"], 6) for r in rows] == [None, 600.0, 100.0]
    assert expected_bills(stays.limit(0), one).count() == 0

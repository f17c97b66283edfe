"""Patient value clusters: clear groups are found, and every patient is kept."""

from __future__ import annotations

from carepulse import jobs
from carepulse.plans.clusters import patient_value_clusters
from carepulse.plans.revenue_panels import patient_lifetime_value
from carepulse.operators.versions import current_bills, current_stays
from carepulse.sources.tables import read_table


def test_three_separated_groups_are_found(spark):
    # Made-up patients in three far-apart groups of visits, bed days and revenue.
    centres = [(1, 2, 1_000_000), (8, 40, 60_000_000), (30, 150, 400_000_000)]
    rows = []
    for g, (visits, days, net) in enumerate(centres):
        for i in range(30):
            rows.append((g * 100 + i, visits + i % 2, days + i % 3, net + 1000 * i))
    df = spark.createDataFrame(rows, "patient_id long, admissions long, bed_days long, net long")
    out = patient_value_clusters(df).collect()
    assert len(out) == len(rows)
    assert {r.k for r in out} == {3} and out[0].silhouette > 0.8
    by_group = {}
    for r in out:
        by_group.setdefault(r.patient_id // 100, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3


def test_every_patient_gets_a_cluster(spark, odd):
    values = patient_lifetime_value(current_stays(read_table(spark, odd, "admissions")),
                                    current_bills(read_table(spark, odd, "billing")))
    clustered = jobs.patient_value_clusters(spark, odd)
    assert clustered.count() == values.count()
    assert clustered.select("patient_id").distinct().count() == values.select("patient_id").distinct().count()

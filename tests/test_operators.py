"""Distributed building blocks against brute force on small made-up rows."""

from __future__ import annotations

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import percent, ratio
from carepulse.operators.bitmaps import distinct_counts, id_bitmaps
from carepulse.operators.expand import explode_range, repeat_rows
from carepulse.operators.ranking import dense_rank_desc, numbered
from carepulse.operators.versions import latest_versions


def half_away(n: int, d: int, decimals: int) -> float:
    q = abs(Fraction(n, d)) * 10 ** decimals
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
    return sign * whole / 10 ** decimals


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=200, max_size=200))
def test_ratio_is_exact_half_away(spark, pairs):
    df = spark.createDataFrame(pairs + [(23, 40), (-23, 40), (1, 8), (5, 0)], "n long, d long")
    out = df.select("n", "d", ratio(F.col("n"), F.col("d"), 2).alias("r2"), ratio(F.col("n"), F.col("d"), 0).alias("r0"),
                    percent(F.col("n"), F.col("d"), 1).alias("p1")).collect()
    for row in out:
        if row.d == 0:
            assert row.r2 is None and row.p1 is None
            continue
        assert row.r2 == half_away(row.n, row.d, 2)
        assert row.r0 == half_away(row.n, row.d, 0)
        assert row.p1 == half_away(100 * row.n, row.d, 1)


def test_explode_range_chunks(spark):
    rows = [(1, 1, 10), (2, 5, 5), (3, 7, 6), (4, 0, 23)]
    df = spark.createDataFrame(rows, "k long, a long, b long")
    for chunk in (1, 3, 100):
        got = sorted(tuple(r) for r in explode_range(df, "a", "b", "x", chunk_size=chunk, partitions=4).collect())
        want = sorted((k, a, b, x) for k, a, b in rows for x in range(a, b + 1))
        assert got == want


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 1)], "v string, n long")
    got = sorted(r.v for r in repeat_rows(df, "n", chunk_size=2).collect())
    assert got == ["a", "a", "a", "c"]


def test_dense_rank_matches_window(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 0, 5, 5, 7, 9, 9, 9, 100, -3])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.rk for r in dense_rank_desc(df, "v", "rk", tie="id", partitions=7).collect()}
    want = {r.id: r.rk for r in df.withColumn("rk", F.when(F.col("v").isNotNull(), F.dense_rank().over(
        Window.orderBy(F.desc("v"))))).collect()}
    assert got == want


def test_equal_values_are_ranked_over_many_ranges(spark):
    df = spark.range(5000).withColumn("v", F.when(F.col("id") < 20, F.col("id")).otherwise(0))
    ranked = dense_rank_desc(df, "v", "rk", tie="id", partitions=16)
    assert {(r.v, r.rk) for r in ranked.select("v", "rk").distinct().collect()} == {(v, 20 - v) for v in range(20)}
    written = spark.read.parquet(ranked.inputFiles()[0].rsplit("/", 1)[0])
    assert written.groupBy("__range").count().agg(F.max("count")).first()[0] < 1500


def test_numbers_follow_the_order_within_groups(spark):
    rows = [(i % 3 // 2, i * 7 % 100, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = {r.id: r.n for r in numbered(df, ["g"], [F.desc("v"), F.col("id")], "n", partitions=9).collect()}
    want = {r[2]: n for g in (0, 1) for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2])), 1)}
    assert got == want


def test_latest_versions_keeps_latest_with_nulls(spark):
    # Made-up versions of two stays: a correction, an older late arrival and an exact copy.
    rows = [(1, 10, "2024-01-01 00:00:00", 3), (1, 11, "2024-01-05 00:00:00", None),
            (1, 10, "2024-01-01 00:00:00", 3), (2, 20, "2024-01-02 00:00:00", 4),
            (2, 21, "2023-12-30 00:00:00", 9)]
    df = spark.createDataFrame(rows, "id long, a long, ts string, b long").withColumn("ts", F.to_timestamp("ts"))
    got = {r.id: (r.a, r.b) for r in latest_versions(df, "id", "ts").collect()}
    assert got == {1: (11, None), 2: (20, 4)}


def test_bitmaps_of_a_range_of_ids_lie_in_one_of_many_partitions(spark):
    visits = spark.range(60).selectExpr("id % 3 AS branch_id", "id % 20 * 32768 + id + 1 AS patient_id")
    made = id_bitmaps(visits, ["branch_id"], {"patient_id": "patients"})
    placed = made.select("bucket", F.spark_partition_id().alias("partition")).distinct().collect()
    assert len(placed) == 20 and len({r["partition"] for r in placed}) > 5
    assert {tuple(r) for r in distinct_counts(made, ["branch_id"], ["patients"]).collect()} == {(0, 20), (1, 20), (2, 20)}

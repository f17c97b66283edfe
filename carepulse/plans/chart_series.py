"""Chart-ready datasets: small tables shaped the way a chart reads them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import measures as M
from carepulse.functions.rounding import percent
from carepulse.operators.ranking import numbered, top_k
from carepulse.operators.shares import with_shares
from carepulse.plans import admissions_reports as R
from carepulse.session import written


def kpi_rows(kpis: DataFrame) -> DataFrame:
    """A one-row KPI result as ``metric``, ``value`` (double) rows, in column order."""
    columns = kpis.columns
    wide = kpis.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], columns, "metric", "value")


def yearly_metrics_long(stays: DataFrame) -> DataFrame:
    """Yearly stays, emergencies and digital bookings as ``year``, ``metric``, ``value`` rows."""
    yearly = R.volume_by_year(stays).select("year", "admissions", "emergencies", "digital")
    return yearly.unpivot(["year"], ["admissions", "emergencies", "digital"], "metric", "value").orderBy("year")


def _branch_emergencies(stays: DataFrame) -> DataFrame:
    return (stays.groupBy("branch_id")
            .agg(M.rows().alias("admissions"), M.count_value("admission_type", M.EMERGENCY).alias("emergencies"))
            .withColumn("emergency_pct", percent(F.col("emergencies"), F.col("admissions"), 1)))


def busiest_branches(stays: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` branches with most stays, with their emergency share."""
    return top_k(_branch_emergencies(stays).select("branch_id", "admissions", "emergency_pct"),
                 [F.desc("admissions"), F.asc("branch_id")], n)


def branches_by_emergency_rate(stays: DataFrame) -> DataFrame:
    """Every branch with stays, ordered by emergency share."""
    return _branch_emergencies(stays).orderBy(F.desc("emergency_pct"), F.asc("branch_id"))


def busiest_doctors(stays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` doctors with most stays, with their mean stay."""
    loads = stays.groupBy("doctor_id").agg(M.rows().alias("admissions"), M.mean_rounded(M.LOS, 2).alias("avg_los"))
    return top_k(loads, [F.desc("admissions"), F.asc("doctor_id")], n)


def weekday_series(stays: DataFrame) -> DataFrame:
    """Stays per weekday in Monday-first display order."""
    return (stays.groupBy(M.day_name().alias("day_name"), M.monday_first_index().alias("display_order"))
            .agg(M.rows().alias("admissions"))
            .orderBy("display_order"))


def share_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """``label``, ``value`` and ``share_pct`` of a grouped result, for a pie chart."""
    series = df.select(F.col(label).alias("label"), F.col(value).alias("value"))
    return with_shares(series, {"value": "share_pct"})


def ordered_series(df: DataFrame, label: str, values: list[str],
                   order: list[str] | None = None, by: Column | None = None) -> DataFrame:
    """Label and value columns in display order: an explicit label list, or a sort column.

    Labels that the list doesn't name come last, by label.
    """
    series = df.select(label, *values)
    if order is not None:
        place = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(label))
        return series.orderBy(F.when(place > 0, place).asc_nulls_last(), label)
    return series.orderBy(by if by is not None else F.col(label))


#: Categories that a chart counts stays by, with the sign that puts its labels in display order of their value.
_CATEGORY_CHARTS = {"admission_types": ("admission_type", -1), "referral_sources": ("referral_source", 1),
                    "room_classes": ("room_class", 0), "top_diagnoses": ("diagnosis_group", 1)}


def chart_datasets(stays: DataFrame, most_diagnoses: int = 10) -> DataFrame:
    """The data behind seven charts: chart, series, position, label, value, share_pct.

    Stays are counted per month and category in one pass, and per patient in
    another. ``position`` numbers the labels of a series in display order.
    Labels with equal values go by name, and missing values have none.
    """
    labels = [F.struct(F.lit(chart).alias("chart"), F.col(column).alias("label")) for chart, (column, _) in _CATEGORY_CHARTS.items()]
    labels.append(F.struct(F.lit("monthly_volume").alias("chart"), M.period().alias("label")))
    counts = written(stays.select(F.explode(F.array(*labels)).alias("at"), M.is_value("referral_source", M.DIGITAL_APPOINTMENT).alias("digital"))
                     .where("at.label IS NOT NULL").groupBy("at.chart", "at.label")
                     .agg(M.rows().alias("value"), F.count_if("digital").alias("digital")), "chart-counts")

    def chart(name: str, series: str, rows: DataFrame, sign: int = 0) -> DataFrame:
        share = F.col("share_pct") if "share_pct" in rows.columns else F.lit(None).cast("double")
        return rows.select(F.lit(name).alias("chart"), F.lit(series).alias("series"), "label",
                           F.col("value").cast("double").alias("value"), share.alias("share_pct"),
                           (F.col("value") * sign).cast("double").alias("place"))

    months = counts.where(F.col("chart") == "monthly_volume")
    series = [chart("monthly_volume", "admissions", months), chart("digital_trend", "admissions", months),
              chart("digital_trend", "digital_pct", months.withColumn("value", percent(F.col("digital"), F.col("value"), 1)))]
    for name, (_, sign) in _CATEGORY_CHARTS.items():
        rows = counts.where(F.col("chart") == name)
        if name in ("admission_types", "room_classes"):
            rows = share_series(rows, "label", "value")
        elif name == "top_diagnoses":
            rows = top_k(rows, [F.desc("value"), F.asc("label")], most_diagnoses)
        series.append(chart(name, "admissions", rows, sign))
    visits = (stays.groupBy("patient_id").agg(M.rows().alias("stays"))
              .groupBy(M.visit_segment(F.col("stays")).alias("label")).agg(M.rows().alias("value")))
    series.append(chart("visit_segments", "patients", visits, -1))
    placed = numbered(reduce(DataFrame.unionByName, series), ["chart", "series"], [F.col("place"), F.col("label")], "position")
    return placed.select("chart", "series", "position", "label", "value", "share_pct")


def write_chart_datasets(stays: DataFrame, out: str) -> DataFrame:
    """Writes ``chart_datasets`` as one dataset per chart below ``out``, and returns them read back in display order."""
    chart_datasets(stays).write.partitionBy("chart").parquet(out)
    return (stays.sparkSession.read.parquet(out).select("chart", "series", "position", "label", "value", "share_pct")
            .orderBy("chart", "series", "position"))

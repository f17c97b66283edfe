"""Data-quality, metadata and reconciliation reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions import measures as M
from carepulse.functions.rounding import percent
from carepulse.sources.csv_files import normalize_name
from carepulse.sources.tables import REQUIRED_ADMISSIONS_COLUMNS

_DAY_MICROS = 86_400_000_000


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct values for every column of every table, as stored.

    One aggregate per table computes all of its columns in a single pass;
    the one-row results are unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        columns = df.columns
        aggregates = [M.rows().alias("__rows")]
        for i, c in enumerate(columns):
            aggregates.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}"))
            aggregates.append(F.countDistinct(F.col(f"`{c}`")).alias(f"d{i}"))
        one = df.agg(*aggregates)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_values"))
            for i, c in enumerate(columns)]))
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), stacked.alias("s"))
                     .select("table_name", "s.column_name", "rows", "s.nulls", "s.distinct_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column names and Spark SQL type names of each table, in column order."""
    rows = [(name, position, field.name, field.dataType.simpleString())
            for name, df in tables.items()
            for position, field in enumerate(df.schema.fields, start=1)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.LongType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, repeated rows counted."""
    parts = [df.agg(M.rows().alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"))
        for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_columns(spark: SparkSession, df: DataFrame,
                  required: tuple[str, ...] = REQUIRED_ADMISSIONS_COLUMNS) -> DataFrame:
    """``column_name``, ``present`` for each required column, after header normalisation."""
    present = {normalize_name(c) for c in df.columns}
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType())])
    return spark.createDataFrame([(c, c in present) for c in required], schema)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a table as stored; ``order_by`` makes the choice deterministic."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def stay_length_mismatches(stays: DataFrame) -> DataFrame:
    """Stays whose stored length disagrees with their dates, or that end before they start."""
    gap = M.days_between("discharge_date", "admission_date")
    disagree = (F.col("discharge_date").isNotNull() & F.col(M.LOS).isNotNull() & (gap != F.col(M.LOS)))
    backwards = F.col("discharge_date") < F.col("admission_date")
    return (stays.where(disagree | backwards)
            .select("admission_id", "admission_date", "discharge_date", M.LOS, gap.alias("date_gap_days")))


def orphan_bills(bills: DataFrame, admissions: DataFrame) -> DataFrame:
    """Current bills whose admission id occurs in no admissions row (any version)."""
    known = admissions.select("admission_id").distinct()
    return (bills.join(known, "admission_id", "left_anti")
            .select("admission_id", "billed_at", "net_revenue_idr", "payment_status"))


def late_arrival_audit(admissions: DataFrame, late_days: int = 30) -> DataFrame:
    """How late admission rows arrive, per branch, over every row as stored.

    The delay is ``recorded_at`` minus midnight UTC of ``admission_date``,
    computed on epoch microseconds so the session time zone plays no part.
    """
    delay = F.unix_micros(F.col("recorded_at")) - F.unix_date(F.col("admission_date")).cast("long") * _DAY_MICROS
    return (admissions.groupBy("branch_id")
            .agg(M.rows().alias("rows"),
                 F.count_if(delay >= late_days * _DAY_MICROS).alias("late_rows"),
                 F.max(F.floor(delay / F.lit(_DAY_MICROS))).cast("long").alias("max_delay_days"))
            .withColumn("late_pct", percent(F.col("late_rows"), F.col("rows"), 1))
            .orderBy("branch_id"))

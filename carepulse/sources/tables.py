"""Table contracts and readers for the hospital tables.

Every table is one Parquet dataset per name inside a folder, e.g.
``<folder>/admissions.parquet``. Readers only build lazy scans, so Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADMISSIONS_SCHEMA = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("discharge_date", T.DateType()),
    T.StructField("length_of_stay_days", T.LongType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("diagnosis_group", T.StringType()),
    T.StructField("room_class", T.StringType()),
    T.StructField("referral_source", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

BILLING_SCHEMA = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("gross_charge_idr", T.LongType()),
    T.StructField("net_revenue_idr", T.LongType()),
    T.StructField("insurance_covered_idr", T.LongType()),
    T.StructField("discount_idr", T.LongType()),
    T.StructField("out_of_pocket_idr", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("billed_at", T.TimestampType()),
])

BRANCHES_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("hospital_tier", T.StringType()),
    T.StructField("bed_capacity", T.LongType()),
    T.StructField("opening_year", T.LongType()),
])

DOCTORS_SCHEMA = T.StructType([
    T.StructField("doctor_id", T.LongType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("years_experience", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("floor", T.LongType()),
])

PATIENTS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "admissions": ADMISSIONS_SCHEMA,
    "billing": BILLING_SCHEMA,
    "branches": BRANCHES_SCHEMA,
    "doctors": DOCTORS_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
}

# The six tables the dashboard loads and exports, in export order.
INPUT_TABLES = ("admissions", "billing", "branches", "doctors", "departments", "patients")

# Columns the admissions reports need; the loader checks for these.
REQUIRED_ADMISSIONS_COLUMNS = (
    "admission_id", "patient_id", "doctor_id", "branch_id", "department_id",
    "admission_date", "length_of_stay_days", "admission_type", "referral_source",
    "room_class", "diagnosis_group",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str,
                names: tuple[str, ...] | list[str] = INPUT_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of several tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (qualified) name, as the warehouse reports read it."""
    return spark.table(name)

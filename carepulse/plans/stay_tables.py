"""Tables of stays that other tools read: conformed categories, a flat extract, and stays merged with uploads.

Each ``write_*`` function writes Parquet tables below ``out`` and returns what
it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.measures import ADMISSION_TYPES, ROOM_CLASSES, period, rows
from carepulse.operators.versions import billed_stays
from carepulse.plans.stay_insights import folded
from carepulse.sources import uploads
from carepulse.streaming.upsert import latest_version_number, read_current, write_version

#: The labels that reports look for, per category column.
LABELS = {
    "admission_type": ADMISSION_TYPES,
    "room_class": ROOM_CLASSES,
    "referral_source": ("Digital Appointment", "Corporate Partner", "Insurance Network", "Clinic", "Self"),
}


def _label(column: str) -> Column:
    """The label that a value stands for, ignoring case and outer white space, or null."""
    value = folded(F.col(column))
    return F.coalesce(*[F.when(value == label.lower(), label) for label in LABELS[column]])


def conform_categories(stays: DataFrame) -> DataFrame:
    """Stays with known category spellings turned into their labels, and how many were ``corrected`` per stay."""
    conformed = {c: F.coalesce(_label(c), F.col(c)) for c in LABELS}
    changed = [F.coalesce((value != F.col(c)).cast("long"), F.lit(0)) for c, value in conformed.items()]
    return stays.withColumns({"corrected": changed[0] + changed[1] + changed[2], **conformed})


def unknown_categories(stays: DataFrame) -> DataFrame:
    """Category values that match no label, with the number of stays: column_name, value, admissions."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _label(c).alias("label"))
                      for c in LABELS])
    return (stays.select(F.explode(pairs).alias("p")).where("p.value IS NOT NULL AND p.label IS NULL")
            .groupBy("p.column_name", "p.value").agg(rows().alias("admissions")))


def write_conformed_stays(stays: DataFrame, out: str) -> DataFrame:
    """Writes ``stays`` with conformed categories, and ``unknown_categories``.

    Both are tables of versions, so ``stays`` may come from ``out`` itself.
    """
    spark = stays.sparkSession
    write_version(f"{out}/stays", conform_categories(stays))
    written = read_current(spark, f"{out}/stays")
    write_version(f"{out}/unknown_categories", unknown_categories(written))
    return written


def dashboard_extract(stays: DataFrame, bills: DataFrame, patients: DataFrame, doctors: DataFrame,
                      departments: DataFrame, branches: DataFrame) -> DataFrame:
    """One flat row per stay with bill, patient, doctor, department and branch details, null where unknown."""
    people = patients.select("patient_id", F.col("gender").alias("patient_gender"),
                             F.col("birth_date").alias("patient_birth_date"), F.col("city").alias("patient_city"))
    sites = branches.select("branch_id", "branch_name", F.col("city").alias("branch_city"), "province", "hospital_tier")
    return (billed_stays(stays, bills).join(people.dropDuplicates(["patient_id"]), "patient_id", "left")
            .join(doctors.select("doctor_id", "doctor_name", "specialty"), "doctor_id", "left")
            .join(departments.select("department_id", "department_name"), "department_id", "left")
            .join(sites, "branch_id", "left")
            .select("admission_id", "patient_id", "doctor_id", "department_id", "branch_id", "admission_date",
                    "discharge_date", period().alias("period"), "length_of_stay_days", "admission_type",
                    "diagnosis_group", "room_class", "referral_source", "patient_gender", "patient_birth_date",
                    "patient_city", "doctor_name", "specialty", "department_name", "branch_name", "branch_city",
                    "province", "hospital_tier", "gross_charge_idr", "discount_idr", "net_revenue_idr",
                    "insurance_covered_idr", "out_of_pocket_idr", "payment_method", "payment_status", "billed_at"))


def write_dashboard_extract(extract: DataFrame, out: str) -> DataFrame:
    """Writes the extract as one table."""
    extract.write.mode("overwrite").parquet(f"{out}/extract")
    return extract.sparkSession.read.parquet(f"{out}/extract")


def taken_ids(stays: DataFrame, uploaded: DataFrame) -> DataFrame:
    """The uploaded ids that existing stays have.

    Spark filters the stays by the few uploaded ids where it reads them, so no task holds all ids of a large table.
    """
    return stays.select("admission_id").join(uploaded.select("admission_id"), "admission_id", "left_semi")


def merge_uploads(stays: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Adds uploaded stays to the existing ones, and counts both per branch and month.

    Each merge writes a new version of the table ``<out>/stays``, which
    ``read_current`` reads. So ``stays`` may be that table, and a stopped merge
    leaves it as it was. Below ``<out>/merges/<version>`` are ``quarantine``
    (rejected lines with a reason) and ``clashes`` (uploaded rows whose stay
    exists already, which holds unchanged). Every id is added once at most, so
    merging the same lines again adds nothing.
    """
    spark = stays.sparkSession
    table = f"{out}/stays"
    run = f"{out}/merges/{(latest_version_number(spark, table) or 0) + 1}"
    uploads.ingest_uploads(lines, run)
    uploaded = spark.read.parquet(f"{run}/admissions")
    uploaded.join(taken_ids(stays, uploaded), "admission_id", "left_semi").write.mode("overwrite").parquet(f"{run}/clashes")
    clashes = spark.read.schema(uploaded.schema).parquet(f"{run}/clashes")
    fresh = uploaded.join(clashes.select("admission_id"), "admission_id", "left_anti").withColumn("added", F.lit(True))
    write_version(table, stays.withColumn("added", F.lit(False)).unionByName(fresh, allowMissingColumns=True))
    return (read_current(spark, table).groupBy("branch_id", period().alias("period"))
            .agg(F.count_if(~F.col("added")).alias("stays_before"), F.count_if("added").alias("stays_added"),
                 rows().alias("stays_after")))

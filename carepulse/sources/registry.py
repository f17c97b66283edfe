"""The patient registry: the patients export cleaned to one row per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patient_registry(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per patient with columns as stored and the number of distinct stays.

    Exact repeats of a patients row collapse; text is neither trimmed nor
    recased. Patients that occur only in admissions are not added.
    """
    registry = patients.dropDuplicates()
    visits = admissions.groupBy("patient_id").agg(F.countDistinct("admission_id").alias("visits"))
    return (registry.join(visits, "patient_id", "left")
            .select(*registry.columns, F.coalesce("visits", F.lit(0).cast("long")).alias("visits")))


def write_patient_registry(patients: DataFrame, admissions: DataFrame, out_folder: str) -> DataFrame:
    """Write the registry as ``patients`` and its row counts as ``counts``, and return the counts.

    Counts are rows read, rows written and repeats collapsed.
    """
    spark = patients.sparkSession
    patient_registry(patients, admissions).write.mode("overwrite").parquet(f"{out_folder}/patients")
    read = patients.agg(F.count(F.lit(1)).alias("rows_read"))
    written = spark.read.parquet(f"{out_folder}/patients").agg(F.count(F.lit(1))).scalar()
    counts = read.withColumn("rows_written", written).withColumn("repeats_collapsed", F.col("rows_read") - F.col("rows_written"))
    counts.write.mode("overwrite").parquet(f"{out_folder}/counts")
    return spark.read.parquet(f"{out_folder}/counts")

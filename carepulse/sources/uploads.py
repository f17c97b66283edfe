"""Validating admissions CSV files that branches upload.

Input is one row per physical line: ``file_name``, ``line_no`` (1-based,
line 1 is the header) and ``line``. ``upload_lines_from_files`` builds that
from raw files. Parsing is done with column expressions, so files of any
number are validated in parallel:

* a trailing carriage return is dropped and blank lines are skipped;
* fields are split on commas with double-quote quoting (``""`` is an
  escaped quote); an empty field is null;
* the header, normalised like every other header, must name exactly the 12
  admissions columns in any order, or every line of the file is rejected;
* a line is accepted with exactly 12 fields, integer ids, a valid
  ``yyyy-MM-dd`` admission date, an empty-or-valid discharge date and an
  empty-or-integer stay length. Otherwise the first failing check is its
  quarantine reason: ``field_count``, ``bad_id``, ``bad_date``,
  ``bad_number`` (or ``bad_header``).

Accepted lines are typed like the admissions table; when several share an
admission id, the greatest (file_name, line_no) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_COLUMNS = (
    "admission_id", "patient_id", "doctor_id", "department_id", "branch_id",
    "admission_date", "discharge_date", "length_of_stay_days",
    "admission_type", "diagnosis_group", "room_class", "referral_source",
)
ID_COLUMNS = UPLOAD_COLUMNS[:5]
TEXT_COLUMNS = UPLOAD_COLUMNS[8:]

# One CSV field after a comma: quoted, or unquoted without quotes. Possessive, so that length costs no stack.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def upload_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files into (file_name, line_no, line) rows, one task per file."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), "value")
    return files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.rlike(r'^".*"$') & (F.length(field) >= 2), inner).otherwise(field)
    return F.when(value != "", value)


def _split(text: Column) -> tuple[Column, Column]:
    """(fields with quotes removed, true when the whole line was consumed)."""
    # A comma before the first field too, so that an empty one counts.
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)
    complete = F.concat_ws(",", raw) == text
    return F.transform(raw, _unquote), complete


def _prepared(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    staged = lines.select("file_name", "line_no", "line", text.alias("__text")).where(F.trim("__text") != "")
    fields, complete = _split(F.col("__text"))
    return staged.select("file_name", "line_no", "line", fields.alias("__fields"), complete.alias("__complete"))


def _headers(prepared: DataFrame) -> DataFrame:
    names = F.transform("__fields", lambda x: F.replace(F.lower(F.coalesce(x, F.lit(""))), F.lit(" "), F.lit("_")))
    expected = F.array_sort(F.array(*[F.lit(c) for c in UPLOAD_COLUMNS]))
    return (prepared.where(F.col("line_no") == 1)
            .select("file_name", names.alias("__names"))
            .dropDuplicates(["file_name"])
            .withColumn("__header_ok", F.coalesce(F.array_sort("__names") == expected, F.lit(False))))


def _is_int(value: Column) -> Column:
    return value.rlike(_INTEGER) & value.try_cast("long").isNotNull()


def _is_date(value: Column) -> Column:
    return value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its named fields and a ``reason`` (null if accepted)."""
    prepared = _prepared(lines)
    data = prepared.where(F.col("line_no") > 1).join(_headers(prepared), "file_name", "left")
    field = {c: F.element_at("__fields", F.array_position("__names", F.lit(c)).cast("int")) for c in UPLOAD_COLUMNS}
    header_ok = F.coalesce(F.col("__header_ok"), F.lit(False))
    count_ok = (F.size("__fields") == len(UPLOAD_COLUMNS)) & F.col("__complete")
    ids_ok = F.lit(True)
    for c in ID_COLUMNS:
        ids_ok = ids_ok & F.coalesce(_is_int(field[c]), F.lit(False))
    dates_ok = F.coalesce(_is_date(field["admission_date"]), F.lit(False)) & (
        field["discharge_date"].isNull() | F.coalesce(_is_date(field["discharge_date"]), F.lit(False)))
    number_ok = field["length_of_stay_days"].isNull() | F.coalesce(_is_int(field["length_of_stay_days"]), F.lit(False))
    reason = (F.when(~header_ok, "bad_header")
              .when(~count_ok, "field_count")
              .when(~ids_ok, "bad_id")
              .when(~dates_ok, "bad_date")
              .when(~number_ok, "bad_number"))
    safe = {c: F.when(header_ok & count_ok, field[c]) for c in UPLOAD_COLUMNS}
    return data.select("file_name", "line_no", "line", reason.alias("reason"),
                       *[safe[c].alias(c) for c in UPLOAD_COLUMNS])


def accepted_admissions(checked: DataFrame) -> DataFrame:
    """Accepted lines as typed admissions, one row per admission id."""
    typed = checked.where(F.col("reason").isNull()).select(
        *[F.col(c).cast("long").alias(c) for c in ID_COLUMNS],
        F.to_date("admission_date", "yyyy-MM-dd").alias("admission_date"),
        F.to_date("discharge_date", "yyyy-MM-dd").alias("discharge_date"),
        F.col("length_of_stay_days").cast("long").alias("length_of_stay_days"),
        *[F.col(c) for c in TEXT_COLUMNS],
        F.struct("file_name", "line_no").alias("__source"))
    latest = [F.max_by(c, "__source").alias(c) for c in UPLOAD_COLUMNS if c != "admission_id"]
    return typed.groupBy("admission_id").agg(*latest).select(*UPLOAD_COLUMNS)


def load_admission_uploads(lines: DataFrame) -> DataFrame:
    """Accepted upload lines as typed admissions, one row per admission id."""
    return accepted_admissions(checked_lines(lines))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with their text and the first failing check."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def upload_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected upload lines with the first failing check, so branches can resend them."""
    return rejected_lines(checked_lines(lines)).drop("line")


def file_counts(checked: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per uploaded file."""
    return (checked.groupBy("file_name")
            .agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            .orderBy("file_name"))


def upload_file_report(lines: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per uploaded file."""
    return file_counts(checked_lines(lines))


def ingest_uploads(lines: DataFrame, out_folder: str) -> DataFrame:
    """Write accepted admissions, quarantined lines (with their text) and a per-file report.

    Lines are parsed once, into ``checked``. Returns the per-file report read
    back from what was written.
    """
    spark = lines.sparkSession
    out = out_folder.rstrip("/")
    checked_lines(lines).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    accepted_admissions(checked).write.mode("overwrite").parquet(f"{out}/admissions")
    rejected_lines(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    file_counts(checked).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")

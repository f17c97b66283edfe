"""Reading the six tables from CSV exports.

Headers are normalised (lower case, each space turned into ``_``) before
anything else, so ``Admission Date`` and ``admission_date`` name the same
column. Known columns are cast by name to their table types; dates are
parsed strictly as ``yyyy-MM-dd`` (``strict=False`` turns a malformed date
into null instead of failing the read).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.sources.tables import INPUT_TABLES, SCHEMAS

DATE_COLUMNS = ("admission_date", "discharge_date")


def normalize_name(name: str) -> str:
    """Lower-case a header and replace each space by '_' (no trimming)."""
    return name.lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name``; colliding names are rejected."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"columns collide after normalisation: {df.columns}")
    return df.toDF(*names)


def parse_dates(df: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS, strict: bool = True) -> DataFrame:
    """Parse the date columns present as ``yyyy-MM-dd`` dates."""
    converted = {}
    for c in columns:
        if c in df.columns and not isinstance(df.schema[c].dataType, T.DateType):
            text = F.col(c).cast("string")
            converted[c] = (F.to_date(text, "yyyy-MM-dd") if strict else F.try_to_date(text, "yyyy-MM-dd"))
    return df.withColumns(converted) if converted else df


def cast_known_columns(df: DataFrame, table: str) -> DataFrame:
    """Cast the columns a table contract knows to their types; others stay text."""
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    casts = {}
    for field in schema.fields:
        if field.name in df.columns and not isinstance(field.dataType, (T.StringType, T.DateType)):
            casts[field.name] = F.col(field.name).cast(field.dataType)
    return df.withColumns(casts) if casts else df


@dataclass
class LoadResult:
    tables: dict[str, DataFrame]
    failures: dict[str, str]


def load_csv_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = INPUT_TABLES,
                    strict_dates: bool = True, mandatory: tuple[str, ...] = ("admissions",),
                    multi_line: bool = False) -> LoadResult:
    """Read ``<folder>/<name>.csv`` (a file or a folder of parts) for each table.

    Set ``multi_line`` for exports whose quoted values hold line breaks. Spark
    then reads each file in one task.

    Missing or unreadable tables are reported in ``failures``; only the
    ``mandatory`` ones raise.
    """
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.csv"
        try:
            raw = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
            df = normalize_headers(raw)
            dates = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.DateType)] if name in SCHEMAS else []
            df = parse_dates(df, tuple(dates) or DATE_COLUMNS, strict=strict_dates)
            tables[name] = cast_known_columns(df, name)
        except Exception as exc:  # a missing file is reported, not fatal
            failures[name] = type(exc).__name__ + ": " + str(exc).splitlines()[0]
    for name in mandatory:
        if name not in tables:
            raise FileNotFoundError(f"mandatory table {name!r} could not be loaded: {failures.get(name)}")
    return LoadResult(tables, failures)


def _typed(column: str, kind: T.DataType) -> Column:
    """A text column as its table's type, null if it doesn't fit."""
    if isinstance(kind, T.DateType):
        return F.try_to_date(column, "yyyy-MM-dd")
    return F.col(column) if isinstance(kind, T.StringType) else F.col(column).try_cast(kind)


def checked_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a CSV export in the table's types, with file, record and reason where a row is rejected.

    A row is rejected if it has too few or too many fields, or a value that
    doesn't fit its column's type. ``reason`` names what is wrong, and
    ``record`` keeps the row as text. Columns that the export lacks are null,
    and those that the table doesn't know are left out. Quoted values may hold line breaks,
    so Spark reads each file in one task.
    """
    options = {"header": True, "escape": '"', "multiLine": True}
    names = normalize_headers(spark.read.csv(path, **options)).columns
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, "_broken"]])
    rows = (spark.read.schema(text).csv(path, columnNameOfCorruptRecord="_broken", **options)
            .withColumn("_file", F.col("_metadata.file_path")))
    fields = SCHEMAS[table].fields
    present = [f for f in fields if f.name in names]
    bad = [F.when(F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull(), f.name) for f in present]
    reason = F.when(F.col("_broken").isNotNull(), "field count").otherwise(
        F.nullif(F.concat_ws(", ", *bad), F.lit("")))
    typed = [(_typed(f.name, f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]
    record = F.coalesce("_broken", F.to_json(F.struct(*names)))
    return (rows.withColumn("_reason", reason)
            .select(*typed, F.when(F.col("_reason").isNotNull(), F.struct(F.col("_file").alias("file"), F.col("_reason").alias("reason"),
                                                                          record.alias("record"))).alias("rejected")))


LOAD_REPORT = "table_name string, status string, loaded_rows long, rejected_rows long"


def load_tables(spark: SparkSession, folder: str, out: str, names: tuple[str, ...] = INPUT_TABLES) -> DataFrame:
    """Loads ``<folder>/<name>.csv`` for each table into ``out``, and reports the outcome: one row per table.

    Writes ``<out>/<name>/good=true`` with the loaded rows and, if any,
    ``good=false`` with the rejected ones (see ``checked_rows``). Each file is
    read once. A status is ``loaded``, ``partial`` if rows were rejected,
    ``missing`` without a file, or ``unreadable``. No file stops the others.
    """
    report = []
    for name in names:
        path, target = f"{folder.rstrip('/')}/{name}.csv", f"{out.rstrip('/')}/{name}"
        try:
            rows = checked_rows(spark, path, name)
            rows.withColumn("good", F.col("rejected").isNull()).write.partitionBy("good").parquet(target)
            counts = {r["good"]: r["count"] for r in spark.read.parquet(target).groupBy("good").count().collect()}
        except AnalysisException as error:
            missing = error.getCondition() == "PATH_NOT_FOUND"
            report.append((name, "missing" if missing else "unreadable", 0, 0))
            continue
        bad = counts.get("false", 0)
        report.append((name, "partial" if bad else "loaded", counts.get("true", 0), bad))
    return spark.createDataFrame(report, LOAD_REPORT)


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The good rows of a table that ``load_tables`` wrote."""
    return spark.read.parquet(f"{out.rstrip('/')}/{name}").where("good = 'true'").drop("good", "rejected")


def rejected_rows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rejected rows of a table that ``load_tables`` wrote: file, reason, record."""
    return spark.read.parquet(f"{out.rstrip('/')}/{name}").where("good = 'false'").select("rejected.*")

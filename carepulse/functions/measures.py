"""Column expressions shared by the reports: category tests, labels, means.

Category values are compared exactly as stored: case and surrounding blanks
matter and a null never matches. Aggregate helpers return expressions meant
for ``groupBy(...).agg(...)``; they stay JVM-side and codegen-friendly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.functions.rounding import percent, ratio

# Category values the reports single out.
EMERGENCY = "Emergency"
DIGITAL_APPOINTMENT = "Digital Appointment"
EXECUTIVE_ROOM = "Executive"
PAID = "Paid"

# The four admission types and three room classes of the fixed cross-tabs.
ADMISSION_TYPES = ("Walk-in", "Referral", "Follow-up", "Emergency")
ROOM_CLASSES = ("Standard", "Deluxe", "Executive")

LOS = "length_of_stay_days"


def is_value(column: str, value: str) -> Column:
    """True when ``column`` equals ``value`` exactly; null counts as false."""
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def count_value(column: str, value: str) -> Column:
    """Number of rows whose ``column`` equals ``value`` exactly (long)."""
    return F.count_if(F.col(column) == F.lit(value))


def rows() -> Column:
    return F.count(F.lit(1))


def mean_rounded(column: str, decimals: int) -> Column:
    """Mean of the non-null values, rounded half away from zero; null if none."""
    return ratio(F.sum(column), F.count(column), decimals)


def sum_or_zero(column: str) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0).cast("long"))


def share_of_rows(condition_count: Column, total: Column, decimals: int = 1) -> Column:
    return percent(condition_count, total, decimals)


def period(date_column: str = "admission_date") -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(F.col(date_column), "yyyy-MM")


def year_of(date_column: str = "admission_date") -> Column:
    return F.year(F.col(date_column)).cast("long")


def month_of(date_column: str = "admission_date") -> Column:
    return F.month(F.col(date_column)).cast("long")


def day_name(date_column: str = "admission_date") -> Column:
    """Full English weekday name."""
    return F.date_format(F.col(date_column), "EEEE")


def sunday_first_index(date_column: str = "admission_date") -> Column:
    """Sunday 1, Monday 2 ... Saturday 7."""
    return F.dayofweek(F.col(date_column)).cast("long")


def monday_first_index(date_column: str = "admission_date") -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(F.col(date_column)).cast("long")


def stay_band(column: str = LOS) -> Column:
    """'short' 1-3 days, 'normal' 4-6, 'long' 7 or more, otherwise 'other'."""
    los = F.col(column)
    return (F.when(los.between(1, 3), "short")
            .when(los.between(4, 6), "normal")
            .when(los >= 7, "long")
            .otherwise("other"))


def channel(column: str = "referral_source") -> Column:
    """'Digital' for digital appointments, 'Non-Digital' for anything else."""
    return F.when(is_value(column, DIGITAL_APPOINTMENT), "Digital").otherwise("Non-Digital")


def visit_segment(count: Column) -> Column:
    """Patients by number of stays: '1 visit', '2 visits', '3-5 visits', '6+ visits'."""
    return (F.when(count == 1, "1 visit")
            .when(count == 2, "2 visits")
            .when(count.between(3, 5), "3-5 visits")
            .when(count >= 6, "6+ visits"))


def loyalty_segment(count: Column) -> Column:
    """Lifetime-value segments: 'One-time' 1, 'Returning' 2, 'Loyal' 3-5, 'VIP' 6+."""
    return (F.when(count == 1, "One-time")
            .when(count == 2, "Returning")
            .when(count.between(3, 5), "Loyal")
            .when(count >= 6, "VIP"))


def days_between(later: str, earlier: str) -> Column:
    """Calendar days from ``earlier`` to ``later`` as a long."""
    return F.datediff(F.col(later), F.col(earlier)).cast("long")


def year_range(column: str, year: int) -> Column:
    """Date-range test for one calendar year; prunes Parquet row groups."""
    return (F.col(column) >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        F.col(column) < F.lit(f"{year + 1:04d}-01-01").cast("date"))

"""Date arithmetic and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

READMISSION_DAYS = 30


def length_of_stay(
    admit: Column | str = "admit_date", discharge: Column | str = "discharge_date"
) -> Column:
    """Return days from admission to discharge: 0 for a same-day stay, null for an open one."""
    return F.datediff(discharge, admit)


def window_end(discharge: Column | str, days: int = READMISSION_DAYS) -> Column:
    """Return the last date on which an admission counts as a readmission."""
    return F.date_add(discharge, days)


def in_window(
    discharge: Column | str, admit: Column | str, days: Column | int = READMISSION_DAYS
) -> Column:
    """Check whether ``admit`` is 1 to ``days`` days after ``discharge``; false if either is null."""
    return F.coalesce(F.datediff(admit, discharge).between(1, days), F.lit(False))


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def year_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


DATE_PARTS = {
    "date_key": date_key,
    "date_value": F.to_date,
    "calendar_year": F.year,
    "calendar_quarter": F.quarter,
    "month_number": F.month,
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "short_month_name": F.monthname,
    "year_month": year_month,
    "day_of_month": F.dayofmonth,
}


def date_part(day: Column | str, name: str) -> Column:
    """Extract the ``DATE_PARTS`` attribute ``name``. Month names are English in any locale."""
    return DATE_PARTS[name](day)

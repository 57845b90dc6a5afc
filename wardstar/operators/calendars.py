"""Build date dimensions from observed dates or a continuous date spine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import date_part

STAY_DATES = ("admit_date", "discharge_date")


def get_distinct_dates(
    df: DataFrame, date_cols: Sequence[str] = STAY_DATES
) -> DataFrame:
    """Return the distinct non-null dates in ``date_cols`` as ``date_value``, in a single scan."""
    return (
        df.select(F.explode(F.array(*date_cols)).alias("date_value"))
        .dropna()
        .distinct()
    )


def with_calendar_attributes(dates: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Select the requested calendar attributes for each ``date_value``."""
    return dates.select(*(date_part("date_value", part).alias(part) for part in parts))


def build_date_spine(df: DataFrame, date_cols: Sequence[str] = STAY_DATES) -> DataFrame:
    """Return one row per day in the range spanned by ``date_cols``, with reporting attributes."""
    min_date = F.min(F.array_min(F.array(*date_cols)))
    max_date = F.max(F.array_max(F.array(*date_cols)))
    dates = df.agg(F.sequence(min_date, max_date).alias("days")).select(
        F.explode("days").alias("date_value")
    )
    parts = (
        "date_value",
        "calendar_year",
        "month_number",
        "short_month_name",
        "year_month",
    )
    return with_calendar_attributes(dates, parts).withColumnRenamed(
        "short_month_name", "month_name"
    )

"""Bed occupancy from a midnight census."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import year_month


def census_intervals(encounters: DataFrame) -> DataFrame:
    """Return each department's occupied-bed ``census`` as ``first_day`` to ``last_day`` intervals.

    A stay occupies a bed from admission (inclusive) to discharge (exclusive). Open stays count
    through the latest admission date in the dataset. The census is a running total of daily
    admissions minus discharges, which avoids exploding stays into one row per day.
    """
    open_stay_end = F.date_add(encounters.agg(F.max("admit_date")).scalar(), 1)
    admit_event = F.struct(
        F.col("admit_date").alias("first_day"), F.lit(1).alias("change")
    )
    discharge_event = F.struct(
        F.col("vacated").alias("first_day"), F.lit(-1).alias("change")
    )
    department_window = Window.partitionBy("department_id").orderBy("first_day")
    return (
        encounters.withColumn("vacated", F.coalesce("discharge_date", open_stay_end))
        .filter(F.col("vacated") > F.col("admit_date"))
        .select("department_id", F.inline(F.array(admit_event, discharge_event)))
        .groupBy("department_id", "first_day")
        .agg(F.sum("change").alias("change"))
        .select(
            "department_id",
            "first_day",
            F.date_sub(F.lead("first_day").over(department_window), 1).alias(
                "last_day"
            ),
            F.sum("change").over(department_window).alias("census"),
        )
        .filter(F.col("census") > 0)
    )


def monthly_occupancy(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute monthly bed days, peak census, days over capacity and occupancy per department."""
    months = F.sequence(
        F.trunc("first_day", "month"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    overlap_start = F.greatest("first_day", "month")
    overlap_end = F.least("last_day", F.last_day("month"))
    overlap_days = F.datediff(overlap_end, overlap_start) + 1
    beds = F.col("bed_count").cast("long")
    census = F.col("census")
    available_bed_days = F.when(beds > 0, beds * F.dayofmonth(F.last_day("month")))
    return (
        census_intervals(encounters)
        .join(departments.select("department_id", "bed_count"), "department_id")
        .withColumn("month", F.explode(months))
        .groupBy("department_id", "bed_count", "month")
        .agg(
            F.sum(census * overlap_days).alias("bed_days"),
            F.max(census).alias("peak_census"),
            F.sum(F.when(census > beds, overlap_days).otherwise(0))
            .cast("int")
            .alias("days_over_capacity"),
        )
        .select(
            "department_id",
            year_month("month").alias("year_month"),
            "bed_days",
            "peak_census",
            "days_over_capacity",
            (F.col("bed_days") / available_bed_days).alias("occupancy_rate"),
        )
    )

"""Readmission flows between facilities and time-to-readmission curves.

A discharge date before the admit date is invalid and would make a stay match as its own
readmission. These stays still count as admissions, but their discharge date is set to null.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.catalog import PLACEHOLDER_PATIENTS
from wardstar.functions.dates import READMISSION_DAYS
from wardstar.operators.calendars import STAY_DATES
from wardstar.operators.readmissions import (
    READMISSION_FLAG,
    RETURN_DATE_COLUMNS,
    flag_returns,
)
from wardstar.operators.stays import SourceStayProvider


def compute_readmission_flows(
    encounters: DataFrame, placeholder_ids: Collection[str] = PLACEHOLDER_PATIENTS
) -> DataFrame:
    """Aggregate readmissions by discharging facility and readmitting facility.

    This captures readmissions elsewhere, which a facility's own records miss. ``return_share`` is
    the pair's fraction of all readmissions for the discharging facility. Matches on
    ``placeholder_ids`` are probably different people, so they only add to ``placeholder_count``.
    """
    is_identified = ~F.col("patient_id").isin(*placeholder_ids)
    # One discharge can have any number of readmissions, so aggregate before the join.
    readmissions = (
        flag_returns(_nullify_invalid_discharges(encounters))
        .filter(F.isnotnull("index_encounter_id"))
        .groupBy(
            F.col("index_encounter_id").alias("encounter_id"),
            F.col("facility_id").alias("return_facility_id"),
        )
        .agg(
            F.count_if(is_identified).alias("return_count"),
            F.sum(F.when(is_identified, F.col("days_since_discharge"))).alias("days"),
            F.count_if(~is_identified).alias("placeholder_count"),
        )
    )
    return_count = F.col("return_count")
    facility_total = F.sum(return_count).over(Window.partitionBy("facility_id"))
    return (
        readmissions.join(encounters, "encounter_id")
        .groupBy("facility_id", "return_facility_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("return_count", "days", "placeholder_count")
            )
        )
        .select(
            F.col("facility_id").alias("discharge_facility_id"),
            "return_facility_id",
            return_count,
            F.try_divide(return_count, facility_total).alias("return_share"),
            F.try_divide("days", return_count).alias("average_days_to_return"),
            "placeholder_count",
        )
    )


def compute_readmission_curve(stays: SourceStayProvider) -> DataFrame:
    """Compute each facility's Kaplan-Meier cumulative readmission rate for days 1 to 30.

    Readmissions are matched using ``stays.rule``. A naive rate treats recent discharges as having
    no readmission for the full window. Here a discharge is ``at_risk`` only until it is followed by
    a readmission or censored at the latest admit date in the data.
    """
    readmit_date = F.when(
        F.col(READMISSION_FLAG) == 1, F.col(RETURN_DATE_COLUMNS[stays.rule])
    )
    censor_date = stays.tables["encounters"].agg(F.max("admit_date")).scalar()
    follow_up_days = F.datediff(F.coalesce(readmit_date, censor_date), "discharge_date")
    day = F.col("days_since_discharge")
    last_day = F.col("last_day")
    survival = F.product(1 - F.col("readmissions") / F.col("at_risk"))
    return (
        _nullify_invalid_discharges(
            stays.select(
                "facility_id",
                *STAY_DATES,
                READMISSION_FLAG,
                RETURN_DATE_COLUMNS[stays.rule]
            )
        )
        .filter(follow_up_days >= 1)
        .groupBy(
            "facility_id",
            F.least(follow_up_days, F.lit(READMISSION_DAYS)).alias("last_day"),
        )
        .agg(F.count("*").alias("discharges"), F.sum(READMISSION_FLAG).alias("returns"))
        .withColumn("days_since_discharge", F.explode(F.sequence(F.lit(1), last_day)))
        .groupBy("facility_id", day)
        .agg(
            F.sum("discharges").alias("at_risk"),
            F.sum(F.when(day == last_day, F.col("returns")).otherwise(0)).alias(
                "readmissions"
            ),
        )
        .withColumn(
            "cumulative_rate",
            1 - survival.over(Window.partitionBy("facility_id").orderBy(day)),
        )
    )


def _nullify_invalid_discharges(encounters: DataFrame) -> DataFrame:
    discharge_date = F.col("discharge_date")
    valid_discharge_date = F.when(discharge_date >= F.col("admit_date"), discharge_date)
    return encounters.withColumn("discharge_date", valid_discharge_date)

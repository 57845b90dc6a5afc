"""Datasets for the readmission and length-of-stay reports.

Each function accepts stays from the source tables, a stored star schema, a slice of either or a
flat DataFrame. Reports that group by name combine entities that share the same name.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.ages import AGE_BANDS
from wardstar.functions.dates import year_month
from wardstar.operators.calendars import STAY_DATES, build_date_spine
from wardstar.operators.numbering import with_row_number, get_top_n
from wardstar.operators.readmissions import READMISSION_FLAG
from wardstar.operators.stays import StayProvider, filter_discharged
from wardstar.reporting.metrics import (
    METRICS,
    get_additive_columns,
    build_aggregates,
    compute_breakdown,
    compute_metrics,
    compute_subtotals,
    pre_aggregate,
)

READMISSION_METRICS = (
    "discharge_count",
    "readmission_count_30d",
    "readmission_rate_30d",
)
LOS_METRICS = ("discharge_count", "average_length_of_stay")
HEADLINE_METRICS = ("encounter_count", *READMISSION_METRICS, "average_length_of_stay")

# Groups with fewer discharges than this are too small to rank.
MIN_DISCHARGES = 30

INSURANCE_COLUMNS = {
    "employer_plan": "Employer Plan",
    "senior_public": "Senior Public",
    "state_assistance": "State Assistance",
    "individual_plan": "Individual Plan",
    "self_pay": "Self Pay",
    "service_plan": "Service Plan",
}

_CATALOGUE_GRAIN = (
    "year_month",
    "facility_id",
    "department_id",
    "icd10_code",
    "age_group",
)


def calendar(stays: StayProvider) -> DataFrame:
    """Build a date spine covering the date range of the stays."""
    return build_date_spine(stays.select(*STAY_DATES))


def headline_figures(stays: StayProvider) -> DataFrame:
    """Return one row with the overall counts, readmission rate and mean length of stay."""
    return compute_metrics(stays, HEADLINE_METRICS)


def encounter_volumes(stays: StayProvider) -> DataFrame:
    """Count daily and monthly admissions and discharges by facility and department."""
    group_cols = ("facility_id", "department_id")
    daily_counts = (
        stays.select(*group_cols, *STAY_DATES)
        .unpivot(list(group_cols), list(STAY_DATES), "event", "day")
        .dropna(subset="day")
        .groupBy(*group_cols, "day")
        .agg(
            F.count_if(F.col("event") == "admit_date").alias("admitted"),
            F.count_if(F.col("event") == "discharge_date").alias("discharged"),
        )
    )
    return (
        daily_counts.withColumn("month", F.trunc("day", "month"))
        .unpivot(
            [*group_cols, "admitted", "discharged"],
            ["day", "month"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", *group_cols)
        .agg(
            F.sum("admitted").alias("encounter_count"),
            F.sum("discharged").alias("discharge_count"),
        )
    )


def metrics_by_date_role(stays: StayProvider) -> DataFrame:
    """Compute the headline metrics by admission month and, separately, by discharge month."""
    additive_cols = get_additive_columns(HEADLINE_METRICS)
    unpivoted_df = (
        stays.select(*STAY_DATES, *additive_cols)
        .withColumnsRenamed({"admit_date": "admit", "discharge_date": "discharge"})
        .unpivot(additive_cols, ["admit", "discharge"], "date_role", "day")
    )
    daily_totals = pre_aggregate(unpivoted_df, HEADLINE_METRICS, ["date_role", "day"])
    return daily_totals.groupBy("date_role", year_month("day").alias("year_month")).agg(
        *build_aggregates(HEADLINE_METRICS)
    )


def monthly_readmission_rate(stays: StayProvider) -> DataFrame:
    """Aggregate readmissions by discharge month, facility, department, diagnosis and age group.

    Only the primary diagnosis is used.
    """
    return (
        compute_metrics(stays, READMISSION_METRICS, _CATALOGUE_GRAIN)
        .filter(F.isnotnull("year_month"))
        .withColumnRenamed("year_month", "discharge_month")
    )


def monthly_length_of_stay(stays: StayProvider) -> DataFrame:
    """Aggregate length of stay by admission month, facility, department, diagnosis and age group.

    Only the primary diagnosis is used.
    """
    metrics = (
        "encounter_count",
        "discharge_count",
        "total_days",
        "average_length_of_stay",
        "weighted_length_of_stay",
    )
    return compute_metrics(
        stays, metrics, _CATALOGUE_GRAIN, date_role="admit"
    ).withColumnRenamed("year_month", "admit_month")


def rank_segments_by_rate(stays: StayProvider) -> DataFrame:
    """Rank each (facility, department name, primary diagnosis, age group) by readmission rate."""
    segment_cols = ("facility_id", "department_name", "icd10_code", "age_group")
    order_by = [
        F.desc_nulls_last("readmission_rate_30d"),
        *map(F.asc_nulls_last, segment_cols),
    ]
    ranked_df = with_row_number(
        compute_metrics(stays, READMISSION_METRICS, segment_cols),
        order_by,
        "sort_position",
    )
    return ranked_df.select(*segment_cols, *READMISSION_METRICS, "sort_position")


def rank_readmission_rates(
    stays: StayProvider, min_discharges: int = MIN_DISCHARGES
) -> DataFrame:
    """Rank department names and primary diagnoses separately by readmission rate.

    The window input has one row per name or code, so it doesn't grow with the number of stays.
    """
    attributes = {"department": "department_name", "diagnosis": "icd10_code"}
    rate_window = Window.partitionBy("breakdown").orderBy(
        F.desc("readmission_rate_30d")
    )
    return (
        compute_breakdown(stays, READMISSION_METRICS, attributes)
        .filter(F.isnotnull("member") & (F.col("discharge_count") >= min_discharges))
        .withColumn("rate_rank", F.rank().over(rate_window))
    )


def readmission_rate_breakdown(stays: StayProvider) -> DataFrame:
    """Compute the readmission rate by facility name and, separately, by age group."""
    attributes = {"facility": "facility_name", "age_group": "age_group"}
    return compute_breakdown(stays, READMISSION_METRICS, attributes)


def readmission_matrix(stays: StayProvider) -> DataFrame:
    """Roll up readmissions by facility, department and diagnosis description, with subtotals."""
    rollup_cols = ("facility_name", "department_name", "diagnosis_description")
    return compute_subtotals(stays, READMISSION_METRICS, rollup_cols)


def top_diagnoses(stays: StayProvider, count: int = 10) -> DataFrame:
    """Return the primary diagnoses with the most readmissions, breaking ties by ascending code."""
    diagnosis_metrics = compute_metrics(
        stays,
        ("discharge_count", "readmission_count_30d"),
        ("icd10_code", "diagnosis_description"),
    )
    order_by = [F.desc("readmission_count_30d"), F.asc("icd10_code")]
    return get_top_n(
        diagnosis_metrics.filter(F.isnotnull("icd10_code")),
        order_by,
        count,
        "sort_position",
    )


def encounter_detail(stays: StayProvider) -> DataFrame:
    """Return each stay's length and flags for drill-through, numbered in encounter ID order."""
    detail_df = stays.select(
        "encounter_id", "length_of_stay_days", "index_discharge_flag", READMISSION_FLAG
    )
    return with_row_number(detail_df, ["encounter_id"], "sort_position")


def recent_encounters(stays: StayProvider, count: int = 10) -> DataFrame:
    """Return the most recent discharges, breaking ties by ascending encounter ID."""
    discharges = filter_discharged(
        stays.select(
            "encounter_id", *STAY_DATES, "length_of_stay_days", READMISSION_FLAG
        )
    )
    order_by = [F.desc("discharge_date"), F.asc("encounter_id")]
    return get_top_n(discharges, order_by, count, "sort_position")


def avg_los_by_department(stays: StayProvider) -> DataFrame:
    """Compute the mean length of completed stays by facility name and department name."""
    department_metrics = compute_metrics(
        stays, LOS_METRICS, ("facility_name", "department_name")
    )
    return department_metrics.filter(F.col("discharge_count") > 0)


def length_breakdown(stays: StayProvider) -> DataFrame:
    """Compute the mean length of stay by department name and, separately, by facility name."""
    attributes = {"department": "department_name", "facility": "facility_name"}
    return compute_breakdown(stays, LOS_METRICS, attributes)


def length_matrix(stays: StayProvider) -> DataFrame:
    """Pivot encounter count and mean length of stay by age group for each diagnosis description."""
    metrics = {"encounters": "encounter_count", "avg_los": "average_length_of_stay"}
    agg_exprs = [
        METRICS[metric]
        .aggregate(only=F.col("age_group") == band.label)
        .alias(f"{prefix}_{band.code.lower()}")
        for band in AGE_BANDS
        for prefix, metric in metrics.items()
    ]
    df = stays.select(
        "diagnosis_description", "age_group", *get_additive_columns([*metrics.values()])
    )
    return df.groupBy("diagnosis_description").agg(*agg_exprs)


def cohort_counts(stays: StayProvider) -> DataFrame:
    """Count encounters by insurance type and age group."""
    return compute_metrics(stays, ["encounter_count"], ("insurance_type", "age_group"))


def insurance_matrix(
    stays: StayProvider, columns: Mapping[str, str] = INSURANCE_COLUMNS
) -> DataFrame:
    """Pivot encounter counts by insurance type for each facility name and department name."""
    insurance_type = F.col("insurance_type")
    count_metric = METRICS["encounter_count"]
    is_other = insurance_type.isNull() | ~insurance_type.isin(*columns.values())
    return (
        stays.select(
            "facility_name", "department_name", "insurance_type", "encounter_count"
        )
        .groupBy("facility_name", "department_name")
        .agg(
            *(
                count_metric.aggregate(insurance_type == value).alias(name)
                for name, value in columns.items()
            ),
            count_metric.aggregate(is_other).alias("other_insurance"),
            count_metric.aggregate().alias("encounter_count"),
        )
    )


def demographic_slice(stays: StayProvider) -> DataFrame:
    """Count encounters by age group, gender, insurance type and zip code."""
    return compute_metrics(
        stays,
        ["encounter_count"],
        ("age_group", "gender", "insurance_type", "zip_code"),
    )


def priority_cohorts(
    stays: StayProvider, min_discharges: int = MIN_DISCHARGES
) -> DataFrame:
    """Rank (insurance type, age group) cohorts by readmission rate, then by readmission count.

    The window input has only five rows per insurance type, so it needs no partitioning.
    """
    priority_window = Window.orderBy(
        F.desc("readmission_rate_30d"), F.desc("readmission_count_30d")
    )
    return (
        compute_metrics(stays, READMISSION_METRICS, ("insurance_type", "age_group"))
        .filter(F.col("discharge_count") >= min_discharges)
        .withColumn("priority_rank", F.rank().over(priority_window))
    )

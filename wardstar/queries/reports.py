"""Report datasets computed directly from source tables, without materializing the star schema."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.stays import SourceStayProvider
from wardstar.reporting import datasets
from wardstar.reporting.datasets import HEADLINE_METRICS, MIN_DISCHARGES
from wardstar.reporting.metrics import (
    SlicedStayProvider,
    compute_drilldown,
    compute_metrics,
)
from wardstar.sources.parquet import read_tables

OLDER_WOMEN_ON_PUBLIC_PLANS = {
    "department_name": ("Adult Medicine", "Heart Care"),
    "gender": ("F",),
    "insurance_type": ("Senior Public", "State Assistance"),
    "age_group": ("50-64", "65+"),
}


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: readmission rate, average length of stay and encounter count."""
    metrics = ("readmission_rate_30d", "average_length_of_stay", "encounter_count")
    return compute_metrics(_read_stays(spark, data_dir), metrics)


def sliced_metrics(
    spark: SparkSession,
    data_dir: str,
    slicers: Mapping[str, Collection] = OLDER_WOMEN_ON_PUBLIC_PLANS,
) -> DataFrame:
    """Compute headline metrics by facility name for stays matching all ``slicers``."""
    return compute_metrics(
        SlicedStayProvider(_read_stays(spark, data_dir), slicers),
        HEADLINE_METRICS,
        ["facility_name"],
    )


def hierarchy_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics at every level of the facility, department and diagnosis hierarchies."""
    metrics = [name for name in HEADLINE_METRICS if name != "readmission_rate_30d"]
    return compute_drilldown(_read_stays(spark, data_dir), metrics)


def star_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per stay with its dimension attributes, for self-service BI."""
    return _read_stays(spark, data_dir).select(
        "encounter_id",
        "admit_date",
        "discharge_date",
        "length_of_stay_days",
        "age_group",
        "gender",
        "insurance_type",
        "zip_code",
        "facility_name",
        "region",
        "department_name",
        "department_type",
        "icd10_code",
        "diagnosis_description",
    )


def encounter_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and monthly admissions and discharges by facility and department."""
    return datasets.encounter_volumes(_read_stays(spark, data_dir))


def metrics_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics by admission month and by discharge month."""
    return datasets.metrics_by_date_role(_read_stays(spark, data_dir))


def monthly_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rate by discharge month.

    Each month is broken down by facility, department, primary diagnosis and age group.
    """
    return datasets.monthly_readmission_rate(_read_stays(spark, data_dir))


def monthly_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate length of stay by admission month.

    Each month is broken down by facility, department, primary diagnosis and age group.
    """
    return datasets.monthly_length_of_stay(_read_stays(spark, data_dir))


def readmission_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (facility, department, primary diagnosis, age group) segments by readmission rate."""
    return datasets.rank_segments_by_rate(_read_stays(spark, data_dir))


def highest_readmission_rates(
    spark: SparkSession, data_dir: str, min_discharges: int = MIN_DISCHARGES
) -> DataFrame:
    """Rank departments and diagnoses with at least ``min_discharges`` by readmission rate."""
    return datasets.rank_readmission_rates(_read_stays(spark, data_dir), min_discharges)


def readmission_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rate by facility and, separately, by age group."""
    return datasets.readmission_rate_breakdown(_read_stays(spark, data_dir))


def readmission_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions by facility, department and diagnosis description, with subtotals."""
    return datasets.readmission_matrix(_read_stays(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the primary diagnoses with the most readmissions."""
    return datasets.top_diagnoses(_read_stays(spark, data_dir), count)


def encounter_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length of stay and flags for each encounter, numbered in encounter ID order."""
    return datasets.encounter_detail(_read_stays(spark, data_dir))


def recent_encounters(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest discharges with length of stay and readmission flag."""
    return datasets.recent_encounters(_read_stays(spark, data_dir), count)


def avg_los_by_facility_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length of completed stays by facility and department name."""
    return datasets.avg_los_by_department(_read_stays(spark, data_dir))


def los_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average length of stay by department and, separately, by facility."""
    return datasets.length_breakdown(_read_stays(spark, data_dir))


def los_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot encounter count and average length of stay per diagnosis description by age group."""
    return datasets.length_matrix(_read_stays(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by insurance type and age group."""
    return datasets.cohort_counts(_read_stays(spark, data_dir))


def insurance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per facility and department, pivoted by insurance type."""
    return datasets.insurance_matrix(_read_stays(spark, data_dir))


def demographic_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by age group, gender, insurance type and zip code."""
    return datasets.demographic_slice(_read_stays(spark, data_dir))


def priority_cohorts(
    spark: SparkSession, data_dir: str, min_discharges: int = MIN_DISCHARGES
) -> DataFrame:
    """Rank (insurance type, age group) cohorts by readmission rate for care-transition planning."""
    return datasets.priority_cohorts(_read_stays(spark, data_dir), min_discharges)


def _read_stays(spark: SparkSession, data_dir: str) -> SourceStayProvider:
    return SourceStayProvider(read_tables(spark, data_dir))

"""Analytics and models for bed planning, patient outreach and risk-adjusted comparison."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wardstar.analytics import case_mix, comorbidity, distributions, prediction
from wardstar.analytics.cohorts import cluster_patients
from wardstar.analytics.forecast import forecast_admissions
from wardstar.analytics.identity import cluster_identities, find_cross_id_readmissions
from wardstar.analytics.occupancy import monthly_occupancy
from wardstar.catalog import DEPARTMENTS, DIAGNOSES, ENCOUNTERS, PATIENTS
from wardstar.operators.stays import SourceStayProvider
from wardstar.sources.parquet import read_table, read_tables
from wardstar.sources.store import TableStore


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly bed days, peak census and occupancy rate per department."""
    return monthly_occupancy(
        read_table(spark, data_dir, ENCOUNTERS),
        read_table(spark, data_dir, DEPARTMENTS),
    )


def risk_adjusted_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected readmissions per facility, adjusted for diagnosis and age."""
    return case_mix.risk_adjusted_readmissions(
        SourceStayProvider(read_tables(spark, data_dir))
    )


def length_of_stay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted effects of facility, department, code and age group on length of stay."""
    return case_mix.length_of_stay_effects(
        SourceStayProvider(read_tables(spark, data_dir))
    )


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, min_count: int = comorbidity.MIN_STAYS
) -> DataFrame:
    """Return pairs of diagnosis codes that co-occur in stays, with their lift."""
    return comorbidity.find_frequent_code_pairs(
        read_table(spark, data_dir, DIAGNOSES), min_count
    )


def comorbidity_sets(
    spark: SparkSession,
    data_dir: str,
    min_count: int = comorbidity.MIN_STAYS,
    min_share: Fraction = comorbidity.MIN_SHARE,
) -> DataFrame:
    """Return frequent itemsets, of any size, of diagnosis codes that co-occur in a stay."""
    return comorbidity.find_frequent_code_sets(
        read_table(spark, data_dir, DIAGNOSES), min_count, min_share
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient registration to its likely person using entity resolution."""
    return cluster_identities(read_table(spark, data_dir, PATIENTS))


def readmissions_across_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readmissions missed because the person was readmitted under a different patient id."""
    return find_cross_id_readmissions(
        read_table(spark, data_dir, ENCOUNTERS), read_table(spark, data_dir, PATIENTS)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per facility and month, with subtotals and a grand total."""
    return distributions.estimate_distinct_patients(
        read_table(spark, data_dir, ENCOUNTERS)
    )


def approx_los_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail percentiles of length of stay, per department and overall."""
    return distributions.length_of_stay_percentiles(
        read_table(spark, data_dir, ENCOUNTERS)
    )


def admission_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 12, 3)
) -> DataFrame:
    """Return forecast and actual daily admissions by facility for four weeks after ``last_day``."""
    return forecast_admissions(read_table(spark, data_dir, ENCOUNTERS), last_day)


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_until: date = date(2024, 12, 1),
    scored: tuple[date, date] = (date(2025, 1, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Train and save a readmission risk model, then score discharges in the ``scored`` range."""
    sources = read_tables(spark, data_dir)
    store = TableStore(spark, target)
    return prediction.score_readmission_risk(sources, store, train_until, scored)[
        "scores"
    ]


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_scored_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Train and save a length-of-stay model, then score stays from ``first_scored_day`` onward."""
    sources = read_tables(spark, data_dir)
    store = TableStore(spark, target)
    return prediction.predict_length_of_stay(sources, store, first_scored_day)["scores"]


def patient_cohort_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster patients into six cohorts by age, hospital utilization and disease burden."""
    sources = read_tables(spark, data_dir)
    store = TableStore(spark, target)
    return cluster_patients(sources, store)["patient_cohorts"]

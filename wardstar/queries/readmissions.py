"""Encounter-level readmission flags for each matching rule, with related audits and analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.analytics import audits
from wardstar.analytics.returns import (
    compute_readmission_curve,
    compute_readmission_flows,
)
from wardstar.catalog import DEPARTMENTS, ENCOUNTER_FEED, ENCOUNTERS
from wardstar.functions.dates import window_end
from wardstar.operators.episodes import build_readmission_chains, merge_episodes
from wardstar.operators.readmissions import (
    READMISSION_FLAG,
    ReadmissionRule,
    flag_readmissions,
    flag_returns,
)
from wardstar.operators.stays import SourceStayProvider, filter_by_department
from wardstar.sources.parquet import read_table, read_tables


def readmission_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters where the patient's next admission is 1 to 30 days after discharge."""
    return flag_readmissions(read_table(spark, data_dir, ENCOUNTERS), "next").select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "next_admit_date",
        window_end("discharge_date").alias("window_end_date"),
        READMISSION_FLAG,
    )


def readmission_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters where the patient has any admission 1 to 30 days after discharge."""
    flagged = flag_readmissions(read_table(spark, data_dir, ENCOUNTERS), "any")
    return flagged.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "first_return_date",
        READMISSION_FLAG,
    )


def readmission_return_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters that are themselves readmissions and link each to its index encounter."""
    return flag_returns(read_table(spark, data_dir, ENCOUNTERS)).select(
        "encounter_id",
        "patient_id",
        "return_flag",
        "index_encounter_id",
        "days_since_discharge",
    )


def inpatient_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inpatient readmissions only. Other visits neither count as nor mask a readmission."""
    inpatient_stays = filter_by_department(
        read_table(spark, data_dir, ENCOUNTERS),
        read_table(spark, data_dir, DEPARTMENTS),
        F.col("department_type") == "Inpatient",
    )
    return flag_readmissions(inpatient_stays).select(
        "encounter_id",
        "patient_id",
        "department_id",
        "next_admit_date",
        READMISSION_FLAG,
    )


def patient_lookup(
    spark: SparkSession, data_dir: str, patient_id: str = "P0000000001"
) -> DataFrame:
    """Return one patient's stays with discharge dates and readmission flags for a spot check."""
    stays = SourceStayProvider(read_tables(spark, data_dir)).of_patient(patient_id)
    return stays.select(
        "patient_id", "encounter_id", "discharge_date", READMISSION_FLAG
    )


def readmission_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmissions per facility under both matching rules for 7-, 30- and 90-day windows."""
    return audits.compare_readmission_rules(read_table(spark, data_dir, ENCOUNTERS))


def stale_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing stays whose readmission flag would be stale after an insert-only feed load."""
    return audits.find_stale_flags(
        read_table(spark, data_dir, ENCOUNTERS),
        read_table(spark, data_dir, ENCOUNTER_FEED),
    )


def spot_check_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Draw a reproducible sample of discharges, stratified by facility and readmission flag."""
    return audits.sample_for_review(
        SourceStayProvider(read_tables(spark, data_dir)), size
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays and same-day transfers into episodes and flag readmissions."""
    return merge_episodes(read_table(spark, data_dir, ENCOUNTERS))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readmissions into chains, with the first and last stay of each."""
    return build_readmission_chains(read_table(spark, data_dir, ENCOUNTERS))


def readmission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission counts and timing by discharging and readmitting facility."""
    return compute_readmission_flows(read_table(spark, data_dir, ENCOUNTERS))


def readmission_curve(
    spark: SparkSession, data_dir: str, rule: ReadmissionRule = "next"
) -> DataFrame:
    """Compute each facility's cumulative readmission rate by days since discharge.

    Recent discharges with incomplete follow-up are right-censored.
    """
    return compute_readmission_curve(
        SourceStayProvider(read_tables(spark, data_dir), rule)
    )

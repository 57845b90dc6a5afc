"""Queries that build and incrementally update individual dimension tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.catalog import DIAGNOSES, ENCOUNTERS, PATIENT_FEED, PATIENTS
from wardstar.operators.calendars import build_date_spine
from wardstar.operators.changes import assign_surrogate_keys, classify_changes, latest
from wardstar.operators.diagnoses import get_code_descriptions
from wardstar.operators.numbering import with_row_number
from wardstar.plans.loading import insert_unseen, upsert_rows
from wardstar.plans.star_design import (
    DIM_PATIENT,
    DIM_PATIENT_BY_AGE,
    patients_by_age,
    stay_dates,
)
from wardstar.schema import Table
from wardstar.sources.parquet import read_table, read_tables
from wardstar.sources.store import Draft, Snapshot, TableStore


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension with deterministic surrogate keys, from 1 in id order."""
    return assign_surrogate_keys(read_table(spark, data_dir, PATIENTS), DIM_PATIENT)


def dim_patient_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with a surrogate key per patient and age group at admission."""
    members = patients_by_age(read_tables(spark, data_dir, [PATIENTS, ENCOUNTERS]))
    return assign_surrogate_keys(members, DIM_PATIENT_BY_AGE)


def dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code with a surrogate key and its overall and primary-diagnosis descriptions."""
    codes = get_code_descriptions(read_table(spark, data_dir, DIAGNOSES))
    return with_row_number(codes, ["icd10_code"], "diagnosis_key")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct admission and discharge dates with their calendar attributes."""
    return stay_dates(read_tables(spark, data_dir, [ENCOUNTERS]))


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date spine from the earliest to the latest encounter date."""
    return build_date_spine(read_table(spark, data_dir, ENCOUNTERS))


def dimension_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the patient dimension, append new patients from the feed and flag them ``is_new``."""
    before, after = _load_patients_then_feed(
        TableStore(spark, target), data_dir, insert_unseen
    )
    is_new = F.col(DIM_PATIENT.surrogate) > before.row_count(DIM_PATIENT.name)
    return after[DIM_PATIENT.name].withColumn("is_new", is_new)


def dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the patient dimension, upsert the feed and label each row with its ``change_kind``."""
    before, after = _load_patients_then_feed(
        TableStore(spark, target), data_dir, upsert_rows
    )
    changes_df = classify_changes(
        after[DIM_PATIENT.name], before[DIM_PATIENT.name], PATIENTS
    )
    return changes_df.select(*DIM_PATIENT.columns, "change_kind")


def _load_patients_then_feed(
    store: TableStore, data_dir: str, load_fn: Callable[[Draft, Table, DataFrame], None]
) -> tuple[Snapshot, Snapshot]:
    """Run the initial load if needed, then load each patient's latest feed message as is."""

    def load_and_publish(incoming_df: DataFrame) -> Snapshot:
        draft = store.begin()
        load_fn(draft, DIM_PATIENT, PATIENTS.conform(incoming_df))
        return draft.publish()

    if not store.latest():
        load_and_publish(read_table(store.spark, data_dir, PATIENTS))
    messages = read_table(store.spark, data_dir, PATIENT_FEED).dropna(
        subset="patient_id"
    )
    return store.as_of(1), load_and_publish(latest(messages, PATIENTS.key))

"""Queries that run each streaming job over all available input and return its stored output.

When rerun with the same ``target``, a query reads only files that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from wardstar.catalog import (
    DIAGNOSIS_FEED,
    ENCOUNTER_FEED,
    ENCOUNTERS,
    PATIENT_FEED,
    PATIENTS,
)
from wardstar.sources.parquet import read_table, stream_table
from wardstar.sources.store import TableStore
from wardstar.streaming.alerts import current_alerts, start_readmission_alerts
from wardstar.streaming.coding_delay import start_coding_delay
from wardstar.streaming.discharges import daily_discharges, start_daily_discharges
from wardstar.streaming.encounters import ENCOUNTER_STATES, start_encounter_upsert
from wardstar.streaming.feed_quality import start_feed_quality
from wardstar.streaming.late_patients import start_late_patients, stays_with_patients


def stream_encounter_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed and return each encounter with its last applied message ID."""
    store = TableStore(spark, target)
    messages = stream_table(spark, data_dir, ENCOUNTER_FEED)
    encounters = read_table(spark, data_dir, ENCOUNTERS)
    start_encounter_upsert(messages, encounters, store).awaitTermination()
    return ENCOUNTER_STATES.read(store.latest()).select(
        *ENCOUNTERS.columns, "message_id"
    )


def stream_daily_discharges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the feed's daily discharges and mean length of stay by facility, after corrections."""
    store = TableStore(spark, target)
    messages = stream_table(spark, data_dir, ENCOUNTER_FEED)
    start_daily_discharges(messages, store).awaitTermination()
    return daily_discharges(store.latest())


def stream_readmission_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return feed admissions 1 to 30 days after the patient's discharge from another stay."""
    store = TableStore(spark, target)
    messages = stream_table(spark, data_dir, ENCOUNTER_FEED)
    history = read_table(spark, data_dir, ENCOUNTERS)
    start_readmission_alerts(messages, history, store).awaitTermination()
    return current_alerts(store.latest())


def stream_primary_diagnosis_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join discharge messages to primary diagnoses coded within 14 days of the message."""
    store = TableStore(spark, target)
    messages = stream_table(spark, data_dir, ENCOUNTER_FEED)
    diagnosis_messages = stream_table(spark, data_dir, DIAGNOSIS_FEED)
    start_coding_delay(messages, diagnosis_messages, store).awaitTermination()
    return store.latest()["coding_pairs"]


def stream_feed_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count duplicate, late and invalid messages in the encounter feed by change date."""
    store = TableStore(spark, target)
    messages = stream_table(spark, data_dir, ENCOUNTER_FEED)
    start_feed_quality(messages, store).awaitTermination()
    return store.latest()["feed_quality"]


def stream_late_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich stays with patient attributes, flagging late-arriving and missing patient records."""
    store = TableStore(spark, target)
    feeds = (
        stream_table(spark, data_dir, feed) for feed in (ENCOUNTER_FEED, PATIENT_FEED)
    )
    tables = (read_table(spark, data_dir, table) for table in (ENCOUNTERS, PATIENTS))
    start_late_patients(*feeds, *tables, store).awaitTermination()
    return stays_with_patients(store.latest())

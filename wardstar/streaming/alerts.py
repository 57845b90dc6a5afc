"""Streaming alerts for admissions within the readmission window of a prior discharge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardstar.functions.dates import READMISSION_DAYS
from wardstar.operators.calendars import STAY_DATES
from wardstar.operators.changes import MESSAGE_ORDER
from wardstar.operators.readmissions import with_prior_discharge
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft, Snapshot, TableStore
from wardstar.streaming.batches import Stage, start_micro_batch_query
from wardstar.streaming.encounters import (
    ENCOUNTER_STATES,
    to_initial_states,
    get_state_updates,
)
from wardstar.streaming.live_table import LiveTable

_STAY_KEY = ("patient_id", "encounter_id")

# Stays indexed by patient. A stay reassigned to another patient leaves a tombstone with null dates.
PATIENT_STAYS = LiveTable("patient_stays", _STAY_KEY, MESSAGE_ORDER)

# Each row raises, updates or (with a null ``alert``) retracts an encounter's alert.
ALERT_EVENTS = LiveTable("alerts", _STAY_KEY, version=("store_version",))

_EVENT_SCHEMA = (
    "patient_id string, encounter_id string, store_version bigint,"
    " alert struct<admit_date: date, prior_discharge_date: date>"
)


def start_readmission_alerts(
    messages: DataFrame,
    history: DataFrame,
    store: TableStore,
    interval: str | None = None,
    days: int = READMISSION_DAYS,
) -> StreamingQuery:
    """Maintain readmission alerts for the feed's encounters, given earlier ones in ``history``.

    A message can affect the alerts of at most two patients: its encounter's current and previous
    patient. Alerts are recomputed for those patients, and only the changes are written.
    """

    def create_tables(draft: Draft) -> None:
        stays = to_initial_states(history.select(*_STAY_KEY, *STAY_DATES))
        run_concurrently(
            store.spark,
            lambda: ENCOUNTER_STATES.reset(draft, stays.drop(*STAY_DATES)),
            lambda: PATIENT_STAYS.reset(draft, stays),
        )
        ALERT_EVENTS.clear(draft, StructType.fromDDL(_EVENT_SCHEMA))

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        state_updates = stage(get_state_updates(draft, batch, stage))
        reassigned = state_updates.filter(
            F.col("previous.patient_id") != F.col("patient_id")
        )
        tombstones = reassigned.select(
            "previous.patient_id", "encounter_id", *MESSAGE_ORDER
        )
        stay_updates = state_updates.unionByName(tombstones, allowMissingColumns=True)
        ENCOUNTER_STATES.put(draft, state_updates)
        PATIENT_STAYS.put(draft, stay_updates)
        affected_patient_stays = stage(PATIENT_STAYS.look_up(draft, stay_updates))
        ALERT_EVENTS.put(
            draft, _compute_alert_changes(draft, affected_patient_stays, days)
        )

    return start_micro_batch_query(
        messages, store, create_tables, apply_batch, interval
    )


def current_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the active alerts, each with the latest discharge preceding its admission."""
    return (
        ALERT_EVENTS.read(snapshot)
        .filter(F.isnotnull("alert"))
        .select("encounter_id", "patient_id", "alert.*")
        .withColumn(
            "days_since_discharge", F.datediff("admit_date", "prior_discharge_date")
        )
    )


def _compute_alert_changes(draft: Draft, stays: DataFrame, days: int) -> DataFrame:
    """Return alert change events. ``stays`` must include every stay of the affected patients."""
    expected_alerts = (
        with_prior_discharge(stays, days)
        .filter(F.isnotnull("message_id") & F.isnotnull("prior_discharge_date"))
        .select(
            *_STAY_KEY, F.struct("admit_date", "prior_discharge_date").alias("alert")
        )
    )
    stored_alerts = ALERT_EVENTS.look_up(draft, stays).select(
        *_STAY_KEY, F.col("alert").alias("standing")
    )
    return (
        expected_alerts.join(stored_alerts, list(_STAY_KEY), "full")
        .filter(~F.col("alert").eqNullSafe(F.col("standing")))
        .withColumn("store_version", F.lit(draft.version + 1))
    )

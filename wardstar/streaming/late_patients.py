"""Load streaming stay facts against a late-arriving patient dimension.

When a stay references an unknown patient, a placeholder dimension row is inserted immediately.
The patient's own message later fills in that row, keeping the same surrogate key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.catalog import ENCOUNTER_FEED, MESSAGE_FIELDS, PATIENT_FEED, PATIENTS
from wardstar.functions.ages import age_at, age_band
from wardstar.functions.rules import is_valid_row
from wardstar.operators.changes import MESSAGE_ORDER, get_new_rows, get_invalid_messages
from wardstar.operators.numbering import with_row_number
from wardstar.operators.sieve import apply_bloom_filter
from wardstar.operators.skew import join_lookup
from wardstar.schema import Table
from wardstar.session import map_concurrently
from wardstar.sources import scratch
from wardstar.sources.store import Draft, Snapshot, TableStore
from wardstar.streaming.batches import (
    Stage,
    start_micro_batch_query,
    multiplex_streams,
    select_stream_rows,
)
from wardstar.streaming.live_table import LiveTable

_PATIENT_ENCOUNTER_KEY = ("patient_id", "encounter_id")
_VERSION_COLUMNS = ("store_version",)
_STAY_STATE_COLUMNS = (*_PATIENT_ENCOUNTER_KEY, "admit_date", *MESSAGE_ORDER)

DIM_PATIENT = LiveTable("dim_patient", PATIENTS.key, _VERSION_COLUMNS)
FACT_STAYS = LiveTable("fact_stays", ENCOUNTER_FEED.key, _VERSION_COLUMNS)
# The earliest arrival time of each patient-encounter pair. Also used to look up stays by patient.
PATIENT_ENCOUNTER_INDEX = LiveTable("namings", _PATIENT_ENCOUNTER_KEY, _VERSION_COLUMNS)


def start_late_patients(
    encounter_messages: DataFrame,
    patient_messages: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DIM_PATIENT`` and ``FACT_STAYS``, initialized from the two source tables.

    Invalid messages are deduplicated and appended to ``<feed>_quarantine``.
    """
    feeds = {PATIENT_FEED: patient_messages, ENCOUNTER_FEED: encounter_messages}

    def create_tables(draft: Draft) -> None:
        null_metadata = {
            field.name: F.lit(None).cast(field.dtype) for field in MESSAGE_FIELDS
        }
        patient_versions = _to_versioned_rows(patients.withColumns(null_metadata))
        stays = _to_versioned_rows(encounters.withColumns(null_metadata))
        dim_patients = _build_patient_dimension(
            draft, patient_versions, stays, scratch.stage
        )
        tables = {
            DIM_PATIENT: dim_patients,
            PATIENT_ENCOUNTER_INDEX: stays.select(*_PATIENT_ENCOUNTER_KEY, "arrival"),
            FACT_STAYS: _build_stay_facts(stays, dim_patients),
        }
        row_counts = dict.fromkeys(tables, encounters.count()) | {
            DIM_PATIENT: dim_patients.count()
        }
        map_concurrently(
            store.spark,
            lambda table: table.reset(
                draft, _with_store_version(draft, tables[table]), row_counts[table]
            ),
            tables,
        )
        for feed, messages in feeds.items():
            draft.clear(
                f"{feed.name}_quarantine", get_invalid_messages(messages, feed).schema
            )

    def apply_batch(draft: Draft, batch: DataFrame, stage: Stage) -> None:
        def validate_and_quarantine(feed: Table) -> DataFrame:
            messages = select_stream_rows(batch, feed.name)
            quarantine_name = f"{feed.name}_quarantine"
            invalid_messages = get_invalid_messages(messages, feed)
            draft.append(
                quarantine_name,
                get_new_rows(invalid_messages, draft[quarantine_name], ["message_id"]),
            )
            return stage(_to_versioned_rows(messages.filter(is_valid_row(feed))))

        patient_versions, stays = map_concurrently(
            store.spark, validate_and_quarantine, feeds
        )
        patient_ids = patient_versions.select("patient_id").union(
            stays.select("patient_id")
        )
        # Merges keep the latest state and earliest arrival, so stale stored versions are harmless.
        stored_patients = DIM_PATIENT.versions_of(draft, patient_ids)
        dim_patients = _build_patient_dimension(
            draft, _union_by_name(patient_versions, stored_patients), stays, stage
        )
        in_batch = F.bool_or(F.isnull("store_version")).alias("in_batch")
        index_entries = stage(
            _union_by_name(
                stays, PATIENT_ENCOUNTER_INDEX.versions_of(draft, patient_ids)
            )
            .groupBy(*_PATIENT_ENCOUNTER_KEY)
            .agg(F.min("arrival").alias("arrival"), in_batch)
        )
        stay_versions = _union_by_name(
            stays, FACT_STAYS.versions_of(draft, index_entries)
        )
        changed_stays = stage(
            _get_changed_stays(
                stay_versions,
                _filter_changed_birth_dates(dim_patients, stored_patients),
            )
        )
        # Stays whose current patient is not in the batch are unchanged, and this join drops them.
        stay_updates = changed_stays.join(
            apply_bloom_filter(index_entries, changed_stays, _PATIENT_ENCOUNTER_KEY),
            list(_PATIENT_ENCOUNTER_KEY),
        )
        tables = {
            DIM_PATIENT: dim_patients,
            PATIENT_ENCOUNTER_INDEX: index_entries.filter("in_batch"),
            FACT_STAYS: _build_stay_facts(stay_updates, dim_patients),
        }
        map_concurrently(
            store.spark,
            lambda table: table.put(draft, _with_store_version(draft, tables[table])),
            tables,
        )

    stream = multiplex_streams(
        **{feed.name: messages for feed, messages in feeds.items()}
    )
    return start_micro_batch_query(stream, store, create_tables, apply_batch, interval)


def stays_with_patients(snapshot: Snapshot) -> DataFrame:
    """Return each stay with its patient record's arrival status: 'on_time', 'late' or 'missing'."""
    dim_patients = DIM_PATIENT.read(snapshot).withColumnRenamed(
        "arrival", "patient_came"
    )
    arrival_status = (
        F.when(F.col("is_placeholder"), "missing")
        .when(F.col("patient_came") > F.col("arrival"), "late")
        .otherwise("on_time")
    )
    return join_lookup(
        FACT_STAYS.read(snapshot).drop("patient_id"), dim_patients, "patient_key"
    ).select(
        *("encounter_id", "patient_id", "admit_date", "insurance_type", "age_group"),
        arrival_status.alias("patient_arrival"),
    )


def _to_versioned_rows(messages: DataFrame) -> DataFrame:
    """Wrap ``received_at`` in a struct so a source row's null sorts first and is not ignored."""
    return messages.withColumn("arrival", F.struct("received_at")).drop("received_at")


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _with_store_version(draft: Draft, df: DataFrame) -> DataFrame:
    return df.withColumn("store_version", F.lit(draft.version + 1).cast("long"))


def _build_patient_dimension(
    draft: Draft, versions: DataFrame, stays: DataFrame, stage: Stage
) -> DataFrame:
    """Build one row per patient in ``versions`` or ``stays``, keeping existing surrogate keys."""
    placeholders = stays.select(
        "patient_id", F.lit(None).cast("long").alias("patient_key")
    )
    state = F.struct(*PATIENTS.columns[1:], *MESSAGE_ORDER)
    dim_patients = stage(
        _union_by_name(versions, placeholders)
        .groupBy("patient_id")
        .agg(
            F.max("patient_key").alias("patient_key"),
            F.min("arrival").alias("arrival"),
            F.max_by(state, F.struct(F.isnotnull("arrival"), *MESSAGE_ORDER)).alias(
                "state"
            ),
        )
        .select("patient_key", "patient_id", "state.*", "arrival")
        .withColumn("is_placeholder", F.isnull("arrival"))
    )
    new_patients = dim_patients.filter(F.isnull("patient_key")).drop("patient_key")
    first_key = draft.notes.get("next_patient_key", 1)
    draft.notes["next_patient_key"] = first_key + new_patients.count()
    new_patients_with_keys = with_row_number(
        new_patients, PATIENTS.key, "patient_key", first_key
    )
    return dim_patients.dropna(subset="patient_key").unionByName(new_patients_with_keys)


def _filter_changed_birth_dates(
    dim_patients: DataFrame, stored_patients: DataFrame
) -> DataFrame:
    """Return the patients whose birth date differs from a version in ``stored_patients``."""
    stored_birth_dates = stored_patients.select(
        "patient_id", F.col("birth_date").alias("earlier")
    )
    return dim_patients.join(stored_birth_dates, "patient_id").filter(
        "birth_date IS DISTINCT FROM earlier"
    )


def _get_changed_stays(versions: DataFrame, birth_date_changes: DataFrame) -> DataFrame:
    """Return the latest state of each stay that may have changed.

    Skips stays with a single stored version, no new message and an unchanged patient birth date.
    """
    version_order = F.struct(*MESSAGE_ORDER, *_VERSION_COLUMNS)
    is_unchanged = (F.count("*") == 1) & (F.count("store_version") == 1)
    states = versions.groupBy("encounter_id").agg(
        F.max_by(
            F.struct("patient_id", "admit_date", *MESSAGE_ORDER), version_order
        ).alias("state"),
        is_unchanged.alias("settled"),
    )
    change_flags = birth_date_changes.select(
        "patient_id", F.lit(True).alias("redated")
    ).distinct()
    return (
        join_lookup(
            states.select("*", "state.*"), change_flags, "patient_id", how="left"
        )
        .filter(~F.col("settled") | F.col("redated"))
        .select(*_STAY_STATE_COLUMNS)
    )


def _build_stay_facts(stays: DataFrame, dim_patients: DataFrame) -> DataFrame:
    patient_lookup = dim_patients.select("patient_id", "patient_key", "birth_date")
    age_group = F.when(F.isnotnull("birth_date"), age_band())
    return (
        join_lookup(stays, patient_lookup, "patient_id")
        .withColumn("age_at_admit", age_at())
        .select(
            "patient_key", *_STAY_STATE_COLUMNS, "arrival", age_group.alias("age_group")
        )
    )

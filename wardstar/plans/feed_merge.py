"""Merge the change feeds into the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardstar.catalog import DIAGNOSES, ENCOUNTERS, FEED_BY_SOURCE, PATIENTS
from wardstar.operators.changes import (
    apply_changes,
    classify_changes,
    get_latest_valid_messages,
    get_invalid_messages,
    upsert,
)
from wardstar.operators.frames import union_frames
from wardstar.operators.sieve import apply_bloom_filter, split_by_bloom_filter
from wardstar.operators.skew import join_lookup
from wardstar.quality.checks import find_duplicate_keys, assert_no_violations
from wardstar.schema import Table
from wardstar.session import map_concurrently
from wardstar.sources.scratch import stage
from wardstar.sources.store import Snapshot, TableStore


def get_feed_changes(tables: Mapping[str, DataFrame]) -> dict[Table, DataFrame]:
    """Return the latest valid row per key for each source table whose feed is in ``tables``."""
    source_tables = [
        table for table, feed in FEED_BY_SOURCE.items() if feed.name in tables
    ]

    def stage_latest_changes(table: Table) -> DataFrame:
        feed = FEED_BY_SOURCE[table]
        return stage(
            get_latest_valid_messages(tables[feed.name], feed).select(*table.columns)
        )

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            source_tables,
            map_concurrently(spark, stage_latest_changes, source_tables),
            strict=True,
        )
    )


def with_changes(
    tables: Mapping[str, DataFrame], changes: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Return ``tables`` with ``changes`` upserted lazily (merge-on-read). No data is copied."""

    def upsert_table(table: Table) -> DataFrame:
        candidate_rows, unchanged_rows = split_by_bloom_filter(
            tables[table.name], changes[table], table.key
        )
        return upsert(candidate_rows, changes[table], table.key).unionByName(
            unchanged_rows
        )

    return {**tables, **{table.name: upsert_table(table) for table in changes}}


def get_affected_sources(
    tables: Mapping[str, DataFrame], changes: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Upsert like :func:`with_changes`, keeping only patients whose stays may be affected.

    These are the changed patients, plus the previous and current patient of each encounter that
    changed or whose diagnoses changed. A stay never depends on another patient's rows.
    """
    encounters = tables[ENCOUNTERS.name]
    diagnoses = tables[DIAGNOSES.name]
    changed_ids = union_frames(
        changes[table].select("encounter_id") for table in (ENCOUNTERS, DIAGNOSES)
    )
    previous_encounters = _semi_join(encounters, changed_ids, "encounter_id")
    patient_id_sources = (changes[PATIENTS], changes[ENCOUNTERS], previous_encounters)
    patient_ids = stage(
        union_frames(
            rows.select("patient_id") for rows in patient_id_sources
        ).distinct()
    )
    candidate_encounters = apply_bloom_filter(encounters, patient_ids, PATIENTS.key)
    affected_encounters = join_lookup(
        candidate_encounters, patient_ids, "patient_id", how="left_semi"
    )
    merged_encounters = stage(
        upsert(affected_encounters, changes[ENCOUNTERS], ENCOUNTERS.key)
    )
    affected_patients = _semi_join(tables[PATIENTS.name], patient_ids, "patient_id")
    affected_diagnoses = _semi_join(diagnoses, merged_encounters, "encounter_id")
    return {
        **tables,
        ENCOUNTERS.name: merged_encounters,
        PATIENTS.name: stage(
            upsert(affected_patients, changes[PATIENTS], PATIENTS.key)
        ),
        DIAGNOSES.name: upsert(affected_diagnoses, changes[DIAGNOSES], DIAGNOSES.key),
    }


def _semi_join(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return apply_bloom_filter(rows, lookup, [join_key]).join(
        lookup, join_key, "left_semi"
    )


def merge_feeds(tables: Mapping[str, DataFrame], store: TableStore) -> Snapshot:
    """Publish patients, encounters and diagnoses with their feeds merged in.

    For each table, ``<table>_changes`` holds the latest valid messages with their ``change_kind`` and
    ``<table>_quarantine`` the invalid ones with their ``reasons``. Nothing is published unless the
    merged keys are unique. The merge is idempotent: reapplying the feeds changes no source table.

    The tables don't track which message each row came from, so the feeds must be complete: a
    late-arriving message would overwrite newer data if the newer message were missing from the feed.
    """
    draft = store.begin()

    def merge_table(table: Table) -> None:
        feed = FEED_BY_SOURCE[table]
        existing_rows = tables[table.name]
        latest_messages = get_latest_valid_messages(tables[feed.name], feed)
        # Filter to the matching rows first to avoid shuffling the table when the feed is small.
        matched_rows = existing_rows.join(latest_messages, list(table.key), "left_semi")
        draft.replace_all(
            {
                f"{table.name}_changes": classify_changes(
                    latest_messages, matched_rows, table
                ),
                f"{table.name}_quarantine": get_invalid_messages(
                    tables[feed.name], feed
                ),
            }
        )
        draft.replace(
            table.name,
            apply_changes(existing_rows, draft[f"{table.name}_changes"], table),
        )
        duplicate_keys = find_duplicate_keys(draft[table.name], table.key)
        assert_no_violations({f"repeated keys in {table.name}": duplicate_keys})

    map_concurrently(store.spark, merge_table, FEED_BY_SOURCE)
    return draft.publish()

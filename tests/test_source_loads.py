import pytest

from tests.support import (
    make_export_records,
    create_table_df,
    create_table_dfs,
    make_source_rows,
    sort_rows,
    message,
    make_patient,
    collect_sorted_rows,
    make_encounter,
    stopped_at,
)
from wardstar.catalog import EXPORT_RECORDS
from wardstar.plans import flow
from wardstar.plans.export_changes import read_change_log, publish_changes
from wardstar.plans.feed_merge import merge_feeds
from wardstar.plans.source_refresh import read_load_log, refresh_sources
from wardstar.quality.checks import QualityError
from wardstar.sources.store import Draft, TableStore

FIRST_LOAD = make_source_rows()
SECOND_LOAD = make_source_rows(
    encounters=[
        make_encounter("E1", 0, 4),
        make_encounter("E2", 50, 52),
        make_encounter("E3", 3, 6, "P2"),
    ]
)
LOAD_WITH_ORPHANS = make_source_rows(patients=[make_patient("P1")])


def collect_snapshot(snapshot) -> dict:
    return {name: collect_sorted_rows(snapshot[name]) for name in snapshot}


def test_interrupted_refresh_is_atomic_and_completes_on_rerun(spark, store):
    records_df = create_table_df(
        spark,
        EXPORT_RECORDS,
        make_export_records(1, FIRST_LOAD)
        + make_export_records(2, SECOND_LOAD)
        + make_export_records(3, LOAD_WITH_ORPHANS),
    )

    def is_second_export_diagnoses(draft, name, df):
        return name == "diagnoses" and draft.notes.get("export_no") == 1

    with stopped_at(Draft, "replace", is_second_export_diagnoses):
        refresh_sources(records_df, store)
    assert collect_snapshot(store.latest()) == FIRST_LOAD

    for _ in range(2):
        snapshot = refresh_sources(records_df, store)
        assert collect_snapshot(snapshot) == SECOND_LOAD
        assert collect_sorted_rows(
            read_load_log(snapshot).filter("table_name = 'patients'").drop("table_name")
        ) == [
            (1, 2, None, 2),
            (2, 2, None, 2),
            (3, 1, "orphan", 2),
        ]


def test_rejected_export_leaves_tables_empty_and_loads_after_correction(spark, store):
    snapshot = refresh_sources(
        create_table_df(
            spark, EXPORT_RECORDS, make_export_records(1, LOAD_WITH_ORPHANS)
        ),
        store,
    )
    assert collect_snapshot(snapshot) == {name: [] for name in FIRST_LOAD}
    assert (
        collect_snapshot(
            refresh_sources(
                create_table_df(
                    spark, EXPORT_RECORDS, make_export_records(1, FIRST_LOAD)
                ),
                store,
            )
        )
        == FIRST_LOAD
    )


def test_resent_export_is_reloaded_only_if_content_changed(spark, store):
    def refresh(*exports):
        records = [
            record
            for export_no, rows in exports
            for record in make_export_records(export_no, rows)
        ]
        return refresh_sources(create_table_df(spark, EXPORT_RECORDS, records), store)

    load_with_new_patient = make_source_rows(
        patients=[*FIRST_LOAD["patients"], make_patient("P3")]
    )
    refresh((1, FIRST_LOAD), (2, SECOND_LOAD))
    reloaded_snapshot = refresh((2, load_with_new_patient))
    assert collect_snapshot(reloaded_snapshot) == load_with_new_patient
    assert (
        refresh((1, FIRST_LOAD), (2, load_with_new_patient)).version
        == reloaded_snapshot.version
    )
    assert refresh((1, SECOND_LOAD)).version == reloaded_snapshot.version

    fallback_snapshot = refresh((1, FIRST_LOAD), (2, LOAD_WITH_ORPHANS))
    assert (
        collect_snapshot(fallback_snapshot),
        fallback_snapshot.notes["export_no"],
    ) == (FIRST_LOAD, 1)
    assert fallback_snapshot.version == reloaded_snapshot.version + 1


def test_exports_are_compared_with_last_valid_export(spark, store):
    updated_load = {**SECOND_LOAD, "diagnoses": FIRST_LOAD["diagnoses"][1:]}
    records = (
        make_export_records(1, FIRST_LOAD)
        + make_export_records(2, LOAD_WITH_ORPHANS)
        + make_export_records(3, updated_load)
    )
    changes = publish_changes(create_table_df(spark, EXPORT_RECORDS, records), store)
    change_log = collect_sorted_rows(read_change_log(changes))
    assert [row[:2] + row[4:] for row in change_log[:-3]] == [
        (1, None, "inserted", "")
    ] * 12
    assert change_log[-3:] == [
        (3, 1, "diagnoses", "E1|1", "deleted", ""),
        (3, 1, "encounters", "E2", "updated", "admit_date,discharge_date"),
        (
            3,
            1,
            "encounters",
            "E3",
            "updated",
            "facility_id,department_id,discharge_date",
        ),
    ]
    encounter_change = (
        changes["encounters_changes"]
        .filter("export_no = 3 AND encounter_id = 'E2'")
        .first()
    )
    assert (encounter_change.old, encounter_change.new) == (
        make_encounter("E2", 10, 12),
        make_encounter("E2", 50, 52),
    )
    assert changes.notes["refused"] == {"2": "orphan"}


def test_pipeline_skips_completed_stages_and_reprocesses_corrected_exports(
    spark, tmp_path
):
    def run(records):
        report = flow.run_pipeline(
            create_table_df(spark, EXPORT_RECORDS, records), str(tmp_path)
        )
        assert (
            collect_sorted_rows(report["reconciliation"], "is_match") == [(True,)] * 5
        )
        return collect_sorted_rows(report["ward_report"].drop("total_days"))

    def get_store_versions():
        return [
            TableStore(spark, tmp_path / name).latest().version
            for name in ("sources", "star")
        ]

    load_with_wrong_id = make_source_rows(
        patients=[make_patient("P1"), make_patient("P9")]
    )
    assert (
        run(
            make_export_records(1, LOAD_WITH_ORPHANS)
            + make_export_records(2, load_with_wrong_id)
        )
        == []
    )

    # The correction does not change the export count or the record count.
    records = make_export_records(1, LOAD_WITH_ORPHANS) + make_export_records(
        2, FIRST_LOAD
    )
    with stopped_at(flow, "publish_ward_report"):
        run(records)
    versions_before_rerun = get_store_versions()
    assert run(records) == [
        ("Hilltop", "Heart Care", 2, 2, 2, 1, 0.5, 3.0),
        ("Riverside", "Day Unit", 2, 1, 0, 0, None, None),
    ]
    assert get_store_versions() == versions_before_rerun
    assert run(
        make_export_records(1, LOAD_WITH_ORPHANS) + make_export_records(2, SECOND_LOAD)
    ) == [("Hilltop", "Heart Care", 2, 3, 3, 0, 0.0, 3.0)]


def test_feed_merge_deduplicates_quarantine_and_is_idempotent(spark, store):
    invalid_message = message(9, 9, (*make_patient("P1")[:3], "female", None, "01234"))
    updated_patient = make_patient("P1", zip_code="99999")
    new_patient = make_patient("P3")
    feeds = {
        "patient_feed": [
            message(2, 5, updated_patient),
            message(3, 1, make_patient("P1")),
            message(4, 0, new_patient),
        ]
        + [invalid_message] * 2,
        "encounter_feed": [message(1, 0, make_encounter("E1", 0, None))],
        "diagnosis_feed": [],
    }
    snapshot = merge_feeds(create_table_dfs(spark, FIRST_LOAD | feeds), store)
    assert collect_sorted_rows(snapshot["patients"]) == sort_rows(
        [updated_patient, FIRST_LOAD["patients"][1], new_patient]
    )
    assert collect_sorted_rows(snapshot["encounters"])[0] == make_encounter(
        "E1", 0, None
    )
    assert collect_sorted_rows(
        snapshot["patients_quarantine"], "message_id", "reasons"
    ) == [(9, ["not_null:insurance_type", "too_long:gender"])]

    rerun_snapshot = merge_feeds({**snapshot, **create_table_dfs(spark, feeds)}, store)
    assert (
        collect_sorted_rows(rerun_snapshot["patients_changes"], "change_kind")
        == [("unchanged",)] * 2
    )
    for name in ("patients", "encounters", "diagnoses", "patients_quarantine"):
        assert collect_sorted_rows(rerun_snapshot[name]) == collect_sorted_rows(
            snapshot[name]
        )


def test_merge_with_duplicate_keys_publishes_nothing(spark, store):
    feeds = {"patient_feed": [], "encounter_feed": [], "diagnosis_feed": []}
    with pytest.raises(QualityError, match="repeated keys in patients"):
        merge_feeds(
            create_table_dfs(
                spark, make_source_rows(patients=[make_patient("P1")] * 2, **feeds)
            ),
            store,
        )
    assert not store.latest()

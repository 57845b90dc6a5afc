from functools import partial
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    date_from_offset,
    message,
    collect_sorted_rows,
    make_encounter,
    stopped_at,
    write_data_dir,
)
from wardstar.catalog import ENCOUNTER_FEED, ENCOUNTERS, FEEDS, PATIENTS
from wardstar.operators.frames import create_literal_df
from wardstar.queries import streams, streams_sql
from wardstar.sources.scratch import get_scratch_root
from wardstar.sources.store import Draft
from wardstar.streaming.live_table import LiveTable

JOBS = [
    "stream_encounter_upsert",
    "stream_daily_discharges",
    "stream_readmission_alerts",
    "stream_primary_diagnosis_join",
    "stream_feed_quality",
    "stream_late_patients",
]


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batching_failures_and_replays(
    spark, store, tmp_path, monkeypatch, name
):
    source_rows = generate_edge_case_tables(seed=1)
    data_dir = tmp_path / "data"
    append_parquet_file(data_dir, ENCOUNTERS, source_rows["encounters"])
    append_parquet_file(data_dir, PATIENTS, source_rows["patients"])
    for feed in FEEDS:
        for file_index in range(3):
            append_parquet_file(data_dir, feed, source_rows[feed.name][file_index::3])
    monkeypatch.setattr(
        streams, "stream_table", partial(streams.stream_table, files_per_batch=1)
    )
    run_job = partial(getattr(streams, name), spark, str(data_dir), store.root)
    original_publish = Draft.publish

    def fail_before_second_publish(draft, batch_id=None):
        return batch_id == 1

    def fail_after_second_publish(draft, batch_id=None):
        return batch_id == 1 and original_publish(draft, batch_id=batch_id)

    for failure_hook in (fail_before_second_publish, fail_after_second_publish):
        with stopped_at(Draft, "publish", failure_hook):
            run_job()
    assert_matches_sql(run_job(), getattr(streams_sql, name.upper()), data_dir)
    assert store.latest().notes["batch_id"] == 2
    assert not list(Path(get_scratch_root(spark)).glob("temporary-*"))


def test_invalid_message_is_quarantined_once_and_not_upserted(spark, store, tmp_path):
    data_dir = tmp_path / "data"
    write_data_dir(data_dir, {"encounters": [make_encounter("E1", 0, 4)]})
    for _ in range(2):
        append_parquet_file(
            data_dir, ENCOUNTER_FEED, [message(7, 0, make_encounter("E1", None, 9))]
        )
        encounters_df = streams.stream_encounter_upsert(
            spark, str(data_dir), store.root
        )
    assert collect_sorted_rows(encounters_df) == [(*make_encounter("E1", 0, 4), None)]
    assert collect_sorted_rows(
        store.latest()["quarantine"], "message_id", "reasons"
    ) == [(7, ["not_null:admit_date"])]


def test_alert_is_retracted_when_prior_encounter_changes_patient(
    spark, store, tmp_path
):
    data_dir = tmp_path / "data"
    admission = message(1, 0, make_encounter("E2", 10, None))
    write_data_dir(
        data_dir,
        {"encounters": [make_encounter("E1", 0, 4)], "encounter_feed": [admission]},
    )
    alerts_df = streams.stream_readmission_alerts(spark, str(data_dir), store.root)
    assert collect_sorted_rows(alerts_df) == [
        ("E2", "P1", date_from_offset(10), date_from_offset(4), 6)
    ]

    append_parquet_file(
        data_dir, ENCOUNTER_FEED, [message(2, 1, make_encounter("E1", 0, 4, "P2"))]
    )
    assert (
        collect_sorted_rows(
            streams.stream_readmission_alerts(spark, str(data_dir), store.root)
        )
        == []
    )


def test_live_table_preserves_rows_across_append_merge_and_compaction(spark, store):
    table = LiveTable("t", ("id",), ("version",), fold_rows=3, max_folders=2)
    draft = store.begin()
    expected = {1: 0, 2: 0}
    layouts = []
    table.reset(
        draft, create_literal_df(spark, expected.items(), "id int, version int")
    )
    for version, key in enumerate([1, 1, 3, 4, 5], start=1):
        expected[key] = version
        table.put(
            draft, create_literal_df(spark, [(key, version)], "id int, version int")
        )
        assert collect_sorted_rows(table.read(draft)) == sorted(expected.items())
        layouts.append((draft.row_count(table.base), len(draft.folders(table.recent))))
    assert layouts == [(2, 1), (2, 2), (2, 1), (2, 2), (5, 0)]


def test_single_key_lookup_reads_one_partition(spark, store):
    table = LiveTable("t", ("id",), ("version",), part_rows=100)
    draft = store.begin()
    table.reset(draft, spark.range(1000).selectExpr("id", "0 AS version"))
    result_df = table.look_up(draft, spark.range(7, 8))
    assert collect_sorted_rows(result_df) == [(7, 0)]
    assert (len(result_df.inputFiles()), len(table.read(draft).inputFiles())) == (1, 10)

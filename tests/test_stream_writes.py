from datetime import date

from tests.support import (
    make_source_rows,
    message,
    make_patient,
    collect_sorted_rows,
    make_encounter,
    write_data_dir,
)
from wardstar.operators import sieve
from wardstar.queries.streams import stream_late_patients
from wardstar.streaming.late_patients import FACT_STAYS, PATIENT_ENCOUNTER_INDEX


def test_micro_batch_writes_only_affected_encounters(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    source_rows = make_source_rows(
        encounter_feed=[message(1, 0, make_encounter("E4", 20, 22))],
        patient_feed=[message(2, 0, make_patient("P2", born=date(2020, 1, 1)))],
    )
    result_df = stream_late_patients(
        spark, write_data_dir(tmp_path / "data", source_rows), store.root
    )
    expected_age_groups = [
        ("E1", "35-49"),
        ("E2", "35-49"),
        ("E3", "0-17"),
        ("E4", "35-49"),
    ]
    assert (
        collect_sorted_rows(result_df, "encounter_id", "age_group")
        == expected_age_groups
    )
    assert collect_sorted_rows(store.latest()[FACT_STAYS.recent], "encounter_id") == [
        ("E3",),
        ("E4",),
    ]
    assert collect_sorted_rows(
        store.latest()[PATIENT_ENCOUNTER_INDEX.recent], "encounter_id"
    ) == [("E4",)]

from types import SimpleNamespace

import pytest

from tests.support import create_table_df, collect_sorted_rows
from wardstar.catalog import FACILITIES, PATIENTS
from wardstar.sources import scratch
from wardstar.sources.store import TablesExistError, TableStore

HILLTOP = (1, "Hilltop", "North")
RIVERSIDE = (2, "Riverside", "South")


@pytest.fixture
def filled(spark, store) -> TableStore:
    draft = store.begin()
    draft.replace("facilities", create_table_df(spark, FACILITIES, [HILLTOP]))
    draft.publish(owner="first")
    return store


def test_draft_is_not_visible_until_published(spark, filled):
    old_snapshot = filled.latest()
    draft = filled.begin()
    draft.replace("facilities", create_table_df(spark, FACILITIES, [RIVERSIDE]))
    draft.create([PATIENTS])
    assert list(filled.latest()) == ["facilities"]
    assert collect_sorted_rows(filled.latest()["facilities"]) == [HILLTOP]

    draft.publish(step=2)
    new_snapshot = TableStore(spark, filled.root).latest()
    assert collect_sorted_rows(new_snapshot["facilities"]) == [RIVERSIDE]
    assert new_snapshot["patients"].schema == PATIENTS.schema
    assert new_snapshot.notes == {"owner": "first", "step": 2}
    assert collect_sorted_rows(old_snapshot["facilities"]) == [HILLTOP]
    assert filled.unused_folders() == old_snapshot.folders("facilities")


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, filled):
    (first_folder,) = filled.latest().folders("facilities")
    draft = filled.begin()
    reordered_df = create_table_df(spark, FACILITIES, [RIVERSIDE]).select(
        *reversed(FACILITIES.columns)
    )
    assert draft.append("facilities", reordered_df) == 1
    assert draft.append("facilities", reordered_df.limit(0)) == 0

    assert collect_sorted_rows(draft["facilities"]) == [HILLTOP, RIVERSIDE]
    assert draft.row_count("facilities") == 2
    assert draft.folders("facilities")[:-1] == [first_folder]


def test_partitions_are_read_and_overwritten_independently(spark, store):
    draft = store.begin()
    draft.clear("facilities", FACILITIES.schema, divided_by="facility_id % 2")
    draft.append("facilities", create_table_df(spark, FACILITIES, [HILLTOP, RIVERSIDE]))
    even_partition_folder, _ = draft.folders("facilities")
    assert draft.parts_of(
        "facilities", create_table_df(spark, FACILITIES, [HILLTOP])
    ) == {1}
    assert collect_sorted_rows(draft.read_parts("facilities", {1})) == [HILLTOP]

    new_rows = [(3, "Annex", "West"), (4, "Bay", "East")]
    draft.replace_parts("facilities", {1}, create_table_df(spark, FACILITIES, new_rows))
    snapshot = draft.publish()
    assert collect_sorted_rows(snapshot["facilities"]) == [RIVERSIDE, *new_rows]
    assert (snapshot.row_count("facilities"), snapshot.folders("facilities")[0]) == (
        3,
        even_partition_folder,
    )
    assert store.unused_folders() == []


def test_create_honors_if_exists_mode(filled):
    draft = filled.begin()
    with pytest.raises(TablesExistError, match="facilities"):
        draft.create([FACILITIES, PATIENTS], if_exists="refuse")
    assert "patients" not in draft
    draft.create([FACILITIES])
    assert collect_sorted_rows(draft["facilities"]) == [HILLTOP]
    draft.create([FACILITIES], if_exists="reset")
    assert collect_sorted_rows(draft["facilities"]) == []


def test_store_resolves_latest_version_and_supports_time_travel(store):
    for version in range(10):
        assert store.latest().version == version
        store.begin().publish(step=version + 1)
    assert store.as_of(3).notes == {"step": 3}


def test_second_concurrent_writer_fails_to_publish(filled):
    first_draft = filled.begin()
    second_draft = filled.begin()
    first_draft.publish(owner="winner")
    with pytest.raises(FileExistsError):
        second_draft.publish(owner="loser")
    assert filled.latest().notes["owner"] == "winner"


def test_staged_results_are_written_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert staged_df.inputFiles() and all(
        checkpoint_dir in path for path in staged_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=mock_context))

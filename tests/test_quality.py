import json
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    connect_duckdb,
    create_table_dfs,
    make_source_rows,
    make_patient,
    collect_sorted_rows,
    make_encounter,
)
from wardstar.catalog import ENCOUNTERS, SOURCE_TABLES
from wardstar.quality.exploration import SECTIONS, publish_exploration
from wardstar.quality.profiling import estimate_cardinalities, publish_profile
from wardstar.quality.report import publish_quality_report
from wardstar.queries.quality import approx_column_cardinality


def read_output_text(snapshot, name: str) -> str:
    (folder,) = snapshot.folders(name)
    return "".join(path.read_text() for path in sorted(Path(folder).glob("part-*")))


@pytest.mark.parametrize(
    ("rows", "broken", "may_load"),
    [
        (
            make_source_rows(encounters=[make_encounter("E1", 5, 2)], diagnoses=[]),
            ["date_order", "no_primary"],
            True,
        ),
        (make_source_rows(patients=[make_patient("P1")]), ["orphan"], False),
    ],
    ids=["warnings", "stop"],
)
def test_only_blocking_rules_prevent_load(spark, store, rows, broken, may_load):
    report = publish_quality_report(create_table_dfs(spark, rows), [ENCOUNTERS], store)
    assert report.may_load is may_load
    violations_df = store.latest()["quality_report"].filter("violating_rows > 0")
    assert collect_sorted_rows(violations_df, "rule_name", "violating_rows") == [
        (rule, 1) for rule in broken
    ]


def test_json_profile_includes_keys_for_empty_table(spark, store):
    snapshot = publish_profile(
        create_table_dfs(spark, make_source_rows(diagnoses=[])), SOURCE_TABLES, store
    )
    lines = read_output_text(snapshot, "table_profile").splitlines()
    profiles = {profile["table_name"]: profile for profile in map(json.loads, lines)}

    assert profiles["diagnoses"]["row_count"] == 0
    assert profiles["diagnoses"]["primary_key"] == [
        "encounter_id",
        "diagnosis_sequence",
    ]
    assert profiles["diagnoses"]["foreign_keys"] == {
        "encounter_id": "encounters.encounter_id"
    }
    discharge_date_stats = {
        "column_name": "discharge_date",
        "null_count": 1,
        "empty_count": 0,
    }
    assert discharge_date_stats in profiles["encounters"]["columns"]


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = approx_column_cardinality(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert len(estimates) == sum(len(table.fields) for table in SOURCE_TABLES)
    for table, column, non_null_count, estimate in estimates:
        exact_counts = conn.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(exact_non_null, exact_distinct)] = exact_counts.fetchall()
        assert (non_null_count, estimate) == (
            exact_non_null,
            pytest.approx(exact_distinct, rel=0.05, abs=3),
        )


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    tables = create_table_dfs(
        spark, {"facilities": [(1, "", None), (1, "a", None)], "saved_replies": []}
    )
    assert collect_sorted_rows(estimate_cardinalities(tables).drop("table_name")) == [
        ("facility_id", 2, 1),
        ("facility_name", 2, 2),
        ("markdown", 0, 0),
        ("region", 0, 0),
        ("reply_id", 0, 0),
    ]


def test_exploration_report_has_expected_metrics_and_sections(spark, store):
    source_rows = {
        table.name: generate_edge_case_tables()[table.name] for table in SOURCE_TABLES
    }
    snapshot = publish_exploration(create_table_dfs(spark, source_rows), store)
    metrics = dict(collect_sorted_rows(snapshot["findings"], "subject", "figure"))

    patient_ids = [row[1] for row in source_rows["encounters"]]
    matched_count = sum(
        patient_id in {row[0] for row in source_rows["patients"]}
        for patient_id in patient_ids
    )
    assert metrics["diagnoses"] == len(source_rows["diagnoses"])
    assert metrics[
        "encounters.patient_id = patients.patient_id"
    ] == matched_count / len(patient_ids)
    assert metrics["busiest_patient"] == max(map(patient_ids.count, patient_ids))
    assert metrics["open_stays"] == sum(
        row[5] is None for row in source_rows["encounters"]
    )
    headings = [
        line
        for line in read_output_text(snapshot, "report").splitlines()
        if line[:3] == "## "
    ]
    assert headings == [f"## {section}" for section in SECTIONS]

"""Check query results against hand-calculated values for a small example dataset."""

from datetime import date

import pytest

from tests.support import (
    date_from_offset,
    make_diagnosis,
    make_source_rows,
    message,
    make_patient,
    collect_sorted_rows,
    make_encounter,
    write_data_dir,
)
from wardstar.queries.registry import all_queries

QUERIES = all_queries()

SOURCE_ROWS = make_source_rows(
    patients=[
        make_patient("P1"),
        make_patient("P2", date(1950, 1, 1)),
        make_patient("P3", date(1950, 1, 1), mrn="R-P2", zip_code="99999"),
        make_patient("P-UNKNOWN", date(1900, 1, 1)),
    ],
    encounters=[
        # A same-day transfer to the outpatient unit, then a readmission nine days after discharge.
        make_encounter("E1", 0, 4),
        make_encounter("E2", 4, 5, "P1", 2, 21),
        make_encounter("E3", 14, 16),
        # One person registered under two patient IDs.
        make_encounter("E4", 0, 2, "P2"),
        make_encounter("E5", 10, None, "P3", 2, 21),
        # Two unidentified patients sharing the placeholder ID.
        make_encounter("E6", 0, 1, "P-UNKNOWN"),
        make_encounter("E7", 3, 3, "P-UNKNOWN", 2, 21),
        # A discharge before admission, and a duplicated stay with orphaned foreign keys.
        make_encounter("E8", 100, 95, "P2"),
        make_encounter("E9", 20, 21, "P9", 1, 99),
        make_encounter("EA", 20, 21, "P9", 1, 99),
    ],
    diagnoses=[
        make_diagnosis("E1", "A1"),
        make_diagnosis("E1", "B2", 2),
        make_diagnosis("E2", "A1", description="Other"),
        make_diagnosis("E2", "B2", 2, primary=False),
        *(make_diagnosis(f"E{i}", "C3") for i in range(3, 10)),
    ],
    encounter_feed=[
        *[message(1, 0, make_encounter("EB", 20, None, "P2"))] * 2,
        message(2, 1, make_encounter("EC", None, 5, "P" * 21)),
    ],
)

PARAMETERS = {
    "comorbidity_pairs": {"min_count": 2},
    "priority_cohorts": {"min_discharges": 3},
}

EXPECTED = {
    "readmission_flows": [(1, 2, 0, None, None, 1), (2, 1, 1, 1.0, 9.0, 0)],
    "readmission_curve": [
        (1, 1, 4, 0, 0.0),
        (1, 2, 4, 1, 0.25),
        *((1, day, 3, 0, 0.25) for day in range(3, 31)),
        *((2, day, 2, 0, 0.0) for day in range(1, 9)),
        (2, 9, 2, 1, 0.5),
        *((2, day, 1, 0, 0.5) for day in range(10, 31)),
    ],
    "readmissions_across_identities": [
        ("E4", "P2", "P2", date_from_offset(2), date_from_offset(10))
    ],
    "readmission_rule_comparison": [
        (1, 7, 7, 1, 2),
        (1, 30, 7, 1, 3),
        (1, 90, 7, 1, 3),
        (2, 7, 2, 0, 0),
        (2, 30, 2, 1, 1),
        (2, 90, 2, 1, 1),
    ],
    "inpatient_scope": [
        ("E1", "P1", 11, date_from_offset(14), 1),
        ("E3", "P1", 11, None, 0),
        ("E4", "P2", 11, date_from_offset(100), 0),
        ("E6", "P-UNKNOWN", 11, None, 0),
        ("E8", "P2", 11, None, 0),
    ],
    "stale_flag_audit": [("E4", 0, 1, False)],
    "risk_adjusted_readmission": [(1, 5, 1, 1.25, 0.8), (2, 2, 1, 0.75, 4 / 3)],
    "approx_los_percentiles": [
        (11, 5, 2, 4, 4),
        (21, 2, 0, 1, 1),
        (99, 2, 1, 1, 1),
        (None, 9, 1, 4, 4),
    ],
    "comorbidity_pairs": [("A1", "B2", 2, 2, 2, 4.5)],
    "priority_cohorts": [
        ("Self Pay", "35-49", 3, 1, 1 / 3, 1),
        ("Self Pay", "65+", 4, 1, 0.25, 2),
    ],
    "excluded_encounters": [("E9", False, True, True), ("EA", False, True, True)],
    "check_duplicate_stays": [
        ("P9", 1, 99, date_from_offset(20), date_from_offset(21), 2, "E9", "EA")
    ],
    "check_not_null": [("encounter_feed", 2, "admit_date")],
    "check_width": [("encounter_feed", 2, "patient_id", 20, 21)],
    "check_unique": [("encounter_feed", "EB", 2, 1)],
    "check_foreign_keys": [
        ("encounter_feed", "patient_id", "P" * 21, 1),
        ("encounters", "department_id", "99", 2),
        ("encounters", "patient_id", "P9", 2),
    ],
    "check_one_primary": [("E1", 2, 2), ("EA", 0, 0)],
    "check_date_order": [("E8", "discharge_before_admit", 5)],
    "check_accepted_values": [
        ("departments", "bed_count", "0", 1),
        ("patients", "birth_date", "1900-01-01", 1),
    ],
    "check_diagnosis_descriptions": [
        ("A1", "Condition A1", 1, False),
        ("A1", "Other", 1, True),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("example"), SOURCE_ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example, name):
    assert (
        collect_sorted_rows(QUERIES[name](spark, example, **PARAMETERS.get(name, {})))
        == EXPECTED[name]
    )


def test_curve_with_any_rule_counts_readmission_after_transfer(spark, example):
    curve = QUERIES["readmission_curve"](spark, example, rule="any").filter(
        "readmissions > 0"
    )
    assert collect_sorted_rows(curve.drop("cumulative_rate")) == [
        (1, 2, 4, 1),
        (1, 10, 3, 1),
        (2, 9, 2, 1),
    ]


def test_only_patient_id_and_combined_demographics_are_candidate_keys(spark, example):
    candidates = QUERIES["discover_keys"](spark, example).filter(
        "table_name = 'patients'"
    )
    assert collect_sorted_rows(
        candidates, "column_names", "distinct_values", "is_key"
    ) == [
        ("birth_date", 3, False),
        ("birth_date,gender,zip_code", 4, True),
        ("gender", 1, False),
        ("insurance_type", 1, False),
        ("mrn", 3, False),
        ("patient_id", 4, True),
        ("zip_code", 2, False),
    ]


def test_empty_input_returns_grand_total_row(spark, tmp_path):
    empty_data_dir = write_data_dir(tmp_path, {})
    assert collect_sorted_rows(
        QUERIES["approx_distinct_patients"](spark, empty_data_dir)
    ) == [(None, None, 0, 0)]
    assert collect_sorted_rows(
        QUERIES["approx_los_percentiles"](spark, empty_data_dir)
    ) == [(None, 0, None, None, None)]

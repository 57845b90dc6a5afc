from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_diagnosis,
    connect_duckdb,
    create_table_df,
    create_table_dfs,
    make_source_rows,
    make_patient,
    collect_sorted_rows,
    make_encounter,
)
from wardstar.analytics import comorbidity
from wardstar.analytics.audits import sample_for_review
from wardstar.analytics.case_mix import length_of_stay_effects
from wardstar.analytics.identity import cluster_identities
from wardstar.analytics.occupancy import monthly_occupancy
from wardstar.catalog import DIAGNOSES, PATIENTS
from wardstar.operators.stays import SourceStayProvider, filter_discharged
from wardstar.queries.analytics import approx_distinct_patients


def test_occupancy_uses_midnight_census_and_extends_open_stays_to_last_admission(spark):
    encounters = [
        make_encounter("E1", 29, 33),
        make_encounter("E2", 30, None),
        make_encounter("E3", 30, 31),
        make_encounter("E4", 34, 34),
    ]
    tables = create_table_dfs(spark, make_source_rows(encounters=encounters))
    assert collect_sorted_rows(
        monthly_occupancy(tables["encounters"], tables["departments"])
    ) == [
        (11, "2025-01", 4, 3, 1, 4 / 62),
        (11, "2025-02", 6, 2, 0, 6 / 56),
    ]


@pytest.mark.parametrize("min_count", [1, 4])
def test_frequent_code_sets_match_brute_force_with_wide_baskets(
    spark, monkeypatch, min_count
):
    monkeypatch.setattr(comorbidity, "WIDE_BASKET", 3)
    rng = Random(2)
    baskets = [rng.choices("abcdefg", k=rng.randrange(1, 5)) for _ in range(30)]
    baskets += [rng.sample("abcdef", 5) for _ in range(5)]
    rows = [
        make_diagnosis(f"E{i}", code, sequence)
        for i, basket in enumerate(baskets)
        for sequence, code in enumerate(basket)
    ]
    counts = Counter(
        codes
        for basket in baskets
        for size in range(2, 6)
        for codes in combinations(sorted(set(basket)), size)
    )
    actual_df = comorbidity.find_frequent_code_sets(
        create_table_df(spark, DIAGNOSES, rows), min_count, Fraction(0)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        ("|".join(codes), len(codes), count)
        for codes, count in counts.items()
        if count >= min_count
    )


def test_identity_clustering_resolves_long_chain_of_alternating_match_keys(spark):
    patient_ids = Random(3).sample([f"P{i:02d}" for i in range(24)], 24)
    linked_patients = [
        make_patient(patient_id, mrn=f"R{i // 2}", zip_code=f"Z{(i + 1) // 2}")
        for i, patient_id in enumerate(patient_ids)
    ]
    unlinked_patients = [
        make_patient(f"U{i}", mrn="", zip_code="00000") for i in range(2)
    ]
    unlinked_patients += [
        make_patient(f"V{i}", date(1900, 1, 1), mrn="") for i in range(2)
    ]
    assert collect_sorted_rows(
        cluster_identities(
            create_table_df(spark, PATIENTS, linked_patients + unlinked_patients)
        )
    ) == [
        *((patient_id, "P00", 24) for patient_id in sorted(patient_ids)),
        *((row[0], row[0], 1) for row in unlinked_patients),
    ]


def test_length_of_stay_effects_match_dense_ridge_regression(spark):
    stays = SourceStayProvider(create_table_dfs(spark, generate_edge_case_tables()))
    factors = ("facility_id", "department_name", "icd10_code", "age_group")
    rows = filter_discharged(
        stays.select(*factors, "discharge_date", "length_of_stay_days")
    ).collect()
    levels_by_row = [
        {(f, None if row[f] is None else str(row[f])) for f in factors} for row in rows
    ]
    levels = list(set().union(*levels_by_row))
    design = np.array(
        [[level in row_levels for level in levels] for row_levels in levels_by_row],
        dtype=float,
    )
    days = np.array([row.length_of_stay_days for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)), design.T @ (days - days.mean())
    )

    actual = length_of_stay_effects(stays).collect()
    assert len(actual) == len(levels)
    assert {row[:2]: row[2:] for row in actual} == {
        level: (count, pytest.approx(days.mean() + effect, rel=1e-9))
        for level, count, effect in zip(
            levels, design.sum(axis=0), effects, strict=True
        )
    }


def test_length_of_stay_effects_are_empty_without_discharges(spark):
    stays = SourceStayProvider(
        create_table_dfs(
            spark, make_source_rows(encounters=[make_encounter("E1", 0, None)])
        )
    )
    assert collect_sorted_rows(length_of_stay_effects(stays)) == []


def test_approx_distinct_patients_is_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT facility_id, strftime(admit_date, '%Y-%m'), count(*), count(DISTINCT patient_id)
        FROM encounters GROUP BY CUBE (1, 2)
        """)
    assert {
        row[:3]: row[3] for row in approx_distinct_patients(spark, data_dir).collect()
    } == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=3)
        for row in exact_counts.fetchall()
    }


def test_review_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    encounters = [make_encounter(f"E{i:04d}", i * 40, i * 40) for i in range(4000)]
    encounters += [
        make_encounter(f"F{i}", i * 9, end, "P2", 2)
        for i, end in enumerate([1, 10, 19, None])
    ]

    def draw_sample(rows, seed=0):
        stays = SourceStayProvider(
            create_table_dfs(spark, make_source_rows(encounters=rows))
        )
        return collect_sorted_rows(sample_for_review(stays, size=500, seed=seed))

    sample = draw_sample(encounters)
    assert Counter(row[1:] for row in set(sample)) == {(1, 0, 4000): 500, (2, 1, 3): 3}
    assert 200 <= sum(row[0] < "E2000" for row in sample) <= 300
    assert draw_sample(encounters[::-1]) == sample != draw_sample(encounters, seed=1)

import pytest

from tests.support import (
    make_diagnosis,
    create_table_dfs,
    make_source_rows,
    collect_sorted_rows,
    make_encounter,
)
from wardstar.operators.stays import SourceStayProvider
from wardstar.reporting.datasets import rank_readmission_rates
from wardstar.reporting.metrics import (
    METRICS,
    SlicedStayProvider,
    compute_drilldown,
    compute_metrics,
)


def make_source_stays(spark, *encounters, **overrides) -> SourceStayProvider:
    return SourceStayProvider(
        create_table_dfs(spark, make_source_rows(encounters=encounters, **overrides))
    )


@pytest.mark.parametrize(
    ("encounters", "expected"),
    [
        (
            [make_encounter("E1", 0, 4), make_encounter("E2", 10, None)],
            (2, 1, 1, 1.0, 4, 4.0, 2.0),
        ),
        ([make_encounter("E1", 0, None)], (1, 0, 0, None, None, None, None)),
        ([], (0, 0, 0, None, None, None, None)),
    ],
    ids=["one open", "only open", "none"],
)
def test_open_stays_count_only_as_encounters(spark, encounters, expected):
    assert collect_sorted_rows(
        compute_metrics(make_source_stays(spark, *encounters), list(METRICS))
    ) == [expected]


def test_orphan_encounter_is_excluded_from_stays_but_counts_as_readmission(spark):
    stays = make_source_stays(
        spark, make_encounter("E1", 0, 4), make_encounter("E2", 10, 12, facility=9)
    )
    assert collect_sorted_rows(
        compute_metrics(stays, ["encounter_count", "readmission_count_30d"])
    ) == [(1, 1)]


def test_slicing_preserves_readmission_flags_and_can_filter_on_null(spark):
    stays = make_source_stays(
        spark,
        make_encounter("E1", 0, 4),
        make_encounter("E2", 9, 12),
        diagnoses=[make_diagnosis("E2", "B2")],
    )
    uncoded_stays = SlicedStayProvider(
        stays, {"icd10_code": [None], "gender": ["F", "M"]}
    )
    assert collect_sorted_rows(
        compute_metrics(uncoded_stays, ["encounter_count", "readmission_count_30d"])
    ) == [(1, 1)]


@pytest.mark.parametrize(
    ("role", "period"), [("discharge", (2025, 1)), ("admit", (2024, 4))]
)
def test_calendar_attributes_use_selected_date_role(spark, role, period):
    stays = make_source_stays(spark, make_encounter("E1", -2, 4))
    counts_df = compute_metrics(
        stays, ["encounter_count"], ["calendar_year", "calendar_quarter"], role
    )
    assert collect_sorted_rows(counts_df) == [(*period, 1)]


def test_drilldown_distinguishes_null_member_from_subtotal(spark):
    stays = make_source_stays(
        spark, make_encounter("E1", 0, 4), make_encounter("E9", 50, 51)
    )
    hierarchies = {"code": ("icd10_code", "diagnosis_description")}
    assert collect_sorted_rows(
        compute_drilldown(stays, ["total_days"], hierarchies)
    ) == [
        ("code", 0, None, None, 5),
        ("code", 1, "A1", None, 4),
        ("code", 1, None, None, 1),
        ("code", 2, "A1", "Condition A1", 4),
        ("code", 2, None, None, 1),
    ]


def test_equal_rates_share_a_rank(spark):
    diagnoses = [
        make_diagnosis("E1", "A1"),
        make_diagnosis("E2", "B2"),
        make_diagnosis("E3", "C3"),
    ]
    stays = make_source_stays(
        spark,
        make_encounter("E1", 0, 1),
        make_encounter("E2", 5, 6),
        make_encounter("E3", 9, 9),
        diagnoses=diagnoses,
    )
    ranked_df = rank_readmission_rates(stays, min_discharges=1).filter(
        "breakdown = 'diagnosis'"
    )
    assert collect_sorted_rows(ranked_df, "member", "rate_rank") == [
        ("A1", 1),
        ("B2", 1),
        ("C3", 3),
    ]

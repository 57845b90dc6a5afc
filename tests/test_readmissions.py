import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    date_from_offset,
    create_table_df,
    collect_sorted_rows,
    make_encounter,
)
from wardstar.catalog import ENCOUNTERS
from wardstar.operators import skew
from wardstar.operators.episodes import build_readmission_chains, merge_episodes
from wardstar.operators.readmissions import (
    READMISSION_FLAG,
    flag_readmissions,
    flag_returns,
    with_patient_history,
    with_prior_discharge,
)


def stays(spark, *spans):
    return create_table_df(
        spark,
        ENCOUNTERS,
        [make_encounter(f"E{i}", *span) for i, span in enumerate(spans)],
    )


def collect_by_encounter(df, column):
    return [value for _, value in collect_sorted_rows(df, "encounter_id", column)]


@pytest.mark.parametrize(
    ("spans", "next_flags", "any_flags", "return_flags"),
    [
        ([(0, 4), (4, 6)], [0, 0], [0, 0], [0, 0]),
        ([(0, 4), (5, 6)], [1, 0], [1, 0], [0, 1]),
        ([(0, 4), (34, None)], [1, 0], [1, 0], [0, 1]),
        ([(0, 4), (35, 36)], [0, 0], [0, 0], [0, 0]),
        ([(0, None), (5, 6)], [0, 0], [0, 0], [0, 0]),
        ([(0, 4), (4, 6), (20, 22)], [0, 1, 0], [1, 1, 0], [0, 0, 1]),
        ([(0, 10), (3, 5), (15, 16)], [0, 1, 0], [1, 1, 0], [0, 0, 1]),
        ([(5, 2)], [0], [1], [1]),
    ],
    ids=[
        "day 0",
        "day 1",
        "day 30",
        "day 31",
        "open",
        "transfer",
        "overlap",
        "reversed",
    ],
)
def test_readmission_rule_edge_cases(spark, spans, next_flags, any_flags, return_flags):
    encounters_df = stays(spark, *spans)
    assert (
        collect_by_encounter(flag_readmissions(encounters_df, "next"), READMISSION_FLAG)
        == next_flags
    )
    assert (
        collect_by_encounter(flag_readmissions(encounters_df, "any"), READMISSION_FLAG)
        == any_flags
    )
    assert (
        collect_by_encounter(flag_returns(encounters_df), "return_flag") == return_flags
    )


@pytest.mark.parametrize("rule", ["next", "any"])
def test_readmission_window_is_configurable(spark, rule):
    encounters_df = stays(spark, (0, 1), (8, 9), (17, 18))
    assert collect_by_encounter(
        flag_readmissions(encounters_df, rule, days=7), READMISSION_FLAG
    ) == [1, 0, 0]


def test_unknown_rule_raises_value_error(spark):
    with pytest.raises(ValueError, match="nearest"):
        flag_readmissions(stays(spark), "nearest")


@pytest.mark.parametrize(
    "hot_rows", [1, 50, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_both_rules_match_brute_force_across_hot_key_thresholds(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    encounters_df = create_table_df(
        spark, ENCOUNTERS, generate_edge_case_tables()["encounters"]
    )
    rows = collect_sorted_rows(
        encounters_df, "encounter_id", "patient_id", "admit_date", "discharge_date"
    )
    expected_next_admits = []
    expected_first_returns = []
    for encounter_id, patient_id, admit, discharge in rows:
        admissions = [(other[2], other[0]) for other in rows if other[1] == patient_id]
        later_dates = [
            date for date, other in admissions if (date, other) > (admit, encounter_id)
        ]
        dates_in_window = [
            date
            for date, _ in admissions
            if discharge and 1 <= (date - discharge).days <= 30
        ]
        expected_next_admits.append(min(later_dates, default=None))
        expected_first_returns.append(min(dates_in_window, default=None))

    assert (
        collect_by_encounter(
            flag_readmissions(encounters_df, "next"), "next_admit_date"
        )
        == expected_next_admits
    )
    assert (
        collect_by_encounter(
            flag_readmissions(encounters_df, "any"), "first_return_date"
        )
        == expected_first_returns
    )


@pytest.mark.parametrize(
    ("others", "prior"),
    [([], None), ([(0, 18)], 18), ([(0, 9)], 9), ([(-20, -11)], None)],
    ids=["alone", "another on the same day", "an earlier one", "one too early"],
)
def test_prior_discharge_excludes_self_match_when_dates_are_reversed(
    spark, others, prior
):
    result_df = with_prior_discharge(stays(spark, (20, 18), *others))
    assert collect_by_encounter(result_df, "prior_discharge_date")[
        0
    ] == date_from_offset(prior)


def test_patient_history_includes_only_discharges_before_admission(spark):
    history_df = with_patient_history(
        stays(spark, (0, 4), (4, 9), (20, 22), (30, 15), (380, 381))
    )
    assert collect_by_encounter(history_df, "recent_stays") == [0, 0, 2, 3, 1]
    assert collect_by_encounter(history_df, "days_at_home") == [None, None, 11, 8, 358]


def test_encounters_overlapping_long_stay_merge_into_one_episode(spark):
    episodes_df = merge_episodes(
        stays(spark, (0, 20), (2, 3), (10, 11), (20, 21), (22, 23), (5, None))
    )
    assert collect_sorted_rows(episodes_df) == [
        ("P1", date_from_offset(0), date_from_offset(21), 4, 1, 1),
        ("P1", date_from_offset(22), date_from_offset(23), 1, 1, 0),
    ]


def test_readmission_chains_end_at_long_gap_or_open_encounter(spark):
    spans = [(0, 1), (5, 6), (30, 31), (90, 91), (95, None), (99, 100)]
    assert collect_sorted_rows(build_readmission_chains(stays(spark, *spans))) == [
        ("E0", "P1", "E2", date_from_offset(0), date_from_offset(30), 3),
        ("E3", "P1", "E4", date_from_offset(90), date_from_offset(95), 2),
    ]

import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardstar.catalog import FACILITIES
from wardstar.functions.ages import age_at, age_band
from wardstar.functions.dates import DATE_PARTS, date_part, length_of_stay
from wardstar.functions.rules import validation_errors, is_valid_row
from wardstar.functions.text import SPACE, WHITE_SPACE
from wardstar.operators.frames import create_literal_df


@pytest.mark.parametrize(
    ("born", "admitted", "age"),
    [
        (date(2000, 2, 29), date(2025, 2, 28), 24),
        (date(2000, 2, 29), date(2025, 3, 1), 25),
        (date(2000, 2, 29), date(2024, 2, 29), 24),
        (date(2000, 12, 31), date(2001, 1, 1), 0),
        (date(2025, 6, 2), date(2025, 6, 1), -1),
        (None, date(2025, 6, 1), None),
    ],
)
def test_age_counts_completed_years(spark, born, admitted, age):
    df = create_literal_df(
        spark, [(born, admitted)], "birth_date date, admit_date date"
    )
    assert collect_sorted_rows(df.select(age_at())) == [(age,)]


def test_age_bands_have_no_gaps_or_overlaps(spark):
    expected = [
        (-3, "0-17", 1),
        (17, "0-17", 1),
        (18, "18-34", 2),
        (34, "18-34", 2),
        (35, "35-49", 3),
        (49, "35-49", 3),
        (50, "50-64", 4),
        (64, "50-64", 4),
        (65, "65+", 5),
        (None, None, None),
    ]
    ages_df = create_literal_df(spark, [row[:1] for row in expected], "age int")
    assert (
        collect_sorted_rows(
            ages_df.select("age", age_band("age"), age_band("age", as_key=True))
        )
        == expected
    )


def test_length_of_stay_handles_same_day_reversed_and_open_stays(spark):
    stays = [
        (date(2024, 3, 1), end) for end in (date(2024, 3, 1), date(2024, 2, 28), None)
    ]
    df = create_literal_df(spark, stays, "admit_date date, discharge_date date")
    assert collect_sorted_rows(df.select(length_of_stay())) == [(-2,), (0,), (None,)]


def test_date_parts_use_calendar_year_not_week_based_year(spark):
    dates_df = create_literal_df(spark, [(date(2024, 12, 30),)], "day date")
    parts_df = dates_df.select(
        *(date_part("day", name).alias(name) for name in DATE_PARTS)
    )
    assert parts_df.first().asDict() == {
        "date_key": 20241230,
        "date_value": date(2024, 12, 30),
        "calendar_year": 2024,
        "calendar_quarter": 4,
        "month_number": 12,
        "month_name": "December",
        "short_month_name": "Dec",
        "year_month": "2024-12",
        "day_of_month": 30,
    }


def test_whitespace_regex_matches_exactly_the_stripped_characters(spark):
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode) if not 0xD800 <= c <= 0xDFFF
    )
    df = create_literal_df(spark, [(all_chars,)], "text string")
    matches = df.select(F.regexp_extract_all("text", F.lit(SPACE), 0)).first()[0]
    assert "".join(matches) == WHITE_SPACE


def test_validation_counts_code_points_and_reports_every_error(spark):
    df = create_literal_df(
        spark, [(1, "", "\U0001f3e5" * 50), (2, None, " " * 51)], FACILITIES.schema
    )
    assert collect_sorted_rows(
        df.select(
            "facility_id", is_valid_row(FACILITIES), validation_errors(FACILITIES)
        )
    ) == [
        (1, True, []),
        (2, False, ["not_null:facility_name", "too_long:region"]),
    ]


def test_conform_renames_fills_casts_and_orders(spark):
    df = create_literal_df(
        spark, [("x", "Hilltop", "7")], "extra string, name string, facility_id string"
    )
    conformed_df = FACILITIES.conform(
        df, {"facility_name": F.col("name"), "region": F.lit(5)}
    )
    assert conformed_df.columns == FACILITIES.columns
    assert collect_sorted_rows(conformed_df) == [(7, "Hilltop", "5")]

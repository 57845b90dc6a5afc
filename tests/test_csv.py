import csv
from datetime import date
from random import Random

import pytest

from tests.support import (
    make_csv_records,
    csv_record,
    create_table_df,
    collect_sorted_rows,
    settings,
    stopped_at,
)
from wardstar.catalog import DIAGNOSES, ENCOUNTERS, EXPORT_RECORDS, FACILITIES
from wardstar.plans.csv_ingest import append_exports, convert_exports, scan_table
from wardstar.sources import csv_files
from wardstar.sources.exports import Exports
from wardstar.sources.store import Draft


def make_special_character_rows(count: int) -> list[tuple]:
    """Generate synthetic rows containing characters that need CSV quoting or escaping."""
    rng = Random(1)
    fragments = ["a", ",", '"', '""', "\n", "\r\n", "\\", " ", "é", "NULL", "#"]
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in FACILITIES.columns
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_files_round_trip_when_split_across_partitions(spark, tmp_path, quoting):
    rows = make_special_character_rows(600)
    (tmp_path / "facilities").mkdir()
    for file_name, file_rows, column_step, encoding, line_ending in [
        ("facilities.csv", rows[:300], 1, "utf-8-sig", "\r\n"),
        ("facilities/more.csv", rows[300:], -1, "utf-8", "\n"),
    ]:
        records = [
            csv_record(row[::column_step], quoting)
            for row in [FACILITIES.columns, *file_rows]
        ]
        (tmp_path / file_name).write_text(
            line_ending.join(records), encoding, newline=""
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        records = csv_files.read_export(spark, str(tmp_path), export_no=4)
    actual = collect_sorted_rows(
        Exports(records).text_rows(FACILITIES), "export_no", *FACILITIES.columns
    )
    assert actual == sorted((4, *row) for row in rows)


def test_embedded_quotes_and_long_values_match_python_csv_reader(spark, tmp_path):
    """The edge-case values are synthetic test data."""
    rng = Random(2)
    values = [
        '5" Hill',
        'a""b"',
        '"x\n5"" Dale,\n"',
        '"\n,"',
        '""',
        "plain",
        '"a,b"',
        '",\n""\n"',
    ]
    records = [",".join(rng.choices(values, k=3)) for _ in range(400)]
    records[200] = '1,"' + "\n" * 10_001 + '",North'
    text = "\n".join([",".join(FACILITIES.columns), *records])
    (tmp_path / "facilities.csv").write_text(text)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        actual_df = Exports(csv_files.read_export(spark, str(tmp_path))).text_rows(
            FACILITIES
        )
    _, *expected = map(tuple, csv.reader(text.splitlines(keepends=True)))
    assert collect_sorted_rows(actual_df, *FACILITIES.columns) == sorted(expected)


def test_unclosed_quote_raises_instead_of_merging_records(spark, tmp_path):
    """The file is synthetic and intentionally malformed."""
    (tmp_path / "facilities.csv").write_text(
        'facility_id,facility_name\n1,"never closed\n2,B\n'
    )
    with pytest.raises(ValueError, match="line 2 of facilities.csv"):
        csv_files.read_export(spark, str(tmp_path))


def test_scan_distinguishes_empty_from_missing_and_reports_rejected_files(spark, store):
    records = [
        *make_csv_records(
            1,
            "facilities",
            ["region,facility_id,facility_name", ',""', "", "N,1,A,more"],
        ),
        *make_csv_records(1, "facilities", ["facility_id,Region", "2,S"], file_id=2),
        (1, "facilities", 3, 5, "3,No header,W"),
    ]
    actual_df = scan_table(
        create_table_df(spark, EXPORT_RECORDS, records), FACILITIES, store
    )
    assert collect_sorted_rows(actual_df, *FACILITIES.columns) == [
        ("", None, ""),
        ("1", "A", "N"),
    ]
    assert collect_sorted_rows(
        store.latest()["refused_files"], "file_id", "missing_columns"
    ) == [
        (2, ["facility_name", "region"]),
        (3, FACILITIES.columns),
    ]


def test_conversion_casts_valid_rows_and_quarantines_invalid_rows(spark, store):
    lines = [
        ",".join(ENCOUNTERS.columns),
        "E1,P1, +01 ,11,2024-02-29,,,",
        "E2,P1,x,11,2025-02-29,,a,b",
    ]
    tables = convert_exports(
        create_table_df(
            spark, EXPORT_RECORDS, make_csv_records(1, "encounters", lines)
        ),
        store,
    )
    assert collect_sorted_rows(tables["encounters"], *ENCOUNTERS.columns) == [
        ("E1", "P1", 1, 11, date(2024, 2, 29), None, "", "")
    ]
    (quarantined_row,) = tables["quarantine"].collect()
    assert (quarantined_row.record_no, quarantined_row.raw_values["encounter_id"]) == (
        2,
        "E2",
    )
    assert quarantined_row.bad_fields == [
        ("facility_id", "x", "bad_integer"),
        ("admit_date", "2025-02-29", "bad_date"),
    ]


def test_append_resumes_after_crash_and_records_counts_per_export(spark, store):
    header = ",".join(DIAGNOSES.columns)
    records = [
        *make_csv_records(
            1, "diagnoses", [header, "E1,1,A1,,2", "E1,1,A1,,2", "E1,one,A1,,1"]
        ),
        *make_csv_records(2, "diagnoses", [header]),
        *make_csv_records(3, "diagnoses", [header, "E2,1,B2,,0"]),
    ]
    records_df = create_table_df(spark, EXPORT_RECORDS, records)
    with stopped_at(Draft, "publish", lambda draft: draft.row_count("diagnoses") == 3):
        append_exports(records_df, DIAGNOSES, store)
    committed_folders = store.latest().folders("diagnoses")

    tables = append_exports(records_df, DIAGNOSES, store)
    assert collect_sorted_rows(tables["diagnoses"], "export_no", "is_primary") == [
        (1, True),
        (1, True),
        (3, False),
    ]
    assert tables.folders("diagnoses")[:-1] == committed_folders
    assert tables.notes["batches"]["diagnoses"] == {
        "1": {"appended": 2, "left_out": 1},
        "2": {"appended": 0, "left_out": 0},
        "3": {"appended": 1, "left_out": 0},
    }


def test_append_ingests_late_and_corrected_files_and_skips_unchanged_files(
    spark, store
):
    def append_files(*lines: str):
        header = ",".join(DIAGNOSES.columns)
        files = (
            make_csv_records(1, "diagnoses", [header, line], file_id)
            for file_id, line in enumerate(lines)
        )
        records_df = create_table_df(
            spark, EXPORT_RECORDS, [record for file in files for record in file]
        )
        return append_exports(records_df, DIAGNOSES, store)

    initial_snapshot = append_files("E1,1,A1,,1", "E2,x,A1,,1")
    late_snapshot = append_files("E1,1,A1,,1", "E2,x,A1,,1", "E3,1,C3,,1")
    assert collect_sorted_rows(late_snapshot["diagnoses"], "encounter_id") == [
        ("E1",),
        ("E3",),
    ]
    assert late_snapshot.folders("diagnoses")[:1] == initial_snapshot.folders(
        "diagnoses"
    )

    corrected_snapshot = append_files("E1,1,Z9,,1", "E2,1,A1,,1", "E3,1,C3,,1")
    assert collect_sorted_rows(corrected_snapshot["diagnoses"], "icd10_code") == [
        ("A1",),
        ("C3",),
        ("Z9",),
    ]
    assert corrected_snapshot.notes["batches"]["diagnoses"] == {
        "1": {"appended": 3, "left_out": 0}
    }
    assert append_files("E1,1,Z9,,1").version == corrected_snapshot.version

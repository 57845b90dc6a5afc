"""Small randomized input tables with many ties, nulls, duplicates and constraint violations.

All data is synthetic, including the corrupted payloads, the agent replies and the forbidden SQL,
which is never executed.
"""

import csv
import json
from datetime import date
from random import Random

from tests.support import (
    make_csv_records,
    csv_record,
    date_from_offset,
    make_export_records,
    make_source_rows,
    message,
    make_patient,
    make_encounter,
)
from wardstar.catalog import SOURCE_TABLES

PATIENT_IDS = ["P0000000001", "p0000000001", "", *(f"P{i}" for i in range(14))]
CODES = ["A1", "a1", "A1 ", "B2", "C3", "D4", "", "\uff21", "\U0001f3e5"]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1960, 2, 29),
    date(1975, 3, 1),
    date(1990, 2, 10),
    date(2007, 2, 28),
    date(2110, 5, 5),
]
FACILITIES = [
    (1, "Hilltop", "North"),
    (2, "Hilltop", "South"),
    (3, 'hilltop, "B"', ""),
    (4, "", ""),
]
DEPARTMENTS = [
    (11, 1, "Heart Care", "Inpatient", 2),
    (12, 1, "Heart Care ", "inpatient", 0),
    (21, 2, "Adult Medicine", "Inpatient", -1),
    (22, 2, "Heart Care", "Observation", 2**31 - 1),
    (91, 9, "", "Inpatient", 500),
]

SQL_FRAGMENTS = [
    *(
        "SELECT 1",
        "select",
        "selected",
        ";",
        ";;",
        "\n",
        "\r\n",
        " ",
        "\xa0",
        "é",
        "_",
        "'",
    ),
    *("\nGO\n", "\n\tgo \r\n", "\nGO 2\n", "\rGO\r", "GO", "\u2028GO\u2028"),
    *("/*", "*/", "/* note */", "--", "-- note\n", "-/**/-"),
    *(
        " DELETE FROM t ",
        " delete\nfrom t",
        " WHERE x ",
        " nowhere ",
        " DROP\u3000TABLE t ",
    ),
    *(" truncate table t", " EXEC p ", " executed ", " xp_cmdshell ", " sp_configure "),
    *(
        " ALTER  LOGIN x ",
        " drop database d ",
        " USE [master] ",
        " use masters ",
        " USE[msdb] ",
    ),
]
MARKDOWN_FRAGMENTS = [
    *(
        "\n## DDL\n",
        "\n##\tDDL \r\n",
        "\n## ddl\n",
        "\n### DDL\n",
        "\n ## DDL\n",
        "\n##DDL\n",
    ),
    *(
        "\n## \n",
        "\n##\nDDL\n",
        "\r## Notes\n",
        "\n##\xa0Notes\u3000\n",
        "\n## Validation Queries",
    ),
    *("```sql\nSELECT 2;\n```", "```SQL \n```", "```sqlite x```", "```sql", "```"),
    *("text\x85", "\n"),
]
MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "[]", "7", '"text"', "{", "{}", " {} ", "{} {}", "{}]"),
    "{'output': []}",
    '{"output": null}',
    '{"output": {"content": [{"text": "in an object"}]}}',
    '{"output": [{"content": "a string"}, 3, null, [{"content": [{"text": "nested"}]}]]}',
    '{"output": ["{\\"content\\": [{\\"text\\": \\"quoted\\"}]}"]}',
    '{"Output": [{"content": [{"text": "other case"}]}]}',
    '{"output": [{"content": [{"Text": "other case"}, {"text": "7"}, {"text": "true"}]}]}',
    '{"output": [{"content": [{"text": "then more"}]}]} and more',
    '{"output": [{"content": [{"text": "cut off"}]}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    encounter_ids = [f"E{i}" for i in range(260)]
    feed_ids = [*encounter_ids[:25], *(f"N{i}" for i in range(15))]
    payloads = [*MALFORMED_PAYLOADS, *(_random_payload(rng) for _ in range(100))]
    return {
        "facilities": FACILITIES,
        "departments": DEPARTMENTS,
        "patients": [
            _random_patient(rng, patient_id) for patient_id in PATIENT_IDS[:-3]
        ],
        "encounters": [
            _random_encounter(rng, encounter_id) for encounter_id in encounter_ids
        ],
        "diagnoses": [
            _random_diagnosis(rng, encounter_id, sequence)
            for encounter_id in [*encounter_ids, "N1", "nobody's"]
            for sequence in rng.sample(range(-1, 12), rng.randrange(7))
        ],
        "patient_feed": _random_feed(
            rng, 25, lambda: _random_patient(rng, rng.choice(PATIENT_IDS))
        ),
        "encounter_feed": _random_feed(
            rng, 140, lambda: _random_encounter(rng, rng.choice(feed_ids))
        ),
        "diagnosis_feed": _random_feed(
            rng,
            140,
            lambda: _random_diagnosis(rng, rng.choice(feed_ids), rng.randrange(3)),
        ),
        "export_records": _random_exports(rng),
        "agent_payloads": [
            (i, text, *_random_approval(rng)) for i, text in enumerate(payloads)
        ],
        "saved_replies": list(
            enumerate([None, "", "## A", *(_random_reply(rng) for _ in range(200))])
        ),
        "sql_scripts": [
            (i, script, *_random_approval(rng))
            for i, script in enumerate(
                [None, "", *(_random_sql(rng) for _ in range(400))]
            )
        ],
    }


def _random_patient(rng: Random, patient_id: str) -> tuple:
    return (
        patient_id,
        rng.choice(["", " ", *(f"R{i}" for i in range(12))]),
        rng.choice(BIRTH_DATES),
        rng.choice(["F", "F", "F", "f", "", "\U0001f3e5"]),
        rng.choice(["Senior Public", "Senior Public", "Self Pay", "self pay ", ""]),
        rng.choice(["", "00000", "01234", "01234"]),
    )


def _random_encounter(rng: Random, encounter_id: str) -> tuple:
    admit_offset = rng.choice([rng.randrange(-60, 400), rng.randrange(50, 62)])
    stay_days = rng.choice([None, -31, -30, -2, 0, 0, 1, 2, 3, 5, 8, 70])
    return (
        encounter_id,
        rng.choice([PATIENT_IDS[0], rng.choice(PATIENT_IDS), rng.choice(PATIENT_IDS)]),
        rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 3, 9]),
        rng.choice([11, 11, 11, 11, 12, 21, 21, 22, 91, 99]),
        date_from_offset(admit_offset),
        None if stay_days is None else date_from_offset(admit_offset + stay_days),
        rng.choice(["Emergent", "emergent", "", " Trauma "]),
        rng.choice(["Home", "", 'Other, see "notes"\n', "é" * 50]),
    )


def _random_diagnosis(rng: Random, encounter_id: str, sequence: int) -> tuple:
    description = rng.choice(["Ache", "ache", "Ache ", "", "\uff21", "\U0001f3e5"])
    return (encounter_id, sequence, rng.choice(CODES), description, rng.random() < 0.4)


def _random_feed(rng: Random, count: int, make_row) -> list[tuple]:
    messages = []
    for message_id in rng.sample(range(1000), count):
        row = list(make_row())
        for index in rng.sample(range(len(row)), rng.choice([0, 0, 0, 0, 0, 1, 2])):
            make_too_long = isinstance(row[index], str) and rng.random() < 0.5
            row[index] = row[index] + " " * 201 if make_too_long else None
        hour_offset = rng.choice([0, 1, 336, 337, 672, rng.randrange(2000)])
        messages.append(
            message(
                message_id, hour_offset, tuple(row), rng.choice([-1, 0, 24, 25, 900])
            )
        )
    messages += rng.choices(messages, k=count // 4)
    rng.shuffle(messages)
    return messages


def _random_exports(rng: Random) -> list[tuple]:
    """Build exports covering every validation error, plus valid ones with irregular layouts."""
    valid_rows = make_source_rows(
        facilities=[(1, 'Hill,top "A"\\', "NULL"), (2, " River\nside ", "")]
    )
    numbers = [
        "",
        " ",
        " +7 ",
        "-0",
        "1.0",
        "1e2",
        "\t1",
        "\u0663",
        "2147483648",
        "-2147483648",
    ]
    dates = [
        "",
        "2025",
        "2025-1-01",
        "2025-02-30",
        " 2025-01-01",
        "0000-01-01",
        "2025-01-01\n",
    ]
    invalid_rows = make_source_rows(
        diagnoses=[("E1", number, "A1", "", number) for number in numbers]
        + [("E1", 1), ("",)],
        encounters=[("E1", "P1", 1, 11, text, text, "", "") for text in dates],
    )
    return [
        *make_export_records(1, invalid_rows),
        *_export_with_irregular_layouts(rng, 2, valid_rows),
        *make_export_records(
            3,
            make_source_rows(
                patients=[
                    make_patient("P1", zip_code="0123456789 "),
                    make_patient("P2"),
                ]
            ),
        ),
        *make_export_records(
            4, {name: rows for name, rows in valid_rows.items() if name != "patients"}
        ),
        *make_export_records(
            5,
            make_source_rows(
                facilities=[(1, "A", ""), (" +01", "B", ""), (2, "C", "")]
            ),
        ),
        *make_export_records(6, make_source_rows(encounters=[], diagnoses=[])),
        *_export_with_irregular_layouts(rng, 7, valid_rows),
        *make_csv_records(7, "notes", ["anything", "at, all"]),
        *make_export_records(
            8,
            make_source_rows(
                encounters=[make_encounter(f"E{i}", 0, 1, "p1") for i in (1, 2, 3)]
            ),
        ),
        *make_export_records(9, valid_rows),
        (9, "encounters", 2, 1, "a file without a header"),
        *make_export_records(10, valid_rows),
        *make_csv_records(
            10, "diagnoses", ["encounter_id,Diagnosis_Sequence", "E1,1"], file_id=2
        ),
        *make_csv_records(11, "notes", ["nothing else"]),
    ]


def _export_with_irregular_layouts(
    rng: Random, export_no: int, rows_by_table: dict
) -> list[tuple]:
    """Build one file per row, with shuffled, duplicate and extra columns and an empty record."""
    records = []
    for table in SOURCE_TABLES:
        for file_id, row in enumerate(rows_by_table[table.name]):
            fields = rng.sample(list(zip(table.columns, row, strict=True)), len(row))
            names, values = zip(
                (fields[-1][0], "overruled"), ("note", "a\n,b"), *fields, strict=True
            )
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            header = rng.choice(["", "\ufeff"]) + csv_record(names, quoting)
            lines = [header, "", csv_record([*values, "surplus"], quoting)]
            records += make_csv_records(export_no, table.name, lines, file_id)
    return records


def _random_approval(rng: Random) -> tuple:
    environment = rng.choice(["dev", "dev", "DEV", "dev ", "dev\n", "prod", "", None])
    return environment, rng.choice(["Kim", "Kim", "Kim", " ", "", None])


def _random_sql(rng: Random) -> str:
    return "".join(rng.choices(SQL_FRAGMENTS, k=rng.randrange(12)))


def _random_reply(rng: Random) -> str:
    headings = rng.sample(["DDL", "Transformation SQL", "Validation Queries"], 3)
    parts = [f"\n## {heading}\n```sql\n{_random_sql(rng)}\n```" for heading in headings]
    for fragment in rng.choices(MARKDOWN_FRAGMENTS, k=rng.randrange(6)):
        parts.insert(rng.randrange(len(parts) + 1), fragment)
    return "".join(parts[rng.choice([0, 0, 0, 1, 3]) :]).removeprefix("\n")


def _random_payload(rng: Random) -> str:
    texts = [
        _random_reply(rng),
        " \u3000",
        None,
        7,
        True,
        ["listed"],
        {"text": "nested"},
        "\xa0Done.",
    ]
    content = [*({"text": text} for text in rng.sample(texts, 7)), "bare", None]
    output = [{"content": content[:4]}, {"type": "reasoning"}, {"content": content[4:]}]
    return json.dumps({"output": output}, ensure_ascii=rng.random() < 0.5)

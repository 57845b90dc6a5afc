"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
    sha256,
    count_rows,
    write_corpus,
)
from wardstar.llm import queries
from wardstar.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    scan_personal_data,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(str(list(luhn_terms)))) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "a@b.c",
    "_",
    "@",
    ".",
    "1.2",
    "256",
    "0001",
    "+1",
    "4111 1111 1111 1111",
    "-",
    " ",
    "(",
    ")",
    "\n",
    "é",
    "٣",
    ":",
]


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_values(text: str) -> list[tuple]:
    return [
        (span.kind, text[span.start : span.end])
        for span in sorted(find_personal_data(text))
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    actual = [span[:3] for span in find_personal_data(text) if span.base]
    assert sorted(actual) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 today",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83 WEST 1234 5698 7654 32 today", []),
        ("4111-1111-1111-1112", []),
        ("Amex 3782 822463 10005", [("other_card", "3782 822463 10005")]),
        ("card 4111 1111 1111 1111 12/30", [("other_card", "4111 1111 1111 1111")]),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN 000-45-6789", []),
        ("part 123-45-6789", []),
        ("Call (202) 555-0143.", [("local_phone", "(202) 555-0143")]),
        ("Call +1 (202) 555-0143.", [("phone", "+1 (202) 555-0143")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ],
)
def test_validates_matches_by_checksum_and_context(text, expected):
    assert find_pii_values(text) == expected


def test_context_adjusts_score_without_removing_base_spans():
    texts = ("version 192.0.2.1", "see 192.0.2.1", "server 192.0.2.1")
    assert [span.score for text in texts for span in find_personal_data(text)] == [
        0.3,
        0.6,
        0.9,
    ]


def test_detects_pii_after_long_character_runs():
    text = f"{'a' * 300_000} {'1' * 300_000}.1.1.1 +1{'.' * 300_000} x@example.org"
    assert find_pii_values(text) == [("email", "x@example.org")]


ROWS = [
    (1, "\U0001f600 +1 202 555 0143, 192.0.2.1,\nx@example.org, 4111111111111111."),
    (2, "IBAN GB82WEST12345698765432"),
    *EDGE_CASE_ROWS,
]


def test_only_personal_data_is_redacted(spark):
    results = collect_checked_results(
        scan_personal_data(create_documents_df(spark, ROWS, "redacted_text")), ROWS
    )
    assert {
        row.doc_id: row.redacted_text
        for row in results
        if row.redacted_text != row.text
    } == {
        1: "\U0001f600 [PHONE], [IP],\n[EMAIL], [CARD].",
        2: "IBAN [IBAN]",
    }


def test_report_contains_counts_hashes_and_spans(spark, tmp_path):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = Counter(kind for *_, kind in spans)
        base_spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        all_spans = "iban:5:27" if doc_id == 2 else base_spans
        return (
            doc_id,
            *(counts[kind] for kind in BASE_KINDS),
            sha256(base_spans),
            all_spans,
        )

    report_df = queries.personal_data_report(spark, write_corpus(tmp_path, ROWS))
    assert count_rows(report_df) == Counter(build_expected_row(*row) for row in ROWS)

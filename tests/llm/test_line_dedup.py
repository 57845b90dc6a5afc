import re
from collections import Counter
from random import Random

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    rank,
    collect_checked_results,
    sha256,
    count_rows,
    write_corpus,
)
from tests.support import settings
from wardstar.llm import queries
from wardstar.llm.line_dedup import deduplicated_text, mark_repeated_lines


def normalise_line(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def reference_dedup(rows) -> Counter:
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalise_line(line), doc_id)

    def build_expected_row(doc_id, text):
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalise_line(line)) < 10
            or first_doc_ids[normalise_line(line)] == doc_id
        ]
        return (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            sha256("\n".join(kept_lines)),
        )

    return Counter(build_expected_row(*row) for row in rows)


def test_dedup_matches_brute_force_when_hot_line_spans_range_partitions(
    spark, tmp_path
):
    rng = Random(1)
    lines = ["the line that all share"] * 12 + [f"line number {i}" for i in range(8)]
    lines += [
        " THE line that all share\r",
        "123456789",
        "1234567890",
        "É" * 10,
        "é" * 10,
        "",
    ]
    doc_ids = rng.sample(range(-500, 500), 150)
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in doc_ids
    ]
    rows += [*EDGE_CASE_ROWS, (7, EDGE_CASE_ROWS[-1][1][5000:90_000])]
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        full_results = count_rows(
            queries.repeated_lines(spark, write_corpus(tmp_path, rows)), 4
        )
        subset_results = count_rows(
            queries.repeated_lines(spark, write_corpus(tmp_path, rows[:150])), 4
        )
    assert full_results == reference_dedup(rows)
    assert subset_results == reference_dedup(rows[:150])


def test_keep_bitmap_run_length_encodes_kept_lines(spark):
    shared_line = "a line that is shared"
    rows = [
        (1, f"{shared_line}\n{shared_line}"),
        (2, f"a\nb\n{shared_line}\n{shared_line}\nc"),
        (3, shared_line),
        (4, None),
    ]
    marked_df = mark_repeated_lines(
        create_documents_df(spark, rows, "n_lines", "keep_bitmap")
    )
    results = sorted(
        collect_checked_results(marked_df.withColumn("kept", deduplicated_text()), rows)
    )
    assert [(row.n_dropped, row.keep_bitmap, row.kept) for row in results] == [
        (0, [(0, 2)], rows[0][1]),
        (2, [(0, 2), (4, 1)], "a\nb\nc"),
        (1, [], ""),
        (0, [(0, 1)], ""),
    ]

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    rank,
    collect_checked_results,
    split,
    sliding_windows,
    words,
)
from wardstar.llm import repeats
from wardstar.llm.repeats import remove_repeated_passages


def positions_to_spans(positions: set[int]) -> list[tuple]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def reference_spans(rows, width: int) -> tuple[dict, dict]:
    """Return repeated and removed word positions per distinct row by indexing every n-gram."""
    ngram_index = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: rank(row[0])):
        for start, ngram in enumerate(sliding_windows(split(row[1]), width)):
            ngram_index[ngram].append((row, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        entries for entries in ngram_index.values() if len(entries) > 1
    ):
        for i, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + width))
            removed[row].update(range(start, start + width) if i else ())
    return repeated, removed


def assert_equals_brute_force(spark, rows, width: int) -> None:
    repeated, removed = reference_spans(rows, width)
    docs = create_documents_df(spark, rows, "removed_spans")
    for row in collect_checked_results(remove_repeated_passages(docs, width), rows):
        removed_positions = removed[row.doc_id, row.text]
        assert row.repeated_spans == positions_to_spans(repeated[row.doc_id, row.text])
        assert row.removed_spans == positions_to_spans(removed_positions)
        kept_words = [
            word for i, word in enumerate(split(row.text)) if i not in removed_positions
        ]
        assert split(row.deduplicated_text) == kept_words
        assert removed_positions or row.deduplicated_text == row.text
    assert any(removed.values())


def test_passages_near_min_length_match_brute_force(spark):
    rng = Random(1)
    source = words(rng, 400)

    def generate_text_with_excerpt() -> str:
        start = rng.randrange(330)
        length = rng.choice([30, 45, 49, 50, 51, 70])
        padding = [words(rng, rng.randrange(20)) for _ in range(2)]
        return rng.choice(" \n").join(
            padding[0] + source[start : start + length] + padding[1]
        )

    rows = [(i, generate_text_with_excerpt()) for i in range(120)]
    rows += [
        (200, "again " * 120),
        (201, " ".join(words(rng, 60) * 2)),
        (202, LONG_TEXT[-900:]),
    ]
    assert_equals_brute_force(spark, rows + EDGE_CASE_ROWS, 50)


@pytest.mark.parametrize(("width", "part_suffixes"), [(9, 4), (12, 1024), (2, 50)])
def test_skewed_prefixes_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, width, part_suffixes
):
    monkeypatch.setattr(repeats, "PART_SUFFIXES", part_suffixes)
    rng = Random(width)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(30)))) for i in range(60)]
    rows += [
        (i, " ".join("abbabaabbaababba"))
        for i in range(-10, 90, 3)
        if i not in range(60)
    ]
    assert_equals_brute_force(spark, rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "  x\ta\nb  c \ny z\n")]
    results = sorted(
        remove_repeated_passages(create_documents_df(spark, rows), 3).collect()
    )
    assert [row.deduplicated_text for row in results] == ["a b c", "  x\ty z\n"]

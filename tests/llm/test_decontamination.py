"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
    sliding_windows,
    words,
)
from wardstar.llm import decontamination
from wardstar.llm.decontamination import mark_contamination
from wardstar.llm.tiling import greedy_tiles
from wardstar.operators.frames import create_literal_df


def reference_tiles(pattern, text, min_length) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(i, j):
        length = 0
        while (
            pattern[i + length] is not None and pattern[i + length] == text[j + length]
        ):
            length += 1
        return length

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        )
        pattern_pos, text_pos, length = max(matches, key=lambda match: match[2])
        if length < min_length:
            return sorted(tiles)
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_length):
    assert sorted(greedy_tiles(pattern, text, min_length)) == reference_tiles(
        pattern, text, min_length
    )


def test_flags_whole_and_reordered_items_but_not_short_fragments(spark):
    rng = Random(1)
    item, other_item = words(rng, 30), words(rng, 20)
    reordered = item[20:] + words(rng, 50) + item[10:20] + ["and"] + item[:10]
    rows = [
        (1, "“" + ", ".join(item).upper() + "”"),
        (2, " ".join(reordered)),
        (2, " ".join(reordered)),
        (3, " ".join(item[:18])),
        (4, " ".join(item[:17] * 5)),
        (5, " ".join(reversed(item))),
        (None, " ".join(other_item)),
        (6, f"{LONG_TEXT} {' '.join(item)}"),
        *EDGE_CASE_ROWS,
    ]
    items = [(7, " ".join(item))] * 2
    items += [(None, " ".join(other_item)), (8, None), (9, " ".join(item[:3]))]
    marked_df = mark_contamination(
        create_documents_df(spark, rows, "leaks"), create_benchmark_df(spark, items)
    )
    results = collect_checked_results(marked_df, rows)
    assert all(row.contaminated == bool(row.leaks) for row in results)
    assert {row.doc_id: row.leaks for row in results if row.leaks} == {
        1: [(1, 7, [(0, 0, 30)])],
        2: [(1, 7, [(0, 71, 10), (10, 60, 10), (20, 0, 10)])],
        3: [(0.6, 7, [(0, 0, 18)])],
        None: [(1, None, [(0, 0, 20)])],
        6: [(1, 7, [(0, 160_000, 30)])],
    }


def test_leaks_match_brute_force_with_shared_template_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 2)
    rng = Random(2)
    template = words(rng, 10)
    items = [template + words(rng, rng.choice([2, 8, 14])) for _ in range(14)]

    def sample_fragment():
        item = rng.choice(items)
        return rng.choice(
            [template, item[10:], item[rng.randrange(12) :], words(rng, 3)]
        )

    rows = [
        (i, " ".join(word for _ in range(3) for word in sample_fragment()))
        for i in range(50)
    ]
    benchmark_df = create_benchmark_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    results = collect_checked_results(
        mark_contamination(create_documents_df(spark, rows), benchmark_df), rows
    )
    for row in results:
        tokens = re.findall(r"\w+", row.text)
        expected = []
        for item_id, item in enumerate(items):
            shares_ngram = set(sliding_windows(item, 4)) & set(
                sliding_windows(tokens, 4)
            )
            tiles = reference_tiles(item, tokens, 4) if shares_ngram else []
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.6:
                expected.append((coverage, item_id, tiles))
        assert row.leaks == sorted(expected, reverse=True)
    assert 5 < sum(row.contaminated for row in results) < 50

from collections import Counter
from itertools import combinations
from random import Random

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
from wardstar.llm import chosen_path, near_duplicates
from wardstar.llm.near_duplicates import drop_near_duplicates, jaccard_join


def reference_jaccard_join(rows, threshold: float = 0.8) -> list[tuple]:
    """Return each row's id, text, cluster id and link count by comparing all pairs."""
    tokenized = [split((text or "").lower()) for _, text in rows]
    shingles = [
        set(sliding_windows(tokens, 5) or [tuple(tokens)]) for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold:
            link_counts.update((i, j))
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    return [
        (
            *row,
            min((rows[member][0] for member in clusters[i]), key=rank),
            link_counts[i],
        )
        for i, row in enumerate(rows)
    ]


def assert_equals_brute_force(spark, rows) -> None:
    results = collect_checked_results(
        jaccard_join(create_documents_df(spark, rows, "class_id", "n_links")), rows
    )
    actual = Counter(
        (row.doc_id, row.text, row.class_id, row.n_links) for row in results
    )
    assert actual == Counter(reference_jaccard_join(rows))


def apply_random_edits(rng: Random, source: list[str], n_edits: int) -> str:
    edited = list(source)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = words(rng, 1)[0]
    return " ".join(edited)


def assign_random_ids(rng: Random, texts: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def test_near_threshold_and_transitive_links_match_brute_force(spark):
    rng = Random(1)
    texts = []
    for source in (words(rng, 104) for _ in range(25)):
        # Jaccard similarity to the first text: exactly 0.8 for the second, just under for the third.
        texts += [
            " ".join(source),
            " ".join(source[:84]).upper(),
            " ".join(source[21:]),
        ]
        texts += [apply_random_edits(rng, source, rng.randrange(4)) for _ in range(2)]
    chain = words(rng, 200)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 8)]
    texts += ["one two", "One  two", "two one", LONG_TEXT[50_000:]]
    assert_equals_brute_force(spark, assign_random_ids(rng, texts) + EDGE_CASE_ROWS)


def test_large_clusters_match_brute_force_with_deep_splits_and_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", 6)
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    rng = Random(2)
    source, passage = words(rng, 120), words(rng, 60)
    texts = [apply_random_edits(rng, source, rng.randrange(4)) for _ in range(90)]
    texts += [" ".join(passage + words(rng, rng.randrange(2, 40))) for _ in range(90)]
    assert_equals_brute_force(spark, assign_random_ids(rng, texts))


def test_cliques_with_peripheral_and_bridging_texts_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    rng = Random(4)
    source, passage = words(rng, 230), words(rng, 60)
    texts = [apply_random_edits(rng, source[:204], rng.randrange(6)) for _ in range(90)]
    texts += [
        apply_random_edits(rng, source[16:220], rng.randrange(3)) for _ in range(60)
    ]
    texts += [" ".join(source[n_trimmed:204]) for n_trimmed in range(17, 24)]
    texts += [" ".join(source[: 204 - n_trimmed]) for n_trimmed in range(17, 24)]
    texts += [" ".join(passage + words(rng, rng.randrange(2, 40))) for _ in range(60)]
    assert_equals_brute_force(
        spark, assign_random_ids(rng, texts) + EDGE_CASE_ROWS[:-1]
    )


def test_large_clique_is_linked_without_tile_comparisons(spark, monkeypatch):
    def assert_no_tiles(batches, *_):
        assert not any(map(len, batches))
        return iter(())

    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 20)
    monkeypatch.setattr(near_duplicates, "_compare_tiles", assert_no_tiles)
    base_text = " ".join(words(Random(5), 100))
    rows = [(i, f"{base_text} {i % 150}") for i in range(200)]
    results = collect_checked_results(
        jaccard_join(create_documents_df(spark, rows)), rows
    )
    assert {(row.class_id, row.n_links) for row in results} == {(0, 199)}


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = Random(3)
    source = words(rng, 200)
    rows = [
        (i, apply_random_edits(rng, source, i % 2)) for i in range(5, 12)
    ] + EDGE_CASE_ROWS[:-1]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (doc_id, text)
        for doc_id, text, cluster_id, _ in reference_jaccard_join(rows)
        if doc_id == cluster_id
    }
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_required_runs_increase_with_recall_and_split_depth():
    recall_depth_pairs = [(0.9, 3), (0.999, 3), (0.999, 9), (0.999, 30)]
    run_counts = [chosen_path.runs_needed(0.8, *pair) for pair in recall_depth_pairs]
    assert run_counts == sorted(set(run_counts))
    assert chosen_path.runs_needed(1.0, 0.999, 30) == 1

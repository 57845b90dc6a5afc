from collections import Counter
from random import Random

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_checked_results,
    split,
    count_rows,
    sliding_windows,
    write_corpus,
)
from wardstar.llm import queries
from wardstar.llm.quality import assess_quality

# Synthetic junk lines, each mapped to the quality rule it violates.
JUNK_LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Read more »": "navigation",
    "This site uses cookies.": "boilerplate",
    "buy$$$ now### cheap***.": "noisy",
    "THE GREATEST OFFER OF THE WHOLE YEAR.": "shouted",
    "see www.example.com for a list of words": "unpunctuated",
}
PROSE_LINES = [
    'She asked: "Is it raining?"',
    "They went home. Then the rain stopped at last.\r",
    "A whole sentence stands before the cut. And then",
    "雨が降っています。",
    "",
    "Prices rose by 5% & wages by 3%.",
    f"{generate_prose(Random(0), 30)} Their privacy policy was discussed at length.",
]


def reference_statistics(text: str | None) -> tuple:
    words = split(text)
    ngrams = sliding_windows(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference(spark, tmp_path):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "é#\t", "<|>\x0b", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i * 3))) for i in range(80)
    ] + EDGE_CASE_ROWS
    report_df = queries.quality_rules(spark, write_corpus(tmp_path, rows))
    assert count_rows(report_df, 7) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )


def test_removes_junk_lines_and_rejects_documents_over_loss_threshold(spark):
    body = generate_prose(Random(2), 200)
    rows = [
        (1, "\n".join([*JUNK_LINES, body])),
        (2, "\n".join([*JUNK_LINES, generate_prose(Random(3), 20)])),
        (3, "\n".join(PROSE_LINES)),
        (4, f"{body}\n{body}"),
        *EDGE_CASE_ROWS,
    ]
    assessed_rows = collect_checked_results(
        assess_quality(create_documents_df(spark, rows, "kept", "n_words")), rows
    )
    results = {row.doc_id: row for row in assessed_rows}
    assert (results[1].clean_text, results[1].line_faults) == (
        body,
        list(JUNK_LINES.values()),
    )
    assert results[3].clean_text == results[3].text
    flags = [
        (results[doc_id].base_failed, results[doc_id].kept)
        for doc_id in (1, 2, 3, 4, -9007)
    ]
    assert flags == [
        (False, True),
        (False, False),
        (False, True),
        (True, False),
        (False, True),
    ]
    for doc_id in (9001, 9002):
        assert (
            results[doc_id].clean_text,
            results[doc_id].lost_share,
            results[doc_id].kept,
        ) == ("", 0, False)


def test_supports_custom_rules(spark):
    docs = create_documents_df(spark, [(1, "keep this\ndrop that")])
    rules = {"dropped": lambda line: line.startswith("drop")}
    row = assess_quality(docs, rules, max_lost_share=0.6, min_words=1).first()
    assert (row.clean_text, row.line_faults, row.kept) == (
        "keep this",
        ["dropped"],
        True,
    )


def test_kept_flag_matches_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    joined_df = (
        queries.quality_rules(spark, data_dir)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    matches = [row.kept == bool(row.quality) for row in joined_df.collect()]
    assert sum(matches) / len(matches) > 0.99

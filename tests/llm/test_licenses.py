import re
from collections import Counter
from random import Random

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
    count_rows,
    write_corpus,
)
from wardstar.llm import licenses, queries
from wardstar.llm.license_templates import NOTICES, Template

BASE_PHRASE_LABELS = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def reference_report(text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))
    matches = {
        start: label
        for phrase, label in BASE_PHRASE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_key_phrases_match_brute_force(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Under the ",
        "MIT_License ",
        "mıt license ",
        "Apache License, ",
        "Version 2.0 ",
        "CC BY-NC\n",
        "cc ",
        "by ",
        "nc",
        "é",
        "under the MIT license ",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(60)]
    rows += [
        (100, f"{LONG_TEXT} CC BY-NC"),
        (101, "cc by nc " * 500),
        (101, "cc by nc " * 500),
    ]
    rows += EDGE_CASE_ROWS
    report_df = queries.license_report(spark, write_corpus(tmp_path, rows))
    assert count_rows(report_df, 6) == Counter(
        (doc_id, *reference_report(text)) for doc_id, text in rows
    )


def test_detects_edited_notices_across_alignment_gaps_but_not_scrambled_notices(spark):
    edited_notice = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("person", "natural or legal person")
        .replace("merge, ", "")
    )
    bsd_words = NOTICE_TEXT_BY_LABEL["bsd"].split()
    rows = [
        (1, f"Three words first. {edited_notice}"),
        (2, NOTICE_TEXT_BY_LABEL["gpl-3"]),
        (3, " ".join(bsd_words[14:] + bsd_words[7:14] + bsd_words[:7])),
        (4, " ".join(NOTICE_TEXT_BY_LABEL["mit"].split()[:20])),
        (5, None),
    ]
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, rows, "licenses", "n_words")
    )
    matches = [
        row.licenses for row in sorted(collect_checked_results(scanned_df, rows))
    ]
    n_words = len(re.findall(r"\w+", NOTICE_TEXT_BY_LABEL["mit"]))
    assert matches[0] == [(3, n_words + 5, "mit", (n_words - 1) / (n_words + 2), False)]
    assert [(span.label, span.score) for span in matches[1]] == [("gpl-3", 1)]
    assert matches[2:] == [[], [], []]


def test_custom_templates_work_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_CHARACTERS", 0)
    templates = [
        Template("house", "For internal use only"),
        Template("short", "use only"),
    ]
    docs = create_documents_df(spark, [(1, "Draft: for internal use only!")])
    assert licenses.scan_licenses(docs, templates).first().licenses == [
        (1, 5, "house", 1, False)
    ]

from random import Random
from zlib import crc32

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
    words,
    write_corpus,
)
from wardstar.llm import queries
from wardstar.llm.documents import read_documents
from wardstar.llm.language import identify_language, learn_dictionaries
from wardstar.operators.frames import create_literal_df

# Vocabularies for three synthetic languages.
VOCABULARIES = {
    lang: words(Random(0), 300, syllables.split())
    for lang, syllables in {
        "aa": "ka ri to mun sel pa",
        "bb": "zho vé gli ntu ör dwa",
        "cc": "ма ки ло су де ря",
    }.items()
}


def generate_text(lang: str, rng: Random, n_words: int = 80) -> str:
    return " ".join(rng.choices(VOCABULARIES[lang], k=n_words))


def create_labelled_df(spark, langs):
    rng = Random(1)
    rows = [(i, generate_text(lang or "aa", rng), lang) for i, lang in enumerate(langs)]
    rows += [(None, None, "aa"), (-1, "1234", "digits")]
    return create_literal_df(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    return learn_dictionaries(create_labelled_df(spark, [*VOCABULARIES, None] * 30))


def test_classifies_full_text_and_handles_edge_cases(spark, dictionaries):
    rng = Random(2)
    rows = [
        (1, generate_text("aa", rng)),
        (2, generate_text("bb", rng).upper().replace(" ", "!! ")),
        (3, generate_text("cc", rng, 6)),
        (4, f"{generate_text('aa', rng, 2000)} {generate_text('bb', rng, 8000)}"),
        (5, "12 + 34 = 46"),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows, "lang", "lang_margin")
    results = {
        row.doc_id: row
        for row in collect_checked_results(identify_language(docs, dictionaries), rows)
    }
    assert [results[doc_id].lang_accepted for doc_id in (1, 2, 3, 4)] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    for doc_id in (5, 9001, 9002, 9003):
        assert (results[doc_id].lang_nearest, results[doc_id].lang_margin) == ("und", 0)
    assert results[9004].lang_nearest in VOCABULARIES
    assert all(0 <= row.lang_margin <= 1 for row in results.values())


def test_tie_picks_first_language_and_rejects_prediction(spark, dictionaries):
    identical_dicts = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    row = identify_language(
        create_documents_df(spark, [(1, generate_text("aa", Random(3)))]),
        identical_dicts,
    ).first()
    assert (row.lang_nearest, row.lang_margin, row.lang_accepted) == ("zz", 0, "und")


def test_model_is_size_bounded_and_independent_of_partitioning(spark):
    train_df = create_labelled_df(spark, ["aa"] * 300 + ["bb"])
    model = learn_dictionaries(train_df, sample_documents=5, excerpt_length=50)
    assert list(model) == ["aa", "bb"]
    assert 100 < len(model["aa"]) <= 5 * 51
    assert learn_dictionaries(train_df.repartition(4), 5, 50) == model
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_dictionaries(train_df, max_languages=1)


def test_training_excludes_held_out_documents(spark, tmp_path):
    rng = Random(4)
    held_out = [crc32(str(i).encode()) % 4 == 2 for i in range(40)]
    langs = ["bb" if is_held_out else "aa" for is_held_out in held_out]
    rows = [(i, generate_text(lang, rng)) for i, lang in enumerate(langs)]
    results = sorted(
        queries.language_id(spark, write_corpus(tmp_path, rows, langs=langs)).collect()
    )
    assert [(row.held_out, row.lang_pred) for row in results] == [
        (flag, "aa") for flag in held_out
    ]


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    predictions_df = queries.language_id(spark, data_dir).filter("held_out")
    rows = predictions_df.join(read_documents(spark, data_dir), "doc_id").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97

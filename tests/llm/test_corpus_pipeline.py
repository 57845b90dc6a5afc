from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    sha256,
    write_corpus,
)
from wardstar.llm.documents import read_documents
from wardstar.sources.scratch import stage


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    first, second, benchmark_item, footer = (
        generate_prose(rng, n) for n in (90, 90, 30, 10)
    )
    paragraph = generate_prose(rng, 200).replace("\n", " ")
    rows = [
        (1, f"Home | News | Contact\n{first}\n{footer}"),
        (2, f"{second}\n{footer}"),
        (3, first.replace(" ", "### ")),
        (4, paragraph),
        (5, f"{paragraph} One more."),
        (6, f"{generate_prose(rng, 40)} {benchmark_item}"),
        (7, None),
    ]
    data_dir = write_corpus(tmp_path, rows, [benchmark_item])
    docs = read_documents(spark, data_dir).withColumns(
        {"kept": F.lit("mine"), "row": F.lit(1)}
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, data_dir))
        results = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(
            (row.n_chars, row.kept) == (len(row.text), "mine") for row in results
        )
        ids_by_stage.append(sorted(row.doc_id for row in results))
    assert ids_by_stage == [[1, 2, 4, 5, 6], [1, 2, 4, 5, 6], [1, 2, 4, 6], [1, 2, 4]]

    encoded = sorted(corpus_pipeline.tokenize(spark, docs, data_dir).collect())
    expected = [f"{first}\n{footer}", second, paragraph]
    assert [row.decoded_sha256 for row in encoded] == list(map(sha256, expected))
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_each_stage_handles_edge_case_rows_independently(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    docs = create_documents_df(spark, EDGE_CASE_ROWS, "leaks", "n_lines")
    counts = [
        len(stage_fn(spark, docs, data_dir).collect())
        for _, stage_fn in corpus_pipeline.STAGES
    ]
    assert counts == [7, 12, 7, 12, 12]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

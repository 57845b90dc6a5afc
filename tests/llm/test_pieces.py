import os
from collections import Counter
from random import Random

import pytest
import sentencepiece
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
    sha256,
    count_rows,
    words,
    write_corpus,
)
from wardstar.llm import queries
from wardstar.llm.chunk_table import BLOCK_BYTES
from wardstar.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from wardstar.operators.frames import create_literal_df
from wardstar.operators.skew import HOT_ROWS

TEXT_FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "Zürich",
    "12",
    ";",
    "{",
    "一",
    "\U0001f600",
    "\x00",
    "�",
    " ",
    "<s>",
    "<unk>",
    "<0x0A>",
]
ROWS = [
    (i, "".join(Random(i).choices(TEXT_FRAGMENTS, k=i % 25))) for i in range(400)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.mark.parametrize("block_bytes", [10_000, BLOCK_BYTES])
def test_round_trip_matches_sentencepiece_for_any_block_size(
    spark, library, block_bytes
):
    model = PieceModel()
    encoded_df = encode_pieces(
        create_documents_df(spark, ROWS, "token_ids"), model, block_bytes
    )
    for row in collect_checked_results(decode_pieces(encoded_df, model), ROWS):
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded_text == (row.text or "").replace("▁", " ")


def test_report_hashes_match_sentencepiece(spark, tmp_path, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids)),
        )

    report_df = queries.piece_round_trip(spark, write_corpus(tmp_path, ROWS))
    assert count_rows(report_df) == Counter(build_expected_row(*row) for row in ROWS)


def test_each_distinct_chunk_is_segmented_once(spark):
    chunks_segmented = spark.sparkContext.accumulator(0)

    class CountingModel(PieceModel):
        def segment(self, chunks):
            chunks_segmented.add(len(chunks))
            return super().segment(chunks)

    rows = [(i, f"one one two rare{i} shared{i % 7}") for i in range(200)]
    encode_pieces(
        create_documents_df(spark, rows), CountingModel(), block_bytes=100
    ).collect()
    assert chunks_segmented.value == 2 + 200 + 7


def test_serialization_preserves_large_vocabulary_ids(spark):
    ids = [0, 255, 65_535, 65_536, 249_999]

    class LargeVocabularyModel(PieceModel):
        vocabulary_size = 250_000

        def segment(self, chunks):
            return [ids] * len(chunks)

    assert (
        encode_pieces(create_documents_df(spark, [(1, "a b")]), LargeVocabularyModel())
        .first()
        .token_ids
        == ids * 2
    )


def test_heavily_duplicated_row_is_read_once_per_pass(spark, library):
    texts_read = spark.sparkContext.accumulator(0)

    class CountingModel(PieceModel):
        def split(self, texts):
            texts_read.add(len(texts))
            return super().split(texts)

    doc_id = F.least("id", F.lit(9))
    text = F.format_string("Row %d.", doc_id)
    docs = spark.range(3 * HOT_ROWS).select(doc_id.alias("doc_id"), text.alias("text"))
    results = (
        encode_pieces(docs, CountingModel())
        .groupBy("doc_id", "token_ids")
        .count()
        .collect()
    )
    row_counts = [1] * 9 + [3 * HOT_ROWS - 9]
    assert sorted(results) == [
        (i, library.encode(f"Row {i}."), row_counts[i]) for i in range(10)
    ]
    assert texts_read.value == 2 * 10


def test_raises_when_text_changes_between_passes(spark):
    @F.udf
    def nondeterministic_text(doc_id):
        return " ".join(words(Random(TaskContext.get().stageId() + doc_id), 500))

    docs = spark.range(5).withColumns(
        {"doc_id": F.col("id") + 1, "text": nondeterministic_text("id")}
    )
    with pytest.raises(PythonException, match="changed between two reads"):
        encode_pieces(docs, PieceModel()).collect()


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = create_literal_df(spark, [(None,), ([],)], "token_ids array<int>")
    assert [
        row.decoded_text for row in decode_pieces(encoded_df, PieceModel()).collect()
    ] == ["", ""]

"""Pipeline that turns raw documents into token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output, and edge-case rows are handled by the stage's underlying operator.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.decontamination import mark_contamination
from wardstar.llm.documents import read_benchmark, read_documents
from wardstar.llm.line_dedup import deduplicated_text, mark_repeated_lines
from wardstar.llm.near_duplicates import drop_near_duplicates
from wardstar.llm.pieces import PieceModel, encode_and_decode
from wardstar.llm.quality import assess_quality
from wardstar.llm.queries import token_report
from wardstar.session import build_session
from wardstar.sources.scratch import stage


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and low-quality documents, including null and empty ones."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return assess_quality(df).filter("kept").withColumn("text", F.col("clean_text"))

    return _apply_text_stage(docs, filter_by_quality, rewrites=True)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document. All rows are kept; null text becomes empty."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return mark_repeated_lines(df).withColumn("text", deduplicated_text())

    return _apply_text_stage(docs, deduplicate_lines, rewrites=True)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per exact or near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark_df = read_benchmark(spark, sf_dir)

    def decontaminate(df: DataFrame) -> DataFrame:
        return mark_contamination(df, benchmark_df).filter("NOT contaminated")

    return _apply_text_stage(docs, decontaminate)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for null or empty text) and round-trip hashes."""
    decoded_df = encode_and_decode(docs, PieceModel())
    return decoded_df.select("doc_id", *token_report(), "token_ids")


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, staging each as Parquet in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_text_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], rewrites: bool = False
) -> DataFrame:
    """Return the rows ``transform`` keeps, updating ``text`` and ``n_chars`` if ``rewrites``.

    Input rows are packed into a struct so operator output cannot overwrite same-named columns.
    """
    row_struct = F.col("row")
    if rewrites:
        row_struct = row_struct.withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            row_struct = row_struct.withField("n_chars", F.length("text").cast("long"))
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return transform(packed_df).select(row_struct.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)

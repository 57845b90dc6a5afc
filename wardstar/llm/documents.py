"""Helpers for reading documents, building their keys and joining results back to them."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.frames import repartition_small_scan

# Composite key that identifies a document across shuffles. The variant, a hash of the text, only
# needs to distinguish rows that share an id.
DOCUMENT_KEY = ("doc_id", "variant")

NULL_ID_RANK = 2**63 - 1

DeriveColumns = Callable[[Column], Mapping[str, Column]]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id`` and ``text``) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def sanitised_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def id_rank() -> Column:
    """Return the sort key that decides which document keeps duplicate content: by id, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitised ``text`` of each row."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(sanitised_text()).alias("variant"),
        sanitised_text().alias("text"),
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, value: Column, derive: DeriveColumns
) -> DataFrame:
    """Evaluate an expensive ``value`` once per row and add the columns ``derive`` builds from it.

    Exploding a single-element array stops Spark from inlining the expression into later filters.
    """
    value_col = unique_column_name(docs, "value")
    computed_df = docs.withColumn(value_col, F.explode(F.array(value)))
    return computed_df.withColumns(dict(derive(F.col(value_col)))).drop(value_col)


def join_results(
    docs: DataFrame, results_df: DataFrame, derive: DeriveColumns, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` on the document key and add the columns ``derive`` builds from each match.

    ``results_df`` must have at most one row per key. ``derive`` receives it as a struct, or null if
    unmatched. Each side gets its own shuffle, so adaptive query execution can split skewed keys.
    """
    variant_col = unique_column_name(docs, "variant")
    result_col = unique_column_name(docs, "result")
    result = F.col(result_col)
    join_condition = F.col("doc_id").eqNullSafe(result.doc_id) & (
        F.col(variant_col) == result.variant
    )
    return (
        docs.withColumn(variant_col, F.xxhash64(sanitised_text()))
        .join(results_df.select(F.struct("*").alias(result_col)), join_condition, how)
        .withColumns(dict(derive(result)))
        .drop(variant_col, result_col)
    )

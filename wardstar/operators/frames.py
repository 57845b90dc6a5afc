"""Utilities for building DataFrames and controlling their query plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, using a single query."""
    tagged_rows = union_frames(
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        tagged_rows.groupBy("table_name").count().collect()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows that has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so filters don't recompute them.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It
    doesn't push those filters through a generator, so a single-row generator adds the columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        rows.rdd.getNumPartitions() <= parallelism
        and 2 * len(rows.inputFiles()) <= parallelism
    )
    return rows.repartition(parallelism) if is_small else rows

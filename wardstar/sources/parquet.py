"""Read input tables from a data folder using their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardstar.catalog import SOURCE_TABLES
from wardstar.schema import Table
from wardstar.sources.files import is_folder


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the file or folder ``<table>.parquet``. Schema inference is skipped, so no job runs."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to the five source tables."""
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to its folder."""
    name = f"{table.name}.parquet"
    # The file stream source requires a folder or a glob, so wrap a single file's name in a glob.
    path_pattern = name if is_folder(spark, f"{data_dir}/{name}") else f"{{{name}}}"
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{path_pattern}")

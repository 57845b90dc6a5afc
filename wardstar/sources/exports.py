"""Read CSV exports, mapping each file's columns by header name and casting to the declared types."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import SOURCE_TABLES
from wardstar.functions import csv
from wardstar.functions.rules import any_of
from wardstar.functions.sketches import fingerprint
from wardstar.operators.frames import with_pushdown_barrier
from wardstar.schema import Field, Table
from wardstar.sources.scratch import stage

FILE_KEY = ["export_no", "table_name", "file_id"]
RECORD_KEY = [*FILE_KEY, "record_no"]


class Exports:
    """CSV files represented as export records. Each file has its own header.

    ``files`` has one row per file, with its ``record_count``, a ``fingerprint`` of its content, the
    ``missing_columns`` of its header and the ``positions`` of the declared columns in it. The last
    two are null for unknown tables.
    """

    def __init__(self, records: DataFrame, tables: Sequence[Table] = SOURCE_TABLES):
        self._data = records.filter(_is_data_record())
        self.files = stage(_summarize_files(records, tables))

    def only(self, export_nos: Sequence[int], files: DataFrame | None = None) -> Self:
        """Return a copy filtered to ``export_nos`` and, optionally, to the given ``files`` rows."""
        filtered = copy(self)
        is_selected = F.col("export_no").isin(*export_nos)
        filtered._data = self._data.filter(is_selected)
        filtered.files = (self.files if files is None else files).filter(is_selected)
        return filtered

    def refused_files(self) -> DataFrame:
        """Return the files whose header is missing a declared column. They produce no rows."""
        return self.files.filter(F.size("missing_columns") > 0).drop(
            "positions", "fingerprint"
        )

    def text_rows(self, table: Table) -> DataFrame:
        """Return each record's key and its declared columns as unquoted but otherwise raw strings.

        Empty fields are '', and fields missing from a short record are null. Records are parsed
        without being grouped by file, so a large file is still distributed across tasks.
        """
        matches_table = F.col("table_name") == table.name
        valid_files = self.files.filter(
            matches_table & (F.size("missing_columns") == 0)
        )
        split_records = (
            self._data.filter(matches_table)
            .join(valid_files.select(*FILE_KEY, "positions"), FILE_KEY)
            .select(
                *RECORD_KEY,
                "positions",
                csv.split_record(F.col("record_text")).alias("fields"),
            )
        )
        values = {
            name: csv.unquote(F.get("fields", F.col("positions")[index]))
            for index, name in enumerate(table.columns)
        }
        return with_pushdown_barrier(split_records, **values).drop(
            "positions", "fields"
        )


def is_convertible(table: Table) -> Column:
    """Return whether every field of a text row can be parsed as its declared type."""
    return ~any_of(_parse_error(field).isNotNull() for field in table.fields)


def typed_columns(table: Table) -> list[Column]:
    """Return a text row's fields parsed as their declared types, or null where parsing fails."""
    return [
        csv.parse_field(F.col(field.name), field).alias(field.name)
        for field in table.fields
    ]


def convert_rows(text_rows: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split text rows into typed rows and rejected rows.

    A rejected row keeps its record key and ``raw_values``, and lists ``bad_fields`` with reasons.
    """
    field_results = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("raw_value"),
            _parse_error(field).alias("reason"),
        )
        for field in table.fields
    ]
    is_valid = is_convertible(table)
    rejects = text_rows.filter(~is_valid).select(
        *RECORD_KEY,
        F.map_from_arrays(F.lit(table.columns), F.array(*table.columns)).alias(
            "raw_values"
        ),
        F.filter(
            F.array(*field_results), lambda field: field["reason"].isNotNull()
        ).alias("bad_fields"),
    )
    return (
        text_rows.filter(is_valid).select(*RECORD_KEY, *typed_columns(table)),
        rejects,
    )


def _parse_error(field: Field) -> Column:
    return csv.parse_error_code(F.col(field.name), field)


def _is_data_record() -> Column:
    return (F.col("record_no") > 0) & (F.col("record_text") != "")


def _summarize_files(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    headers = records.filter(F.col("record_no") == 0).select(
        *FILE_KEY, csv.header_names(F.col("record_text")).alias("header")
    )
    columns_by_table = F.map_from_arrays(
        F.lit([table.name for table in tables]),
        F.lit([table.columns for table in tables]),
    )
    declared_columns = columns_by_table[F.col("table_name")]
    header = F.coalesce("header", F.array())
    positions = F.transform(
        declared_columns, lambda name: csv.header_position(header, name)
    )
    return (
        records.groupBy(*FILE_KEY)
        .agg(
            F.count_if(_is_data_record()).alias("record_count"),
            fingerprint(*RECORD_KEY, "record_text").alias("fingerprint"),
        )
        .join(headers, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "record_count",
            "fingerprint",
            F.array_except(declared_columns, header).alias("missing_columns"),
            positions.alias("positions"),
        )
    )

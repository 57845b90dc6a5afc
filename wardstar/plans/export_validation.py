"""Convert full CSV exports to typed rows and validate each export."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import SOURCE_TABLES
from wardstar.functions.rules import any_of, overlong_values, uniform_key
from wardstar.operators.frames import union_frames
from wardstar.schema import Table
from wardstar.session import map_concurrently
from wardstar.sources.exports import Exports, is_convertible, typed_columns
from wardstar.sources.scratch import stage

# Reasons to reject an export, in priority order. The first that applies anywhere in it is reported.
ERROR_CODES = (
    "missing_file",
    "missing_column",
    "bad_value",
    "too_long",
    "duplicate_key",
    "orphan",
)

TABLE_NAMES = [table.name for table in SOURCE_TABLES]


class ExportManifest(NamedTuple):
    """An export's record counts by table, file fingerprint, and any missing file or column error."""

    record_counts: dict[str, int]
    fingerprint: str
    fault: str | None


def collect_manifests(exports: Exports) -> dict[int, ExportManifest]:
    """Return manifests keyed and sorted by export number. Collects one row per export."""
    table_name = F.col("table_name")
    totals = exports.files.groupBy("export_no").agg(
        F.sum("fingerprint").cast("string"),
        F.bool_or(F.size("missing_columns") > 0),
        *(
            F.sum(F.when(table_name == name, F.col("record_count")))
            for name in TABLE_NAMES
        ),
    )
    manifests = {}
    for export_no, fingerprint, has_missing_columns, *counts in sorted(
        totals.collect()
    ):
        error = (
            "missing_file"
            if None in counts
            else "missing_column" if has_missing_columns else None
        )
        record_counts = {
            name: count or 0 for name, count in zip(TABLE_NAMES, counts, strict=True)
        }
        manifests[export_no] = ExportManifest(record_counts, fingerprint, error)
    return manifests


def convert_and_validate(
    exports: Exports, manifests: Mapping[int, ExportManifest]
) -> tuple[dict[str, DataFrame], dict[int, str | None]]:
    """Convert and validate the exports listed in ``manifests``.

    Returns each table's typed rows with their ``export_no``, and each export's error code or None.
    """
    readable_exports = exports.only(
        [no for no, manifest in manifests.items() if not manifest.fault]
    )
    spark = exports.files.sparkSession
    converted = map_concurrently(
        spark, lambda table: _convert_table(readable_exports, table), SOURCE_TABLES
    )
    tables = dict(zip(TABLE_NAMES, converted, strict=True))
    data_errors = {
        export_no: ERROR_CODES[index]
        for export_no, index in _find_first_errors(tables).collect()
    }
    errors = {
        no: manifest.fault or data_errors.get(no) for no, manifest in manifests.items()
    }
    return {name: rows.drop("fault_no") for name, rows in tables.items()}, errors


def _error_index(condition: Column, error_code: str) -> Column:
    return F.when(condition, ERROR_CODES.index(error_code))


def _convert_table(exports: Exports, table: Table) -> DataFrame:
    """Return the table's typed rows from all exports, each tagged with its first row-level error."""
    error_index = F.coalesce(
        _error_index(~is_convertible(table), "bad_value"),
        _error_index(any_of(overlong_values(table).values()), "too_long"),
    )
    columns = ("export_no", *typed_columns(table), error_index.alias("fault_no"))
    return stage(exports.text_rows(table).select(*columns), "export_no")


def _find_first_errors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the highest-priority error of each invalid export, scanning each table once.

    Each row emits its primary key and its foreign keys. A single aggregation then checks that
    every emitted key occurs exactly once as a primary key.
    """

    def build_key_entry(
        key_table: Table, key: list[Column], is_primary_key: bool
    ) -> Column:
        table_index = F.lit(SOURCE_TABLES.index(key_table)).alias("owner_no")
        return F.struct(table_index, *key, F.lit(is_primary_key).alias("defines"))

    def explode_keys(table: Table) -> DataFrame:
        primary_key = build_key_entry(
            table, uniform_key(table, table.key), is_primary_key=True
        )
        foreign_keys = (
            build_key_entry(
                fk.parent, uniform_key(table, [fk.column]), is_primary_key=False
            )
            for fk in table.foreign_keys
        )
        return tables[table.name].select(
            "export_no", "fault_no", F.inline(F.array(primary_key, *foreign_keys))
        )

    primary_key_count = F.count_if("defines")
    error_index = F.least(
        F.min("fault_no"),
        _error_index(primary_key_count > 1, "duplicate_key"),
        _error_index(primary_key_count == 0, "orphan"),
    )
    return (
        union_frames(map(explode_keys, SOURCE_TABLES))
        .groupBy("export_no", "owner_no", "key_text", "key_number")
        .agg(error_index.alias("fault_no"))
        .dropna(subset="fault_no")
        .groupBy("export_no")
        .agg(F.min("fault_no"))
    )

"""Detect inserts, updates and deletes between each full export and the previous valid one."""

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import SOURCE_TABLES
from wardstar.functions.rules import matching_condition_names
from wardstar.operators.frames import union_frames
from wardstar.plans.export_validation import convert_and_validate, collect_manifests
from wardstar.schema import Table
from wardstar.sources.exports import Exports
from wardstar.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


def publish_changes(records: DataFrame, store: TableStore) -> Snapshot:
    """Overwrite each ``<table>_changes`` with the changed rows and their typed ``old`` and ``new``.

    Invalid exports are skipped, and their error codes saved under ``refused`` in the store's ``notes``.
    """
    exports = Exports(records)
    tables, errors = convert_and_validate(exports, collect_manifests(exports))
    valid_export_nos = [export_no for export_no, error in errors.items() if not error]
    if rejected_exports := {
        str(export_no): error for export_no, error in errors.items() if error
    }:
        log.warning("Refused exports: %s", rejected_exports)
    draft = store.begin()
    draft.replace_all(
        {
            f"{table.name}_changes": _diff_exports(
                tables[table.name], table, valid_export_nos
            )
            for table in SOURCE_TABLES
        }
    )
    return draft.publish(refused=rejected_exports)


def read_change_log(snapshot: Snapshot) -> DataFrame:
    """Union the changes of all tables, formatting keys and changed column names as strings."""
    return union_frames(
        snapshot[f"{table.name}_changes"].select(
            "export_no",
            "previous_export_no",
            F.lit(table.name).alias("table_name"),
            F.concat_ws("|", *table.key).alias("record_key"),
            "change_kind",
            F.array_join("changed_columns", ",").alias("changed_columns"),
        )
        for table in SOURCE_TABLES
    )


def _diff_exports(
    rows: DataFrame, table: Table, export_nos: Sequence[int]
) -> DataFrame:
    """Diff consecutive exports in one self-join, where each row is also the next export's ``old``."""
    export_no = F.col("export_no")
    old = F.col("old")
    new = F.col("new")

    def get_next_export_no(ordered_nos: Sequence[int]) -> Column:
        map_entries = (
            F.lit(number) for pair in pairwise(ordered_nos) for number in pair
        )
        return F.create_map(*map_entries).cast("map<int, int>")[export_no]

    def build_join_side(join_export_no: Column, alias: str) -> DataFrame:
        row_struct = F.struct(*table.columns).alias(alias)
        keyed_rows = rows.select(
            join_export_no.alias("export_no"), *table.key, row_struct
        )
        return keyed_rows.filter(export_no.isin(*export_nos))

    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    change_conditions = {
        name: (change_kind == "updated") & ~old[name].eqNullSafe(new[name])
        for name in table.columns
    }
    return (
        build_join_side(get_next_export_no(export_nos), "old")
        .join(build_join_side(export_no, "new"), ["export_no", *table.key], "full")
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "previous_export_no": get_next_export_no(export_nos[::-1]),
                "change_kind": change_kind,
                "changed_columns": matching_condition_names(change_conditions),
            }
        )
    )

"""Permissive CSV ingestion that loads valid records and quarantines or skips the rest."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import EXPORT_RECORDS, SOURCE_TABLES
from wardstar.operators.changes import get_new_rows
from wardstar.operators.frames import union_frames
from wardstar.schema import Table
from wardstar.sources.exports import Exports, convert_rows
from wardstar.sources.scratch import stage
from wardstar.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


def scan_table(records: DataFrame, table: Table, store: TableStore) -> DataFrame:
    """Return one table's records as string columns.

    Files with missing columns are recorded in ``refused_files``.
    """
    exports = _get_table_exports(records, table)
    draft = store.begin()
    if rejected_count := draft.replace("refused_files", exports.refused_files()):
        log.warning(
            "Refused %d files that lack columns; see %s", rejected_count, store.root
        )
    draft.publish()
    return exports.text_rows(table)


def convert_exports(
    records: DataFrame, store: TableStore, tables: Sequence[Table] = SOURCE_TABLES
) -> Snapshot:
    """Publish each table's convertible records as typed rows with lineage columns.

    Other records go to ``quarantine``, and files with missing columns to ``refused_files``.
    """
    exports = Exports(records, tables)
    converted = {
        table.name: convert_rows(exports.text_rows(table), table) for table in tables
    }
    draft = store.begin()
    draft.replace_all(
        {name: typed_rows for name, (typed_rows, _) in converted.items()}
        | {
            "quarantine": union_frames(
                rejected_rows for _, rejected_rows in converted.values()
            ),
            "refused_files": exports.refused_files(),
        }
    )
    return draft.publish()


def append_exports(records: DataFrame, table: Table, store: TableStore) -> Snapshot:
    """Append each export's convertible records to one table, tagged with their export and file.

    Keys aren't validated. ``<table>_files`` tracks the ingested files. A rerun skips unchanged files
    and appends late-arriving ones. Existing rows are rewritten only to remove the previous contents
    of a corrected file. Each export's ``appended`` and ``left_out`` record counts are saved under
    ``batches`` in the store's ``notes``.
    """
    file_key = ["export_no", "file_id"]
    file_log_table = f"{table.name}_files"
    target = Table(table.name, (*EXPORT_RECORDS.pick(*file_key), *table.fields), key=())
    exports = _get_table_exports(records, table)
    draft = store.begin()
    if file_log_table not in draft:
        draft.create([target], if_exists="refuse")
        draft.clear(
            file_log_table,
            exports.files.select(*file_key, "fingerprint", "record_count").schema,
        )
        draft.publish()

    ingested_files = draft[file_log_table].select(
        *file_key, F.struct("fingerprint", "record_count").alias("known")
    )
    changed_files = exports.files.join(ingested_files, file_key, "left").filter(
        ~F.col("fingerprint").eqNullSafe(F.col("known.fingerprint"))
    )
    record_count_delta = F.sum(
        F.col("record_count") - F.zeroifnull("known.record_count")
    )
    batches = sorted(
        changed_files.groupBy("export_no")
        .agg(record_count_delta, F.count("known"))
        .collect()
    )
    typed_rows, _ = convert_rows(
        exports.only([no for no, *_ in batches], changed_files).text_rows(table), table
    )
    typed_rows = stage(target.conform(typed_rows), "export_no")

    for export_no, record_count, corrected_file_count in batches:
        draft = store.begin()
        export_filter = F.col("export_no") == export_no
        rows_before = draft.row_count(table.name)
        for name in (table.name, file_log_table) if corrected_file_count else ():
            draft.replace(
                name,
                get_new_rows(
                    draft[name], changed_files.filter(export_filter), file_key
                ),
            )
        draft.append(table.name, typed_rows.filter(export_filter))
        draft.append(file_log_table, changed_files.filter(export_filter))
        appended_count = draft.row_count(table.name) - rows_before
        counts_by_export = draft.notes.setdefault("batches", {}).setdefault(
            table.name, {}
        )
        counts = counts_by_export.setdefault(
            str(export_no), {"appended": 0, "left_out": 0}
        )
        counts["appended"] += appended_count
        counts["left_out"] += record_count - appended_count
        draft.publish()
        log.info("Export %d of %s: %s", export_no, table.name, counts)
    return store.latest()


def _get_table_exports(records: DataFrame, table: Table) -> Exports:
    return Exports(records.filter(F.col("table_name") == table.name), [table])

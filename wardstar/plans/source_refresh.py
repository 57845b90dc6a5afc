"""Atomic full refresh of the five source tables from CSV exports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import SOURCE_TABLES
from wardstar.operators.frames import count_table_rows, create_literal_df
from wardstar.plans.export_validation import (
    TABLE_NAMES,
    ExportManifest,
    convert_and_validate,
    collect_manifests,
)
from wardstar.sources.exports import Exports
from wardstar.sources.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)


def refresh_sources(records: DataFrame, store: TableStore) -> Snapshot:
    """Load exports in order. A valid export replaces all tables; an invalid one is rejected.

    All exports are converted and validated in scratch space before the first write to the store.
    An export is skipped only if an earlier run processed the same content, or if the store holds
    a newer export that isn't in ``records``. The snapshot notes record the loaded ``export_no``
    and its ``fingerprint``, plus a log of all ``exports``.
    """
    draft, exports = store.begin(), Exports(records)
    pending = _get_pending_exports(collect_manifests(exports), draft.notes)
    tables, errors = convert_and_validate(exports, pending) if pending else ({}, {})

    if not all(name in draft for name in TABLE_NAMES):
        draft.create(SOURCE_TABLES)
        draft.publish()
        draft = store.begin()
    loaded_export_no = draft.notes.get("export_no")
    load_log = draft.notes.get("exports", {})
    draft.notes["exports"] = {
        no: entry for no, entry in load_log.items() if int(no) not in pending
    }
    for export_no, manifest in pending.items():
        _apply_export(
            draft, tables, export_no, manifest._replace(fault=errors[export_no])
        )
        # Don't publish while replaying older exports, so readers keep seeing the newer snapshot.
        if loaded_export_no is None or export_no >= loaded_export_no:
            draft.publish()
            draft = store.begin()
    return store.latest()


def read_load_log(snapshot: Snapshot) -> DataFrame:
    """Return the record count, export error and post-load row count per export and table."""
    rows = [
        (
            int(export_no),
            name,
            entry["records"][name],
            entry["fault"],
            entry["stored"][name],
        )
        for export_no, entry in snapshot.notes.get("exports", {}).items()
        for name in TABLE_NAMES
    ]
    return create_literal_df(
        snapshot.store.spark,
        rows,
        "export_no int, table_name string, record_count bigint, export_fault string,"
        " stored_rows bigint",
    )


def _get_pending_exports(
    manifests: Mapping[int, ExportManifest], notes: Mapping
) -> dict[int, ExportManifest]:
    """Return the exports to process so that the final state matches a full in-order load."""
    load_log = notes.get("exports", {})
    loaded_export_no = notes.get("export_no")
    if loaded_export_no is not None and loaded_export_no not in manifests:
        if superseded := [no for no in manifests if no < loaded_export_no]:
            log.warning(
                "Skipped exports %s, which are older than export %d",
                superseded,
                loaded_export_no,
            )
        manifests = {
            no: manifest for no, manifest in manifests.items() if no > loaded_export_no
        }

    def is_changed(export_no: int) -> bool:
        entry = load_log.get(str(export_no), {})
        return entry.get("fingerprint") != manifests[export_no].fingerprint

    start_no = min(filter(is_changed, manifests), default=None)
    if start_no is None:
        return {}
    if loaded_export_no is not None and start_no <= loaded_export_no:
        # A changed export may now be rejected, so replay from the last valid export before it.
        earlier_valid = (
            no for no in manifests if no < start_no and not load_log[str(no)]["fault"]
        )
        start_no = max(earlier_valid, default=start_no)
    return {no: manifest for no, manifest in manifests.items() if no >= start_no}


def _apply_export(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    export_no: int,
    manifest: ExportManifest,
) -> None:
    """Overwrite the tables if the export is valid, and record the result in the load log."""
    if manifest.fault:
        log.warning("Refused export %d: %s", export_no, manifest.fault)
        row_counts = {name: draft.row_count(name) for name in TABLE_NAMES}
    else:
        in_export = F.col("export_no") == export_no
        draft.replace_all(
            {name: tables[name].filter(in_export).drop("export_no") for name in tables}
        )
        row_counts = count_table_rows({name: draft[name] for name in TABLE_NAMES})
        draft.notes.update(export_no=export_no, fingerprint=manifest.fingerprint)
        log.info("Loaded export %d with rows %s", export_no, row_counts)
    draft.notes["exports"][str(export_no)] = {
        "records": manifest.record_counts,
        "fingerprint": manifest.fingerprint,
        "fault": manifest.fault,
        "stored": row_counts,
    }

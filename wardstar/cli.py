"""The command line: ``python -m wardstar <command>``.

The exit status is 0 on success and 1 when data or scripts were refused.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardstar.catalog import (
    AGENT_PAYLOADS,
    DIAGNOSIS_FEED,
    ENCOUNTER_FEED,
    ENCOUNTERS,
    EXPORT_RECORDS,
    FEEDS,
    PATIENT_FEED,
    PATIENTS,
    SOURCE_TABLES,
    SQL_SCRIPTS,
)
from wardstar.plans.dashboard import SLICERS, ReconciliationError, refresh_dashboard
from wardstar.plans.export_changes import publish_changes
from wardstar.plans.feed_merge import get_feed_changes, merge_feeds, with_changes
from wardstar.plans.flow import run_pipeline
from wardstar.plans.source_refresh import read_load_log, refresh_sources
from wardstar.plans.star import Star, load_star, update_star, validation_figures
from wardstar.plans.star_design import DESIGNS
from wardstar.quality.checks import QualityError
from wardstar.quality.report import publish_quality_report
from wardstar.queries.registry import all_queries
from wardstar.scripts.jobs import (
    audit_and_release_folder,
    publish_audit,
    publish_scripts,
    release_scripts,
)
from wardstar.session import build_session
from wardstar.sources.csv_files import read_export, read_exports
from wardstar.sources.jdbc import Database, describe_tables, publish_tables
from wardstar.sources.parquet import read_table, read_tables, stream_table
from wardstar.sources.store import Snapshot, TablesExistError, TableStore
from wardstar.streaming.alerts import start_readmission_alerts
from wardstar.streaming.coding_delay import start_coding_delay
from wardstar.streaming.discharges import start_daily_discharges
from wardstar.streaming.encounters import start_encounter_upsert
from wardstar.streaming.feed_quality import start_feed_quality
from wardstar.streaming.late_patients import start_late_patients

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Each streaming job, and the input that it takes besides the encounter feed.
STREAMS = {
    "encounters": (start_encounter_upsert, [ENCOUNTERS]),
    "discharges": (start_daily_discharges, []),
    "alerts": (start_readmission_alerts, [ENCOUNTERS]),
    "coding-delay": (start_coding_delay, [DIAGNOSIS_FEED]),
    "feed-quality": (start_feed_quality, []),
    "late-patients": (start_late_patients, [PATIENT_FEED, ENCOUNTERS, PATIENTS]),
}


class Refused(Exception):
    """The command ran, and its answer is no."""


def load_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the five source tables from CSV exports."""
    snapshot = refresh_sources(
        _read_export_records(spark, args), TableStore(spark, args.target)
    )
    _show(read_load_log(snapshot))
    exports = snapshot.notes.get("exports")
    if not exports:
        raise Refused(f"{args.source} holds no export")
    if args.csv_export is not None and args.csv_export < snapshot.notes.get(
        "export_no", 0
    ):
        raise Refused(
            f"{args.target} already holds export {snapshot.notes['export_no']}"
        )
    newest = (
        str(args.csv_export)
        if str(args.csv_export) in exports
        else max(exports, key=int)
    )
    if fault := exports[newest]["fault"]:
        raise Refused(f"Export {newest} wasn't loaded: {fault}")


def flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages from CSV exports to the ward report, skipping those that are up to date."""
    _show(run_pipeline(_read_export_records(spark, args), args.target)["ward_report"])


def compare_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the rows that each of several CSV exports adds, changes or removes."""
    _print_snapshot_summary(
        publish_changes(
            read_exports(spark, args.source), TableStore(spark, args.target)
        )
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the change feeds into the source tables."""
    _print_snapshot_summary(
        merge_feeds(_read_sources(spark, args), TableStore(spark, args.target))
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the quality report, and fail if a strict load may not go ahead."""
    declared = (*SOURCE_TABLES, *FEEDS) if args.feeds else SOURCE_TABLES
    report = publish_quality_report(
        _read_sources(spark, args), declared, TableStore(spark, args.target)
    )
    _show(report.rules)
    if not report.may_load:
        raise Refused("A strict load may not go ahead")


def star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the star schema and show its validation figures."""
    sources = _read_sources(spark, args)
    store = TableStore(spark, args.target)
    changed = with_changes(sources, get_feed_changes(sources))
    loaded = load_star(changed, store, DESIGNS[args.design], args.reset, args.strict)
    _show(validation_figures(loaded))


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the feeds to a merge or append star of these sources, for affected patients only."""
    if (
        _load_published_snapshot(spark, args.target).notes.get("design", "rebuild")
        == "rebuild"
    ):
        raise Refused(f"{args.target} holds no merge or append star")
    sources = _read_sources(spark, args)
    store = TableStore(spark, args.target)
    _show(validation_figures(update_star(sources, get_feed_changes(sources), store)))


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard's datasets from a stored star, under any slicers."""
    stored = Star(_load_published_snapshot(spark, args.source))
    slicers = {name: values for name in SLICERS if (values := getattr(args, name))}
    _show(
        refresh_dashboard(stored, TableStore(spark, args.target), slicers)[
            "reconciliation"
        ]
    )


def to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a stored star, or else source tables, to a database that enforces their keys."""
    stored = _load_published_snapshot(spark, args.source)
    tables = Star(stored).design.tables if "design" in stored.notes else SOURCE_TABLES
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.url, properties)
    publish_tables(stored, tables, database, args.reset)
    _show(describe_tables(spark, tables, database))


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn logged agent responses into stored SQL scripts."""
    responses = read_table(spark, args.source, AGENT_PAYLOADS)
    _print_snapshot_summary(publish_scripts(responses, TableStore(spark, args.target)))


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen submitted SQL scripts, and fail if any is blocked."""
    scripts = read_table(spark, args.source, SQL_SCRIPTS)
    if blocked := publish_audit(
        scripts, TableStore(spark, args.target)
    ).blocked_scripts:
        raise Refused(f"{blocked} scripts are blocked")


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate and screen scripts for new agent responses, and release those that may run."""
    responses = read_table(spark, args.source, AGENT_PAYLOADS)
    _print_snapshot_summary(release_scripts(responses, TableStore(spark, args.target)))


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a folder of .sql files and .md replies, and fail unless all may be released."""
    store = TableStore(spark, args.target)
    gated = audit_and_release_folder(
        args.source, store, args.environment, args.approver
    )
    if refused := gated.notes["refused_files"]:
        _show(gated["quarantine"].drop("script"))
        raise Refused(f"{refused} files are blocked or gave no script")
    _print_snapshot_summary(gated)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the change feeds with a streaming job."""
    start, further = STREAMS[args.job]
    inputs = [
        (
            stream_table(spark, args.source, table, args.files_per_batch)
            if table in FEEDS
            else read_table(spark, args.source, table)
        )
        for table in (ENCOUNTER_FEED, *further)
    ]
    start(*inputs, TableStore(spark, args.target), args.interval).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show or save its result."""
    function = all_queries()[args.name]
    options = {
        name: value for name in ("target", "reset") if (value := getattr(args, name))
    }
    if unknown := options.keys() - inspect.signature(function).parameters.keys():
        raise Refused(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    result = function(spark, args.source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables of a store, or show the first rows of one."""
    snapshot = _load_published_snapshot(spark, args.source)
    if args.table is None:
        _print_snapshot_summary(snapshot)
    elif args.table in snapshot:
        _show(snapshot[args.table])
    else:
        raise Refused(
            f"{args.source} has no table {args.table}, only {', '.join(snapshot)}"
        )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of a store."""
    for name, rows in _load_published_snapshot(spark, args.source).items():
        rows.createOrReplaceTempView(name)
    _show(spark.sql(args.query))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardstar", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, source: str, target: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("source", help=source)
        if target:
            command.add_argument("target", help="folder in which to publish the tables")
        return command

    data_folder = "folder of <table>.parquet inputs"
    for run in (load_sources, flow):
        command = add(run, f"{data_folder}, or of CSV files with --csv-export")
        command.add_argument(
            "--csv-export",
            type=int,
            metavar="NO",
            help="read CSV files as the export of this number",
        )

    add(compare_exports, "folder with a numbered folder of CSV files for each export")

    tables = f"{data_folder}, or a store written by load-sources"
    for run in (merge, update):
        add(run, tables).add_argument(
            "--feeds", required=True, help="data folder with the feeds"
        )
    add(check, tables).add_argument(
        "--feeds", help="also check the feeds in this data folder"
    )

    command = add(star, tables)
    command.add_argument("--design", choices=DESIGNS, default="rebuild")
    command.add_argument("--feeds", help="first apply the feeds in this data folder")
    command.add_argument(
        "--reset", action="store_true", help="replace the target's star"
    )
    command.add_argument(
        "--strict", action="store_true", help="refuse ambiguous sources"
    )

    command = add(dashboard, "store written by star")
    for name in SLICERS:
        command.add_argument(f"--{name.replace('_', '-')}", nargs="+", metavar="VALUE")

    command = add(to_database, "store written by star or load-sources", target=False)
    command.add_argument(
        "--reset", action="store_true", help="replace tables of the same names"
    )
    command.add_argument("url", help="JDBC address")
    command.add_argument(
        "--properties", type=Path, help="JSON file of connection properties"
    )

    for run in (generate, audit, release):
        add(run, data_folder)

    command = add(gate, "folder of .sql files and .md replies")
    command.add_argument(
        "--environment", required=True, help="where the scripts are meant to run"
    )
    command.add_argument("--approver")

    command = add(stream, data_folder)
    command.add_argument("--job", choices=STREAMS, required=True)
    command.add_argument(
        "--interval", help="keep polling, for example every '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add(query, data_folder, target=False)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--target", help="where the query stores its tables, if it has any"
    )
    command.add_argument(
        "--reset", action="store_true", help="let it replace the target's star"
    )
    command.add_argument("--output", help="new folder for the result as Parquet")

    add(show, "store of published tables", target=False).add_argument(
        "table", nargs="?"
    )
    add(sql, "store of published tables", target=False).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardstar").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (Refused, TablesExistError, QualityError, ReconciliationError) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _read_export_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv_export is None:
        return read_table(spark, args.source, EXPORT_RECORDS)
    return read_export(spark, args.source, args.csv_export)


def _read_sources(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    sources = TableStore(spark, args.source).latest() or read_tables(spark, args.source)
    return {**sources, **(read_tables(spark, args.feeds, FEEDS) if args.feeds else {})}


def _load_published_snapshot(spark: SparkSession, root: str) -> Snapshot:
    if snapshot := TableStore(spark, root).latest():
        return snapshot
    raise Refused(f"{root} holds no published tables")


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=80)


def _print_snapshot_summary(snapshot: Snapshot) -> None:
    for name in snapshot:
        print(name, snapshot.row_count(name), *snapshot.folders(name), sep="\t")

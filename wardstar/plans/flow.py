"""Restartable end-to-end pipeline: CSV exports to source tables, star schema and ward report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.sketches import fingerprint
from wardstar.operators.readmissions import READMISSION_FLAG
from wardstar.plans.dashboard import publish_reconciled
from wardstar.plans.source_refresh import refresh_sources
from wardstar.plans.star import Star, load_star
from wardstar.reporting.datasets import HEADLINE_METRICS
from wardstar.reporting.metrics import compute_metrics
from wardstar.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


def run_pipeline(records: DataFrame, root: str) -> Snapshot:
    """Refresh the ``sources``, ``star`` and ``report`` stores under ``root``.

    Each stage records a fingerprint of its input on completion, and is skipped while that input
    is unchanged. Returns a snapshot of the report store.
    """
    spark = records.sparkSession

    def run_stage(
        name: str, input_fingerprint: object, job: Callable[[TableStore], object]
    ) -> Snapshot:
        store = TableStore(spark, f"{root}/{name}")
        completion_marker = {"input": input_fingerprint}
        if (snapshot := store.latest()).notes.get("finished") == completion_marker:
            log.info("Stage %s is up to date", name)
            return snapshot
        job(store)
        return store.begin().publish(finished=completion_marker)

    content_hash = fingerprint(*records.columns).cast("string")
    records_fingerprint = list(records.agg(F.count("*"), content_hash).first())
    sources = run_stage(
        "sources", records_fingerprint, lambda store: refresh_sources(records, store)
    )
    export_no = sources.notes.get("export_no")
    sources_fingerprint = [export_no, sources.notes.get("fingerprint")]
    star = run_stage(
        "star", sources_fingerprint, lambda store: load_star(sources, store, reset=True)
    )
    return run_stage(
        "report",
        star.version,
        lambda store: publish_ward_report(Star(star), export_no, store),
    )


def publish_ward_report(
    star: Star, export_no: int | None, store: TableStore
) -> Snapshot:
    """Publish ``ward_report``, the headline metrics by facility and department name."""
    group_columns = ("facility_name", "department_name")
    metrics = (*HEADLINE_METRICS, "total_days")
    export_column = F.lit(export_no).cast("int").alias("export_no")
    draft = store.begin()
    draft.replace(
        "ward_report",
        compute_metrics(star, metrics, group_columns).select(
            *group_columns, export_column, *metrics
        ),
    )
    ward_totals = draft["ward_report"].withColumnsRenamed(
        {"readmission_count_30d": READMISSION_FLAG, "total_days": "length_of_stay_days"}
    )
    return publish_reconciled(
        draft, star.fact, compute_metrics(ward_totals, HEADLINE_METRICS)
    )

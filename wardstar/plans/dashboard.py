"""Publish report datasets from a stored star schema after reconciling them with the fact table."""

import math
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from wardstar.operators.calendars import STAY_DATES
from wardstar.operators.frames import create_literal_df
from wardstar.operators.readmissions import READMISSION_FLAG
from wardstar.operators.stays import StayProvider
from wardstar.plans.star import Star, fact_totals
from wardstar.reporting import datasets
from wardstar.reporting.metrics import (
    SlicedStayProvider,
    get_additive_columns,
    compute_breakdown,
)
from wardstar.session import map_concurrently, run_concurrently
from wardstar.sources.scratch import stage
from wardstar.sources.store import Draft, Snapshot, TableStore

DATASETS: Mapping[str, Callable[[StayProvider], DataFrame]] = {
    "readmission_detail": datasets.encounter_detail,
    "readmission_matrix": datasets.readmission_matrix,
    "readmission_top_diagnoses": datasets.top_diagnoses,
    "readmission_rate_by_facility_and_age": datasets.readmission_rate_breakdown,
    "length_by_department_and_facility": datasets.length_breakdown,
    "length_matrix": datasets.length_matrix,
    "length_recent_stays": datasets.recent_encounters,
    "cohort_counts": datasets.cohort_counts,
    "cohort_insurance_matrix": datasets.insurance_matrix,
    "cohort_demographics": datasets.demographic_slice,
    "overview": datasets.headline_figures,
    "calendar": datasets.calendar,
}

SLICERS = (
    "facility_name",
    "department_name",
    "diagnosis_description",
    "age_group",
    "gender",
    "insurance_type",
)

# Columns required by the datasets. The star schema is joined once for all of them.
_FLAT_COLUMNS = (
    "encounter_id",
    *STAY_DATES,
    "facility_name",
    "department_name",
    "icd10_code",
    "diagnosis_description",
    "age_group",
    "gender",
    "insurance_type",
    "zip_code",
    "length_of_stay_days",
    "encounter_count",
    "discharge_count",
    "index_discharge_flag",
    READMISSION_FLAG,
)


class ReconciliationError(RuntimeError):
    """Raised when report metrics differ from the fact table totals."""


def get_slicer_values(stays: StayProvider) -> DataFrame:
    """Return the distinct values of each ``slicer`` with their ``encounter_count``."""
    value_counts = compute_breakdown(
        stays, ["encounter_count"], {name: name for name in SLICERS}
    )
    return value_counts.withColumnsRenamed({"breakdown": "slicer", "member": "value"})


def refresh_dashboard(
    star: Star, store: TableStore, slicers: Mapping[str, Collection] | None = None
) -> Snapshot:
    """Atomically replace all ``DATASETS``, using the stays that match all ``slicers``.

    Also writes ``slicer_values`` for the unfiltered stays and the overview's ``reconciliation``.
    The selected ``slicers`` are saved in the store's ``notes``.
    """
    filters = {name: list(values) for name, values in (slicers or {}).items()}
    if unknown := sorted(set(filters).difference(SLICERS)):
        raise ValueError(f"Unknown slicers {unknown}; choose from {', '.join(SLICERS)}")
    stays = stage(star.select(*_FLAT_COLUMNS))
    filtered_stays = SlicedStayProvider(stays, filters)
    builders = {**DATASETS, "slicer_values": lambda _: get_slicer_values(stays)}
    draft = store.begin()
    map_concurrently(
        store.spark,
        lambda name: draft.replace(name, builders[name](filtered_stays)),
        builders,
    )
    draft.notes["slicers"] = filters
    fact = SlicedStayProvider(star, filters).select(
        *get_additive_columns(datasets.HEADLINE_METRICS)
    )
    return publish_reconciled(draft, fact, draft["overview"])


def publish_reconciled(
    draft: Draft, fact: DataFrame, report_totals: DataFrame
) -> Snapshot:
    """Publish ``draft`` only if its single-row ``report_totals`` match the fact table totals."""
    spark = draft.store.spark
    expected, reported = run_concurrently(
        spark, fact_totals(fact).first, report_totals.first
    )
    rows = [
        (metric, expected[metric], value, _metrics_match(expected[metric], value))
        for metric, value in reported.asDict().items()
    ]
    if differences := [row[:3] for row in rows if not row[3]]:
        raise ReconciliationError(f"Fact and report differ in {differences}")
    schema = "metric string, fact_value double, report_value double, is_match boolean"
    draft.replace("reconciliation", create_literal_df(spark, rows, schema))
    return draft.publish()


def _metrics_match(expected: float | None, reported: float | None) -> bool:
    """Compare counts exactly and ratios within a floating-point tolerance."""
    if isinstance(expected, float) and isinstance(reported, float):
        return math.isclose(expected, reported, rel_tol=1e-12)
    return expected == reported

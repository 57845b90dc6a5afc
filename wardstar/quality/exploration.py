"""Source exploration report covering table contents, join paths and data quality.

Statistics are computed in Spark. Only a few aggregates per table, column and rule are collected
to the driver, where they are formatted as findings.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardstar.catalog import SOURCE_TABLES
from wardstar.functions.dates import READMISSION_DAYS
from wardstar.operators.frames import create_literal_df
from wardstar.operators.grouping import aggregate_in_parts
from wardstar.operators.stays import SourceStayProvider
from wardstar.quality.profiling import profile_candidate_joins, profile_columns
from wardstar.quality.report import RuleResult, check_rules
from wardstar.reporting.datasets import headline_figures
from wardstar.session import run_concurrently
from wardstar.sources.store import Snapshot, TableStore

_TABLE_DESCRIPTIONS = {
    "facilities": "One row per hospital; gives its name and region.",
    "departments": "One row per ward; gives its name, type and beds.",
    "patients": "One row per registration; gives age, gender and insurance.",
    "encounters": "One row per stay; the grain of the fact and the base of every metric.",
    "diagnoses": "One row per diagnosis of a stay; gives the primary code.",
}

_METRIC_INPUTS = {
    "encounter_count": "encounter_id",
    "discharge_count": "discharge_date",
    "readmission_count_30d": "patient_id, admit_date and discharge_date",
    "readmission_rate_30d": "patient_id, admit_date and discharge_date",
    "average_length_of_stay": "admit_date and discharge_date",
}

# Report section and message for each pattern detected in the encounters.
_PATTERNS = {
    "open_stays": (
        "Key Findings",
        "encounters are open and have no length of stay yet.",
    ),
    "foreign_wards": (
        "Key Findings",
        "encounters name a department of another facility.",
    ),
    "busiest_patient": (
        "Key Findings",
        "encounters belong to the busiest patient id. If it is a placeholder for unidentified"
        " people, its readmissions aren't real.",
    ),
    "not_inpatient": (
        "Open Gaps",
        "encounters lie outside inpatient departments. They count unless the scope is narrowed.",
    ),
    "window_still_open": (
        "Open Gaps",
        "discharges are too recent for a full readmission window, so the latest rates are too low.",
    ),
}

SECTIONS = (
    "Summary",
    "Recommended Source Tables",
    "Join Path",
    "Data Quality Checks",
    "Metric Alignment",
    "Key Findings",
    "Open Gaps",
)


class Finding(NamedTuple):
    section: str
    subject: str
    figure: float | None
    needs_attention: bool
    statement: str


def explore_sources(sources: Mapping[str, DataFrame]) -> list[Finding]:
    """Profile the five source tables and return the findings in ``SECTIONS`` order."""
    rule_results, join_stats, column_stats, metrics, pattern_counts = run_concurrently(
        sources["encounters"].sparkSession,
        lambda: check_rules(sources, SOURCE_TABLES),
        lambda: profile_candidate_joins(sources).collect(),
        lambda: profile_columns(sources).collect(),
        lambda: headline_figures(SourceStayProvider(sources)).first(),
        lambda: _count_patterns(sources).first(),
    )
    findings = [
        _summary_finding(rule_results, metrics),
        *_table_findings(column_stats),
        *_join_findings(join_stats),
        *_rule_findings(rule_results),
        *_metric_findings(metrics),
        *_pattern_findings(pattern_counts),
    ]
    return sorted(findings, key=lambda finding: SECTIONS.index(finding.section))


def publish_exploration(
    sources: Mapping[str, DataFrame], store: TableStore
) -> Snapshot:
    """Publish the ``findings`` table and its Markdown rendering as the ``report`` text file."""
    findings = explore_sources(sources)
    findings_df = create_literal_df(
        store.spark,
        [(position, *finding) for position, finding in enumerate(findings, start=1)],
        "position int, section string, subject string, figure double, needs_attention boolean,"
        " statement string",
    )
    report_df = create_literal_df(
        store.spark, [(render_markdown(findings),)], "value string"
    )
    draft = store.begin()
    draft.replace("findings", findings_df)
    draft.replace("report", report_df, "text")
    return draft.publish()


def render_markdown(findings: list[Finding]) -> str:
    """Render the findings as Markdown, with one bullet list per section."""
    lines = ["# Source exploration"]
    for section, items in groupby(findings, key=lambda finding: finding.section):
        lines += ["", f"## {section}", ""]
        lines += [f"- `{item.subject}`: {item.statement}" for item in items]
    return "\n".join(lines)


def _count_patterns(sources: Mapping[str, DataFrame]) -> DataFrame:
    encounters = sources["encounters"]
    last_admit_date = encounters.agg(F.max("admit_date")).scalar()
    aggregates = [F.count("*").alias("visits")]
    visit_counts = aggregate_in_parts(
        encounters, ["patient_id"], aggregates, encounters.count()
    )
    max_visits = visit_counts.agg(F.max("visits")).scalar()
    departments = sources["departments"].withColumnRenamed(
        "facility_id", "ward_facility_id"
    )
    return (
        encounters.withColumn(
            "days_followed", F.datediff(last_admit_date, "discharge_date")
        )
        .join(departments, "department_id", "left")
        .agg(
            F.count_if(F.isnull("discharge_date")).alias("open_stays"),
            F.count_if(F.col("facility_id") != F.col("ward_facility_id")).alias(
                "foreign_wards"
            ),
            F.count_if(F.col("department_type") != "Inpatient").alias("not_inpatient"),
            F.count_if(F.col("days_followed") < READMISSION_DAYS).alias(
                "window_still_open"
            ),
        )
        .withColumn("busiest_patient", max_visits)
    )


def _summary_finding(rule_results: list[RuleResult], metrics: Row) -> Finding:
    blocking_count = sum(result.blocks_load for result in rule_results)
    statement = (
        f"{metrics.encounter_count:,} encounters have a patient, facility and department and can"
        f" be reported on. {blocking_count} of {len(rule_results)} quality rules would stop a strict load."
    )
    return Finding(
        "Summary", "stays", metrics.encounter_count, blocking_count > 0, statement
    )


def _table_findings(column_stats: list[Row]) -> Iterator[Finding]:
    row_counts = {column.table_name: column.row_count for column in column_stats}
    for table in SOURCE_TABLES:
        row_count = row_counts[table.name]
        statement = f"{_TABLE_DESCRIPTIONS[table.name]} {row_count:,} rows, keyed by {', '.join(table.key)}."
        yield Finding(
            "Recommended Source Tables",
            table.name,
            row_count,
            row_count == 0,
            statement,
        )
    for column in sorted(column_stats):
        if column.empty_count:
            subject = f"{column.table_name}.{column.column_name}"
            statement = (
                f"{column.empty_count:,} values are empty text, a member of its own."
            )
            yield Finding("Key Findings", subject, column.empty_count, True, statement)


def _join_findings(join_stats: list[Row]) -> Iterator[Finding]:
    stats_by_join = {
        (join.left_table, join.right_table, join.column_name): join
        for join in join_stats
    }
    for table in SOURCE_TABLES:
        for fk in table.foreign_keys:
            join = stats_by_join[table.name, fk.parent.name, fk.column]
            reverse_join = stats_by_join[fk.parent.name, table.name, fk.column]
            subject = f"{table.name}.{fk.column} = {fk.parent.name}.{fk.parent_column}"
            statement = (
                f"{join.matched_rows:,} of {join.left_rows:,} rows find their parent, and a parent"
                f" has up to {reverse_join.max_fan_out:,} of them."
            )
            drops_or_duplicates_rows = (
                join.matched_rows < join.left_rows or join.max_fan_out > 1
            )
            yield Finding(
                "Join Path",
                subject,
                join.match_rate,
                drops_or_duplicates_rows,
                statement,
            )


def _rule_findings(rule_results: list[RuleResult]) -> Iterator[Finding]:
    for result in rule_results:
        violation_count = result.violating_rows
        statement = (
            f"{violation_count:,} of {result.checked_rows:,} rows break this rule."
        )
        if result.blocks_load:
            statement += " That stops a strict load."
        subject = f"{result.table_name}.{result.rule_name}"
        yield Finding(
            "Data Quality Checks",
            subject,
            violation_count,
            violation_count > 0,
            statement,
        )


def _metric_findings(metrics: Row) -> Iterator[Finding]:
    for metric, value in metrics.asDict().items():
        value_text = (
            "It needs discharges." if value is None else f"It is {value:,.10g}."
        )
        statement = (
            f"Derived from the encounters' {_METRIC_INPUTS[metric]}. {value_text}"
        )
        yield Finding("Metric Alignment", metric, value, value is None, statement)


def _pattern_findings(pattern_counts: Row) -> Iterator[Finding]:
    for name, (section, message) in _PATTERNS.items():
        if count := pattern_counts[name]:
            yield Finding(section, name, count, True, f"{count:,} {message}")

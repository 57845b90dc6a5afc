"""Data quality report: violation counts per rule, and whether a load may proceed."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import ENCOUNTERS
from wardstar.functions.rules import (
    any_of,
    missing_values,
    overlong_values,
    uniform_key,
)
from wardstar.operators.diagnoses import filter_primary_diagnoses
from wardstar.operators.frames import count_table_rows, create_literal_df, union_frames
from wardstar.operators.grouping import aggregate_in_parts
from wardstar.quality.checks import find_orphan_keys, with_orphan_flags
from wardstar.schema import Table
from wardstar.sources.scratch import stage
from wardstar.sources.store import TableStore

TABLE_RULES = ("duplicate_key", "not_null", "too_long", "orphan")
STAY_RULES = ("several_primaries", "no_primary", "date_order")

# Warning-only rules. Violating any other rule blocks a strict load.
WARNING_RULES = ("no_primary", "date_order")

# Row-level rules. The others are evaluated per key, and a violation counts all rows with that key.
_ROW_RULES = ("not_null", "too_long", "orphan", "date_order")

_REPORT_SCHEMA = (
    "table_name string, rule_name string, severity string, checked_rows bigint,"
    " violating_rows bigint, blocks_load boolean"
)


class RuleResult(NamedTuple):
    table_name: str
    rule_name: str
    severity: str
    checked_rows: int
    violating_rows: int
    blocks_load: bool


class QualityReport(NamedTuple):
    rules: DataFrame
    may_load: bool


def check_rules(
    tables: Mapping[str, DataFrame], table_defs: Sequence[Table]
) -> list[RuleResult]:
    """Validate each table in ``table_defs``. A row counts once per rule, however many columns fail.

    One aggregation finds orphan keys across all tables, and a second counts the other violations.
    """
    row_counts = count_table_rows(tables)
    orphan_keys = stage(find_orphan_keys(tables, table_defs, sizes=row_counts))
    flags_df = union_frames(
        _flag_violations(tables, table, orphan_keys) for table in table_defs
    )
    key_columns = ("key_text", "key_number")
    aggregates = [
        F.count_if(name).alias(name) for name in ("rows", "primaries", *_ROW_RULES)
    ]
    key_rules = {
        "duplicate_key": (F.col("rows") > 1) & ~any_of(map(F.isnull, key_columns)),
        "several_primaries": F.col("primaries") > 1,
        "no_primary": F.col("primaries") == 0,
    }
    key_counts = aggregate_in_parts(
        flags_df, ("table_name", *key_columns), aggregates, sum(row_counts.values())
    )
    key_counts = key_counts.withColumns(
        {
            rule: F.when(is_violated, F.col("rows"))
            for rule, is_violated in key_rules.items()
        }
    )
    # With a single foreign key, per-value orphan counts can be summed without double-counting rows.
    single_fk_orphans = orphan_keys.filter(
        F.col("table_name").isin(
            [table.name for table in table_defs if len(table.foreign_keys) == 1]
        )
    ).select("table_name", F.col("row_count").alias("orphan"))
    totals = (
        key_counts.unionByName(single_fk_orphans, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in ("rows", *TABLE_RULES, *STAY_RULES)))
    )
    counts = {row.table_name: row.asDict() for row in totals.collect()}

    def build_result(table: Table, rule: str) -> RuleResult:
        row_count, violation_count = (
            counts.get(table.name, {}).get(name) or 0 for name in ("rows", rule)
        )
        severity = "warn" if rule in WARNING_RULES else "stop"
        blocks_load = severity == "stop" and violation_count > 0
        return RuleResult(
            table.name, rule, severity, row_count, violation_count, blocks_load
        )

    return [
        build_result(table, rule)
        for table in table_defs
        for rule in (*TABLE_RULES, *(STAY_RULES if table == ENCOUNTERS else ()))
    ]


def publish_quality_report(
    tables: Mapping[str, DataFrame], table_defs: Sequence[Table], store: TableStore
) -> QualityReport:
    """Publish the ``quality_report`` table and report whether a strict load may proceed."""
    rule_results = check_rules(tables, table_defs)
    may_load = not any(result.blocks_load for result in rule_results)
    draft = store.begin()
    draft.replace(
        "quality_report", create_literal_df(store.spark, rule_results, _REPORT_SCHEMA)
    )
    return QualityReport(draft.publish(may_load=may_load)["quality_report"], may_load)


def _flag_violations(
    tables: Mapping[str, DataFrame], table: Table, orphan_keys: DataFrame
) -> DataFrame:
    """Return each row's table name and key, with one violation flag per row-level rule.

    For encounters, primary diagnoses are unioned in so that ``rows`` and ``primaries`` can be
    counted by the same key.
    """
    df = tables[table.name]
    flags = dict.fromkeys(("primaries", *_ROW_RULES), F.lit(False)) | {
        "rows": F.lit(True),
        "not_null": any_of(missing_values(table).values()),
        "too_long": any_of(overlong_values(table).values()),
    }
    if len(table.foreign_keys) > 1:
        df = with_orphan_flags(tables, table, orphan_keys)
        flags["orphan"] = any_of(
            F.col(f"unknown_{fk.column}") for fk in table.foreign_keys
        )
    if table == ENCOUNTERS:
        flags["date_order"] = F.col("discharge_date") < F.col("admit_date")
    group_columns = (
        F.lit(table.name).alias("table_name"),
        *uniform_key(table, table.key),
    )
    flags_df = df.select(
        *group_columns, *(flag.alias(name) for name, flag in flags.items())
    )
    if table != ENCOUNTERS:
        return flags_df
    primary_diagnoses = filter_primary_diagnoses(tables["diagnoses"]).dropna(
        subset="encounter_id"
    )
    primary_flags_df = primary_diagnoses.select(
        *group_columns, F.lit(True).alias("primaries")
    )
    return flags_df.unionByName(primary_flags_df, allowMissingColumns=True)

"""Data quality checks that return the rows, keys or values violating a rule."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.catalog import FEED_BY_SOURCE, FEEDS
from wardstar.functions.rules import (
    any_of,
    missing_values,
    matching_condition_names,
    overlong_values,
)
from wardstar.operators.calendars import STAY_DATES
from wardstar.operators.diagnoses import count_descriptions, filter_primary_diagnoses
from wardstar.operators.frames import count_table_rows, create_literal_df, union_frames
from wardstar.operators.grouping import aggregate_in_parts
from wardstar.operators.skew import join_lookup
from wardstar.schema import TEXT, ForeignKey, Table
from wardstar.sources.scratch import stage


class QualityError(ValueError):
    """Raised when data fails quality checks required for publishing."""

    def __init__(self, findings: Mapping[str, int]):
        self.findings = dict(findings)
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(findings.items())
        )
        super().__init__(f"Refused because of {summary}")


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Run the named checks as one query and raise :class:`QualityError` if any returns rows."""
    violations_df = union_frames(
        df.select(F.lit(name).alias("check")) for name, df in violations.items()
    )
    if findings := dict(violations_df.groupBy("check").count().collect()):
        raise QualityError(findings)


def null_values(rows: DataFrame, table: Table, identity: Sequence[str]) -> DataFrame:
    """Return the ``identity`` columns and ``column_name`` for each null in a required column."""
    null_conditions = missing_values(table)
    return (
        rows.filter(any_of(null_conditions.values()))
        .select(
            *identity,
            F.explode(matching_condition_names(null_conditions)).alias("column_name"),
        )
        .distinct()
    )


def overlong_text(rows: DataFrame, table: Table, identity: Sequence[str]) -> DataFrame:
    """Return the ``identity`` columns and ``column_name`` for strings over their declared width."""
    lengths = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.width).alias("declared_width"),
            F.length(field.name).alias("actual_length"),
        )
        for field in table.fields
        if field.width
    ]
    return (
        rows.filter(any_of(overlong_values(table).values()))
        .select(*identity, F.inline(F.array(*lengths)))
        .filter(F.col("actual_length") > F.col("declared_width"))
        .distinct()
    )


def find_duplicate_keys(
    rows: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and any extra ``aggregates``."""
    return (
        rows.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame],
    child_tables: Iterable[Table],
    scope: Sequence[str] = (),
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each foreign key value that has no parent, with its child row count.

    Nulls are ignored. Parent and child must also match on the ``scope`` columns. All child and
    parent keys go through one aggregation, so there is a single shuffle and hot keys are reduced
    map-side. Pass the tables' row counts as ``sizes`` to bound the number of keys per task.
    """
    foreign_keys = [(child, fk) for child in child_tables for fk in child.foreign_keys]
    if not foreign_keys:
        schema = "table_name string, column_name string, missing_value string, row_count long"
        return create_literal_df(next(iter(tables.values())).sparkSession, [], schema)
    occurrences = defaultdict(list)
    for fk_index, (child, fk) in enumerate(foreign_keys):
        is_text = child.pick(fk.column)[0].dtype == TEXT
        occurrences[child.name].append(
            _key_occurrence(fk_index, fk.column, is_text, uses=1)
        )
        for parent in _get_parent_tables(child, fk):
            occurrences[parent].append(
                _key_occurrence(fk_index, fk.parent_column, is_text, uses=0)
            )

    fk_index = F.col("link_no")
    key_dfs = (
        tables[name].select(*scope, F.inline(F.array(*structs)))
        for name, structs in occurrences.items()
    )
    aggregates = (F.sum("uses").alias("row_count"), F.min("uses").alias("least_uses"))
    total_rows = (
        sum(sizes[name] * len(structs) for name, structs in occurrences.items())
        if sizes
        else 0
    )
    return (
        aggregate_in_parts(
            union_frames(key_dfs),
            (*scope, "link_no", "number", "text"),
            aggregates,
            total_rows,
        )
        .filter(F.col("least_uses") > 0)
        .select(
            *scope,
            F.lit([child.name for child, _ in foreign_keys])[fk_index].alias(
                "table_name"
            ),
            F.lit([fk.column for _, fk in foreign_keys])[fk_index].alias("column_name"),
            F.coalesce("text", F.col("number").cast("string")).alias("missing_value"),
            "row_count",
        )
        .filter(F.isnotnull("missing_value"))
    )


def with_orphan_flags(
    tables: Mapping[str, DataFrame], child: Table, orphan_keys: DataFrame | None = None
) -> DataFrame:
    """Add an ``unknown_<column>`` flag per foreign key, true for child rows with no parent.

    Joins against ``orphan_keys``, which is usually small, rather than the full parent tables.
    """
    child_df = tables[child.name]
    if orphan_keys is None:
        orphan_keys = stage(
            find_orphan_keys(tables, [child], sizes=count_table_rows(tables))
        )
    orphan_keys = orphan_keys.filter(F.col("table_name") == child.name)
    for fk in child.foreign_keys:
        lookup_df = orphan_keys.filter(F.col("column_name") == fk.column).select(
            F.col("missing_value")
            .try_cast(child_df.schema[fk.column].dataType)
            .alias(fk.column),
            F.lit(True).alias(f"unknown_{fk.column}"),
        )
        child_df = join_lookup(child_df, lookup_df, fk.column, how="left")
    return child_df.fillna({f"unknown_{fk.column}": False for fk in child.foreign_keys})


def _key_occurrence(fk_index: int, column: str, is_text: bool, uses: int) -> Column:
    """Build a struct for a child key, or a parent key if ``uses`` is 0. Numbers stay numeric."""
    number, text = (
        (F.lit(None), F.col(column)) if is_text else (F.col(column), F.lit(None))
    )
    return F.struct(F.lit(fk_index), number, text, F.lit(uses)).cast(
        "struct<link_no: int, number: bigint, text: string, uses: int>"
    )


def _get_parent_tables(child: Table, fk: ForeignKey) -> list[str]:
    """Return the parent table names. A feed message's parent may exist only in the parent feed."""
    if child in FEEDS and fk.parent in FEED_BY_SOURCE:
        return [fk.parent.name, FEED_BY_SOURCE[fk.parent].name]
    return [fk.parent.name]


def find_unexpected_values(
    rows: DataFrame, column: str, is_allowed: Column
) -> DataFrame:
    """Return each value failing ``is_allowed`` as a ``bad_value`` string with its ``row_count``."""
    return (
        rows.filter(~is_allowed)
        .groupBy(F.col(column).cast("string").alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_stays(encounters: DataFrame) -> DataFrame:
    """Find encounters sharing a patient, location and dates, with each group's min and max id."""
    return (
        encounters.groupBy("patient_id", "facility_id", "department_id", *STAY_DATES)
        .agg(
            F.count("*").alias("encounter_count"),
            F.min("encounter_id").alias("first_encounter_id"),
            F.max("encounter_id").alias("last_encounter_id"),
        )
        .filter(F.col("encounter_count") > 1)
    )


def find_primary_diagnosis_violations(
    encounters: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return encounters without exactly one primary diagnosis, with their diagnosis counts."""
    counts = diagnoses.groupBy("encounter_id").agg(
        F.count_if("is_primary").alias("primary_count"),
        F.count("*").alias("diagnosis_count"),
    )
    return (
        encounters.select("encounter_id")
        .join(counts, "encounter_id", "left")
        .fillna(0)
        .filter(F.col("primary_count") != 1)
    )


def find_date_order_violations(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Find discharges before admission and admissions before birth, with the gap in days."""
    birth_dates = patients.select("patient_id", "birth_date")
    joined_df = join_lookup(encounters, birth_dates, "patient_id", how="left")
    date_diffs = joined_df.select(
        "encounter_id",
        F.datediff("admit_date", "discharge_date").alias("discharge_before_admit"),
        F.datediff("birth_date", "admit_date").alias("admit_before_birth"),
    )
    return date_diffs.unpivot("encounter_id", None, "rule_name", "days_early").filter(
        "days_early > 0"
    )


def find_conflicting_descriptions(diagnoses: DataFrame) -> DataFrame:
    """Return conflicting descriptions of primary codes, flagging the one retained (the max)."""
    description_counts = count_descriptions(filter_primary_diagnoses(diagnoses))
    conflicts = (
        description_counts.groupBy("icd10_code")
        .agg(
            F.max("diagnosis_description").alias("greatest"),
            F.count("*").alias("descriptions"),
        )
        .filter(F.col("descriptions") > 1)
    )
    is_greatest = F.col("diagnosis_description") == F.col("greatest")
    return join_lookup(description_counts, conflicts, "icd10_code").select(
        "icd10_code",
        "diagnosis_description",
        "row_count",
        is_greatest.alias("is_greatest"),
    )

"""Data quality checks, profiling and exploration for the source tables and their feeds."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.catalog import (
    ACCEPTED_RANGES,
    ACCEPTED_VALUES,
    DIAGNOSES,
    ENCOUNTERS,
    FEEDS,
    PATIENTS,
    SOURCE_TABLES,
)
from wardstar.functions.rules import any_of
from wardstar.operators.frames import count_table_rows, union_frames
from wardstar.quality import checks, profiling
from wardstar.quality.exploration import publish_exploration
from wardstar.quality.report import publish_quality_report
from wardstar.schema import Table
from wardstar.sources.parquet import read_table, read_tables
from wardstar.sources.store import TableStore

SOURCES_AND_FEEDS = (*SOURCE_TABLES, *FEEDS)


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report each rule's violation count and whether it would block a strict load."""
    tables = read_tables(spark, data_dir, SOURCES_AND_FEEDS)
    return publish_quality_report(
        tables, SOURCES_AND_FEEDS, TableStore(spark, target)
    ).rules


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required feed columns, with one row per message and column."""
    return _check_feeds(
        spark, data_dir, partial(checks.null_values, identity=["message_id"])
    )


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their declared width, with one row per message and column."""
    return _check_feeds(
        spark, data_dir, partial(checks.overlong_text, identity=["message_id"])
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed. A ``message_count`` of 1 indicates a redelivery."""

    def find_duplicates(messages: DataFrame, feed: Table) -> DataFrame:
        message_count = F.count_distinct("message_id").alias("message_count")
        return checks.find_duplicate_keys(messages, feed.key, message_count).select(
            F.concat_ws("|", *feed.key).alias("record_key"),
            "row_count",
            "message_count",
        )

    return _check_feeds(spark, data_dir, find_duplicates)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the sources and feeds, with a row count for each."""
    tables = read_tables(spark, data_dir, SOURCES_AND_FEEDS)
    return checks.find_orphan_keys(
        tables, SOURCES_AND_FEEDS, sizes=count_table_rows(tables)
    )


def check_one_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters that do not have exactly one primary diagnosis."""
    return checks.find_primary_diagnosis_violations(
        read_table(spark, data_dir, ENCOUNTERS), read_table(spark, data_dir, DIAGNOSES)
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters where discharge precedes admission or admission precedes birth."""
    return checks.find_date_order_violations(
        read_table(spark, data_dir, ENCOUNTERS), read_table(spark, data_dir, PATIENTS)
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[tuple[str, str], Collection] = ACCEPTED_VALUES,
    ranges: Mapping[tuple[str, str], tuple] = ACCEPTED_RANGES,
) -> DataFrame:
    """Find source values outside the accepted ``values`` or ``ranges`` for their column."""
    tables = read_tables(spark, data_dir)
    rules = [
        *(
            (table, name, F.col(name).isin(*allowed))
            for (table, name), allowed in values.items()
        ),
        *(
            (table, name, F.col(name).between(*bounds))
            for (table, name), bounds in ranges.items()
        ),
    ]
    return union_frames(
        checks.find_unexpected_values(tables[table], name, is_valid).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "*"
        )
        for table, name, is_valid in rules
    )


def check_diagnosis_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting descriptions for the same primary diagnosis code."""
    return checks.find_conflicting_descriptions(read_table(spark, data_dir, DIAGNOSES))


def check_duplicate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays recorded under multiple encounter IDs. All metrics count each duplicate."""
    return checks.find_duplicate_stays(read_table(spark, data_dir, ENCOUNTERS))


def excluded_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters excluded from the star schema and reports, flagging each orphaned key."""
    flag_columns = [f"unknown_{fk.column}" for fk in ENCOUNTERS.foreign_keys]
    encounters = checks.with_orphan_flags(read_tables(spark, data_dir), ENCOUNTERS)
    return encounters.filter(any_of(map(F.col, flag_columns))).select(
        "encounter_id", *flag_columns
    )


def profile_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return row, null and empty counts per column, and save them as JSON with the keys."""
    tables = read_tables(spark, data_dir, SOURCES_AND_FEEDS)
    store = TableStore(spark, target)
    return profiling.publish_profile(tables, SOURCES_AND_FEEDS, store)["column_profile"]


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check single-column and composite candidate keys in the sources for uniqueness and nulls."""
    return profiling.profile_candidate_keys(read_tables(spark, data_dir))


def discover_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rate and fan-out for candidate joins on ID columns shared by source tables."""
    return profiling.profile_candidate_joins(read_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each source column in a single pass, without a large shuffle."""
    return profiling.estimate_cardinalities(read_tables(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return findings on source tables, joins, quality, metrics and gaps, and save as Markdown."""
    return publish_exploration(read_tables(spark, data_dir), TableStore(spark, target))[
        "findings"
    ]


def _check_feeds(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_frames(
        check(read_table(spark, data_dir, feed), feed).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    )

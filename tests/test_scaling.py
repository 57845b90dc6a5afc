"""Tests for query results and physical plans with many partitions and one hot key."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_sorted_rows, settings
from wardstar.catalog import ENCOUNTERS
from wardstar.operators import skew
from wardstar.operators.numbering import with_row_number
from wardstar.operators.readmissions import flag_readmissions
from wardstar.queries import readmissions, readmissions_sql, reports, reports_sql
from wardstar.streaming.coding_delay import join_discharges_to_codings

# Disable automatic broadcast joins and partition coalescing so small inputs behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": 32,
}

STAY_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed_encounters(spark):
    """Return encounters where a third of the rows have the same patient ID and dates."""
    row_id = F.col("id")
    is_hot_key = row_id % 3 == 0
    admit_date = F.date_add(
        F.lit("2025-01-01"), F.when(is_hot_key, 0).otherwise(row_id % 365).cast("int")
    )
    return spark.range(STAY_COUNT, numPartitions=16).select(
        F.md5(row_id.cast("string")).alias("encounter_id"),
        F.when(is_hot_key, "hot")
        .otherwise((row_id % 20_000).cast("string"))
        .alias("patient_id"),
        admit_date.alias("admit_date"),
        F.date_sub(admit_date, 1).alias("discharge_date"),
    )


def largest_task_share(df) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == STAY_COUNT
    return max(partition_sizes) / STAY_COUNT


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detects_only_the_hot_key(skewed_encounters):
    assert skew.hot_keys(skewed_encounters, "patient_id") == ["hot"]


@pytest.mark.parametrize("rule", ["next", "any"])
def test_flag_readmissions_distributes_hot_key_across_tasks(skewed_encounters, rule):
    assert largest_task_share(flag_readmissions(skewed_encounters, rule)) < 0.1


def test_lookup_join_splits_skewed_partition_unlike_plain_join(skewed_encounters):
    counts_df = skewed_encounters.groupBy("patient_id").count()
    plain_join_df = skewed_encounters.join(counts_df, "patient_id")
    lookup_join_df = skew.join_lookup(skewed_encounters, counts_df, "patient_id")
    assert largest_task_share(plain_join_df) > 1 / 3
    assert largest_task_share(lookup_join_df) < 0.1

    aggregated_df = lookup_join_df.groupBy("patient_id").agg(
        F.max("encounter_id"), F.max("count")
    )
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_group_minimum_distributes_hot_key_across_tasks(skewed_encounters):
    result_df = skew.with_group_minimum(
        skewed_encounters, ["patient_id"], "encounter_id", "least"
    )
    expected_df = skewed_encounters.groupBy("patient_id").agg(F.min("encounter_id"))
    assert largest_task_share(result_df) < 0.1
    assert collect_sorted_rows(
        result_df.select("patient_id", "least").distinct()
    ) == collect_sorted_rows(expected_df)


def test_discharge_coding_join_distributes_hot_key_across_tasks(
    spark, skewed_encounters
):
    timestamp_literal = "TIMESTAMP_NTZ '2026-01-10 00:00:00'"
    discharges_df = skewed_encounters.selectExpr(
        "patient_id AS encounter_id",
        "xxhash64(encounter_id) AS encounter_message_id",
        f"{timestamp_literal} AS discharged_at",
    )
    codings_df = (
        skewed_encounters.select("patient_id")
        .distinct()
        .selectExpr(
            "patient_id AS encounter_id",
            "1 AS diagnosis_message_id",
            f"{timestamp_literal} AS coded_at",
            "'A1' AS icd10_code",
        )
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": False}):
        assert (
            largest_task_share(join_discharges_to_codings(discharges_df, codings_df))
            < 0.1
        )


@pytest.mark.parametrize(
    ("query", "hot", "scans", "exchanges"),
    [
        (readmissions.readmission_any, [], 1, 1),
        (readmissions.readmission_rule_comparison, [], 1, 2),
        (readmissions.readmission_rule_comparison, ["P-UNKNOWN"], 4, 10),
        (readmissions.readmission_chains, [], 1, 1),
        (readmissions.readmission_chains, ["P-UNKNOWN"], 1, 2),
    ],
)
def test_skew_handling_is_applied_once_per_query(
    spark, data_dir, monkeypatch, query, hot, scans, exchanges
):
    mock_results = [hot]
    monkeypatch.setattr(skew, "hot_keys", lambda *_: mock_results.pop())
    result_df = query(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert (plan.count("FileScan"), plan.count("Exchange hash")) == (scans, exchanges)
    assert_matches_sql(
        result_df, getattr(readmissions_sql, query.__name__.upper()), data_dir
    )


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_row_numbers_are_consecutive_across_partitions(spark, count):
    numbered_df = with_row_number(
        spark.range(count).repartition(5), [F.desc("id")], "place", start=7
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(reversed(range(count)), start=7)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (readmissions.readmission_chains, readmissions_sql.READMISSION_CHAINS),
        (reports.readmission_rate_by_segment, reports_sql.READMISSION_RATE_BY_SEGMENT),
    ],
    ids=["chains", "segments"],
)
def test_results_do_not_depend_on_partitioning(
    spark, data_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_report_prunes_unused_columns_and_joins(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(reports.los_breakdown(spark, data_dir))
    for pruned_name in (
        "diagnoses",
        "Window",
        "birth_date",
        *ENCOUNTERS.key,
        "admission_type",
    ):
        assert pruned_name not in plan


def test_patient_lookup_filter_is_pushed_down_to_scans(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(readmissions.patient_lookup(spark, data_dir, "P7"))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "patient_id" in line
    ]
    assert scans and all("EqualTo(patient_id,P7)" in scan for scan in scans)

"""Readmission flag audits: rule comparison, stale flag detection and sampling for review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.catalog import ENCOUNTER_FEED
from wardstar.functions.dates import in_window
from wardstar.operators.changes import get_latest_valid_messages, upsert
from wardstar.operators.readmissions import (
    READMISSION_FLAG,
    flag_readmissions,
    with_return_dates,
)
from wardstar.operators.skew import join_lookup
from wardstar.operators.stays import StayProvider, filter_discharged
from wardstar.sources.scratch import stage

SAMPLE_BUCKETS = 1024


def compare_readmission_rules(
    encounters: DataFrame, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count discharges and each matching rule's readmissions per facility and ``window_days``.

    Stays are matched once using the longest window; shorter windows reuse those return dates.
    """
    matched = with_return_dates(encounters, max(windows))

    def count_readmissions(return_date_col: str) -> Column:
        return F.count_if(
            in_window("discharge_date", return_date_col, F.col("window_days"))
        )

    return (
        filter_discharged(matched)
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .groupBy("facility_id", "window_days")
        .agg(
            F.count("*").alias("discharge_count"),
            count_readmissions("next_admit_date").alias("next_rule_count"),
            count_readmissions("first_return_date").alias("any_rule_count"),
        )
    )


def find_stale_flags(encounters: DataFrame, messages: DataFrame) -> DataFrame:
    """Return existing stays whose flag under the 'any' rule changes once the feed is applied.

    An insert-only load would leave these flags stale. Flags are recomputed only for patients who
    are referenced by a message or whose encounter it updates.
    """
    columns = ("encounter_id", "patient_id", "admit_date", "discharge_date")
    changes = stage(
        get_latest_valid_messages(messages, ENCOUNTER_FEED).select(*columns)
    )
    superseded = encounters.join(changes, "encounter_id", "left_semi")
    affected_patients = (
        superseded.select("patient_id").union(changes.select("patient_id")).distinct()
    )
    before = stage(
        join_lookup(
            encounters.select(*columns), affected_patients, "patient_id", how="semi"
        )
    )
    after = upsert(
        before.withColumn("has_message", F.lit(False)),
        changes.withColumn("has_message", F.lit(True)),
        ["encounter_id"],
    )
    old_flags = flag_readmissions(before, "any").select(
        "encounter_id", F.col(READMISSION_FLAG).alias("old_flag")
    )
    new_flags = flag_readmissions(after, "any").withColumnRenamed(
        READMISSION_FLAG, "new_flag"
    )
    return (
        old_flags.join(new_flags, "encounter_id")
        .filter(F.col("old_flag") != F.col("new_flag"))
        .select("encounter_id", "old_flag", "new_flag", "has_message")
    )


def sample_for_review(stays: StayProvider, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` discharges per facility and flag, including each ``stratum_size``.

    Rows are ranked by a hash of the seed and encounter ID, so the stratified sample is uniform and
    deterministic. A top-N pass per hash bucket runs first, so no task processes a whole stratum.
    """
    stratum_cols = ["facility_id", READMISSION_FLAG]
    sample_hash = F.xxhash64(F.lit(seed), "encounter_id")
    bucket_window = Window.partitionBy(
        *stratum_cols, F.pmod(sample_hash, F.lit(SAMPLE_BUCKETS))
    )
    candidates = (
        filter_discharged(stays.select("encounter_id", "discharge_date", *stratum_cols))
        .withColumn(
            "place",
            F.row_number().over(bucket_window.orderBy(sample_hash, "encounter_id")),
        )
        .withColumn(
            "bucket_size", F.when(F.col("place") == 1, F.count("*").over(bucket_window))
        )
        .filter(F.col("place") <= size)
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    return (
        candidates.withColumn("stratum_size", F.sum("bucket_size").over(stratum_window))
        .withColumn(
            "place",
            F.row_number().over(stratum_window.orderBy(sample_hash, "encounter_id")),
        )
        .filter(F.col("place") <= size)
        .select("encounter_id", *stratum_cols, "stratum_size")
    )

"""Group each patient's stays into episodes of care and readmission chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import READMISSION_DAYS, in_window
from wardstar.operators.numbering import with_row_number
from wardstar.operators.skew import route_hot_keys


def merge_episodes(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Merge a patient's stays that share a day, directly or transitively, into one row per episode.

    Stays that are open or end before they start are ignored. Pre-aggregating by patient, admission
    date and facility bounds the window partition size regardless of a patient's number of stays.
    """
    daily_admissions = (
        encounters.filter(F.col("discharge_date") >= F.col("admit_date"))
        .groupBy("patient_id", "admit_date", "facility_id")
        .agg(
            F.max("discharge_date").alias("discharge_date"), F.count("*").alias("stays")
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "admit_date", "facility_id"
    )
    max_prior_discharge = F.max("discharge_date").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episodes = (
        daily_admissions.withColumn(
            "after_gap", F.col("admit_date") > max_prior_discharge
        )
        .withColumn("episode_no", F.count_if("after_gap").over(patient_window))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("admit_date").alias("episode_start"),
            F.max("discharge_date").alias("episode_end"),
            F.sum("stays").alias("encounter_count"),
            F.count_distinct("facility_id").alias("facility_count"),
        )
    )
    next_start = F.lead("episode_start").over(
        Window.partitionBy("patient_id").orderBy("episode_no")
    )
    readmitted = in_window("episode_end", next_start, days).cast("int")
    return episodes.withColumn("readmission_30d_flag", readmitted).drop("episode_no")


def build_readmission_chains(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return one row per maximal sequence of consecutive stays linked by readmissions."""
    chains = route_hot_keys(
        "patient_id",
        encounters.select("patient_id", "admit_date", "encounter_id", "discharge_date"),
        ordinary=lambda stays: _chains_by_window(stays, days),
        hot=lambda stays: _chains_by_position(stays, days),
    )
    return chains.select(
        "first_encounter_id",
        "patient_id",
        "last_encounter_id",
        "first_admit_date",
        "last_admit_date",
        "chain_length",
    )


def _chains_by_window(encounters: DataFrame, days: int) -> DataFrame:
    """Build chains by forward-filling each chain's first stay, using one sort per patient."""
    patient_window = Window.partitionBy("patient_id").orderBy(
        "admit_date", "encounter_id"
    )
    link_cols = {
        "place": F.row_number().over(patient_window).cast("long"),
        "follows": in_window(
            F.lag("discharge_date").over(patient_window), "admit_date", days
        ),
        "is_followed": in_window(
            "discharge_date", F.lead("admit_date").over(patient_window), days
        ),
    }
    chain_start = F.when(
        ~F.col("follows"), F.struct("place", "encounter_id", "admit_date")
    )
    return (
        encounters.withColumns(link_cols)
        .withColumn(
            "opening", F.last(chain_start, ignorenulls=True).over(patient_window)
        )
        .filter(F.col("follows") & ~F.col("is_followed"))
        .select(
            "patient_id",
            F.col("opening.encounter_id").alias("first_encounter_id"),
            F.col("encounter_id").alias("last_encounter_id"),
            F.col("opening.admit_date").alias("first_admit_date"),
            F.col("admit_date").alias("last_admit_date"),
            (F.col("place") - F.col("opening.place") + 1).alias("chain_length"),
        )
    )


def _chains_by_position(encounters: DataFrame, days: int) -> DataFrame:
    """Build chains from global row numbers, distributing a hot patient key across tasks.

    A self-join links each stay to the next row, and consecutive links form a chain (gaps and
    islands).
    """
    stays = with_row_number(
        encounters, ["patient_id", "admit_date", "encounter_id"], "position"
    )
    next_stays = stays.select(
        (F.col("position") - 1).alias("position"),
        "patient_id",
        F.col("encounter_id").alias("next_id"),
        F.col("admit_date").alias("next_admit_date"),
    )
    links = stays.join(next_stays, ["position", "patient_id"]).filter(
        in_window("discharge_date", "next_admit_date", days)
    )
    return (
        with_row_number(links, ["position"], "link_no")
        .groupBy("patient_id", (F.col("position") - F.col("link_no")).alias("chain"))
        .agg(
            F.min_by("encounter_id", "position").alias("first_encounter_id"),
            F.max_by("next_id", "position").alias("last_encounter_id"),
            F.min("admit_date").alias("first_admit_date"),
            F.max("next_admit_date").alias("last_admit_date"),
            (F.count("*") + 1).alias("chain_length"),
        )
        .drop("chain")
    )

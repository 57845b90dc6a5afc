"""Select one primary diagnosis per stay and one description per code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return the diagnoses flagged as primary."""
    return diagnoses.filter(F.col("is_primary"))


def with_primary_diagnosis(
    stays: DataFrame, diagnoses: DataFrame, required: bool = False
) -> DataFrame:
    """Add ``icd10_code`` from the stay's primary diagnosis with the lowest sequence number.

    Stays without a primary diagnosis get null, or are dropped if ``required`` is true.
    """
    primary_codes = (
        filter_primary_diagnoses(diagnoses)
        .groupBy("encounter_id")
        .agg(F.min_by("icd10_code", "diagnosis_sequence").alias("icd10_code"))
    )
    return stays.join(primary_codes, "encounter_id", "inner" if required else "left")


def count_descriptions(diagnoses: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``primary_count`` for each code and description."""
    return diagnoses.groupBy("icd10_code", "diagnosis_description").agg(
        F.count("*").alias("row_count"), F.count_if("is_primary").alias("primary_count")
    )


def get_code_descriptions(diagnoses: DataFrame) -> DataFrame:
    """Return each code's lexicographically largest description, overall and among primary rows.

    ``max`` on strings forces a sort aggregate, so a hash aggregate reduces the input first.
    """
    primary_description = F.when(
        F.col("primary_count") > 0, F.col("diagnosis_description")
    )
    return (
        count_descriptions(diagnoses)
        .groupBy("icd10_code")
        .agg(
            F.max("diagnosis_description").alias("diagnosis_description"),
            F.max(primary_description).alias("primary_description"),
        )
    )

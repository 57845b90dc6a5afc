"""Stays: the encounters whose patient, facility and department exist, with their outcomes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.ages import age_at, age_band
from wardstar.functions.dates import date_key, length_of_stay
from wardstar.operators.diagnoses import (
    get_code_descriptions,
    filter_primary_diagnoses,
    with_primary_diagnosis,
)
from wardstar.operators.readmissions import (
    READMISSION_FLAG,
    ReadmissionRule,
    flag_and_join_patients,
)
from wardstar.operators.skew import join_lookup


def _is_discharged() -> Column:
    return F.isnotnull("discharge_date").cast("int")


DERIVED_COLUMNS = {
    "length_of_stay_days": length_of_stay,
    "encounter_count": lambda: F.lit(1),
    "discharge_count": _is_discharged,
    "index_discharge_flag": _is_discharged,
    "admit_date_key": lambda: date_key("admit_date"),
    "discharge_date_key": lambda: date_key("discharge_date"),
    "age_group": age_band,
    "age_group_key": lambda: age_band(as_key=True),
}


class StayProvider(Protocol):
    """Interface for sources that return one row per stay with the requested columns.

    Reports accept a :class:`SourceStayProvider`, a stored star schema or a denormalized DataFrame.
    """

    def select(self, *columns: str) -> DataFrame: ...


@dataclass(frozen=True)
class SourceStayProvider:
    """Computes stays directly from the source tables, using only the joins that a query needs.

    The available columns are those of encounters, patients, facilities and departments, the
    ``DERIVED_COLUMNS``, ``age_at_admit``, ``readmission_30d_flag``, ``icd10_code`` and
    ``diagnosis_description``. With ``complete_only``, a stay must also be discharged and have a
    primary diagnosis.
    """

    tables: Mapping[str, DataFrame]
    rule: ReadmissionRule = "next"
    complete_only: bool = False

    def select(self, *columns: str) -> DataFrame:
        encounters = self.tables["encounters"]
        patients = self.tables["patients"]
        diagnoses = self.tables["diagnoses"]
        # Flag before joining: an orphaned encounter is not a stay but still counts as a readmission.
        if READMISSION_FLAG in columns:
            stays = flag_and_join_patients(encounters, patients, self.rule)
        else:
            stays = join_lookup(encounters, patients, "patient_id")
        if self.complete_only:
            stays = with_primary_diagnosis(
                filter_discharged(stays), diagnoses, required=True
            )
        elif {"icd10_code", "diagnosis_description"}.intersection(columns):
            stays = with_primary_diagnosis(stays, diagnoses)
        # Use the encounter's facility_id rather than the department's.
        stays = stays.join(
            self.tables["departments"].drop("facility_id"), "department_id"
        )
        stays = stays.join(self.tables["facilities"], "facility_id")
        if "diagnosis_description" in columns:
            descriptions = get_code_descriptions(filter_primary_diagnoses(diagnoses))
            stays = join_lookup(stays, descriptions, "icd10_code", how="left")
        derived_columns = {
            name: build() for name, build in DERIVED_COLUMNS.items() if name in columns
        }
        return (
            stays.withColumn("age_at_admit", age_at())
            .withColumns(derived_columns)
            .select(*columns)
        )

    def of_patient(self, patient_id: str) -> Self:
        """Return a provider for one patient's stays.

        Flags don't depend on other patients, so the filter is pushed down to the scans.
        """
        patient_filter = F.col("patient_id") == patient_id
        filtered_tables = {
            name: self.tables[name].filter(patient_filter)
            for name in ("encounters", "patients")
        }
        return replace(self, tables={**self.tables, **filtered_tables})


def filter_discharged(stays: DataFrame) -> DataFrame:
    """Return the stays that have a discharge date, and therefore a length of stay."""
    return stays.filter(F.isnotnull("discharge_date"))


def filter_by_department(
    encounters: DataFrame, departments: DataFrame, condition: Column
) -> DataFrame:
    """Return the encounters whose department exists and satisfies ``condition``."""
    department_ids = departments.filter(condition).select("department_id")
    return encounters.join(department_ids, "department_id", "left_semi").select(
        *encounters.columns
    )

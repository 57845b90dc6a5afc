"""Input schemas: five source tables, their change feeds, CSV exports and agent outputs."""

from datetime import date

from wardstar.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    Table,
)

FACILITIES = Table(
    "facilities",
    (
        Field("facility_id", BIGINT),
        Field("facility_name", TEXT, 100),
        Field("region", TEXT, 50),
    ),
    key=("facility_id",),
)

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", BIGINT),
        Field("facility_id", BIGINT),
        Field("department_name", TEXT, 100),
        Field("department_type", TEXT, 50),
        Field("bed_count", INT),
    ),
    key=("department_id",),
    foreign_keys=(ForeignKey("facility_id", FACILITIES),),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", TEXT, 20),
        Field("mrn", TEXT, 20),
        Field("birth_date", DATE),
        Field("gender", TEXT, 1),
        Field("insurance_type", TEXT, 50),
        Field("zip_code", TEXT, 10),
    ),
    key=("patient_id",),
)

ENCOUNTERS = Table(
    "encounters",
    (
        Field("encounter_id", TEXT, 20),
        Field("patient_id", TEXT, 20),
        Field("facility_id", BIGINT),
        Field("department_id", BIGINT),
        Field("admit_date", DATE),
        Field("discharge_date", DATE, required=False),
        Field("admission_type", TEXT, 20),
        Field("discharge_disposition", TEXT, 50),
    ),
    key=("encounter_id",),
    foreign_keys=(
        ForeignKey("facility_id", FACILITIES),
        ForeignKey("department_id", DEPARTMENTS),
        ForeignKey("patient_id", PATIENTS),
    ),
)

DIAGNOSES = Table(
    "diagnoses",
    (
        Field("encounter_id", TEXT, 20),
        Field("diagnosis_sequence", INT),
        Field("icd10_code", TEXT, 10),
        Field("diagnosis_description", TEXT, 200),
        Field("is_primary", BOOLEAN),
    ),
    key=("encounter_id", "diagnosis_sequence"),
    foreign_keys=(ForeignKey("encounter_id", ENCOUNTERS),),
)

SOURCE_TABLES = (FACILITIES, DEPARTMENTS, PATIENTS, ENCOUNTERS, DIAGNOSES)

# Placeholder IDs are shared by all unidentified patients, so they don't identify one person.
PLACEHOLDER_PATIENTS = ("P-UNKNOWN",)

# Accepted values and inclusive ranges, keyed by table and column.
ACCEPTED_VALUES = {
    ("patients", "gender"): ("F", "M", "U"),
    ("encounters", "admission_type"): (
        "Emergent",
        "Unplanned",
        "Scheduled",
        "Trauma",
        "Newborn",
    ),
    ("departments", "department_type"): (
        "Inpatient",
        "Observation",
        "Outpatient",
        "Rehabilitation",
    ),
}
ACCEPTED_RANGES = {
    ("departments", "bed_count"): (1, 500),
    ("patients", "birth_date"): (date(1905, 1, 1), date(2025, 12, 31)),
}

MESSAGE_FIELDS = (
    Field("message_id", BIGINT),
    Field("changed_at", TIMESTAMP),
    Field("received_at", TIMESTAMP),
)


def _make_feed_table(name: str, source: Table) -> Table:
    """Define a change feed of full-row after-images, with the source table's constraints."""
    return Table(name, MESSAGE_FIELDS + source.fields, source.key, source.foreign_keys)


PATIENT_FEED = _make_feed_table("patient_feed", PATIENTS)
ENCOUNTER_FEED = _make_feed_table("encounter_feed", ENCOUNTERS)
DIAGNOSIS_FEED = _make_feed_table("diagnosis_feed", DIAGNOSES)

FEED_BY_SOURCE = {
    PATIENTS: PATIENT_FEED,
    ENCOUNTERS: ENCOUNTER_FEED,
    DIAGNOSES: DIAGNOSIS_FEED,
}
FEEDS = tuple(FEED_BY_SOURCE.values())

EXPORT_RECORDS = Table(
    "export_records",
    (
        Field("export_no", INT),
        Field("table_name", TEXT),
        Field("file_id", BIGINT),
        Field("record_no", BIGINT),
        Field("record_text", TEXT),
    ),
    key=("export_no", "table_name", "file_id", "record_no"),
)

_APPROVAL_FIELDS = (
    Field("target_environment", TEXT, required=False),
    Field("approved_by", TEXT, required=False),
)

AGENT_PAYLOADS = Table(
    "agent_payloads",
    (
        Field("response_id", BIGINT),
        Field("payload", TEXT, required=False),
        *_APPROVAL_FIELDS,
    ),
    key=("response_id",),
)

SAVED_REPLIES = Table(
    "saved_replies",
    (Field("reply_id", BIGINT), Field("markdown", TEXT, required=False)),
    key=("reply_id",),
)

SQL_SCRIPTS = Table(
    "sql_scripts",
    (
        Field("script_id", BIGINT),
        Field("sql_text", TEXT, required=False),
        *_APPROVAL_FIELDS,
    ),
    key=("script_id",),
)

INPUT_TABLES = (
    *SOURCE_TABLES,
    *FEEDS,
    EXPORT_RECORDS,
    AGENT_PAYLOADS,
    SAVED_REPLIES,
    SQL_SCRIPTS,
)

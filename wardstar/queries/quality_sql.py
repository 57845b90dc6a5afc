"""DuckDB SQL equivalents of the data quality and profiling queries."""

from itertools import permutations

from wardstar.catalog import FEED_BY_SOURCE, FEEDS, SOURCE_TABLES
from wardstar.quality.profiling import KEY_CANDIDATES
from wardstar.queries.shared_sql import STAYS, has_null, exceeds_max_length, union_all
from wardstar.schema import TEXT, ForeignKey, Table

_CHECKED_TABLES = (*SOURCE_TABLES, *FEEDS)


def _is_orphan(table: Table, fk: ForeignKey) -> str:
    parents = [fk.parent]
    if table in FEEDS and fk.parent in FEED_BY_SOURCE:
        parents.append(FEED_BY_SOURCE[fk.parent])
    not_exists_clauses = (
        f"NOT EXISTS (FROM {parent.name} p WHERE p.{fk.column} = t.{fk.column})"
        for parent in parents
    )
    return f"({fk.column} IS NOT NULL AND {' AND '.join(not_exists_clauses)})"


def _rules(table: Table) -> list[tuple[str, str, str]]:
    """Return each rule's name, severity and violation predicate, using the table alias ``t``."""
    key_condition = " AND ".join(f"o.{name} = t.{name}" for name in table.key)
    orphan_condition = " OR ".join(_is_orphan(table, fk) for fk in table.foreign_keys)
    primary_count = "(SELECT count(*) FROM diagnoses WHERE encounter_id = t.encounter_id AND is_primary)"
    rules = [
        ("not_null", "stop", has_null(table)),
        ("too_long", "stop", exceeds_max_length(table)),
        (
            "duplicate_key",
            "stop",
            f"(SELECT count(*) FROM {table.name} o WHERE {key_condition}) > 1",
        ),
        ("orphan", "stop", orphan_condition or "false"),
    ]
    if table.name == "encounters":
        rules += [
            ("several_primaries", "stop", f"{primary_count} > 1"),
            ("no_primary", "warn", f"{primary_count} = 0"),
            ("date_order", "warn", "discharge_date < admit_date"),
        ]
    return rules


QUALITY_REPORT = union_all(
    f"""
    SELECT '{table.name}' AS table_name, '{rule}' AS rule_name, '{severity}' AS severity,
        (SELECT count(*) FROM {table.name}) AS checked_rows, count(*) AS violating_rows,
        '{severity}' = 'stop' AND count(*) > 0 AS blocks_load
    FROM {table.name} t WHERE {violation_condition}
    """
    for table in _CHECKED_TABLES
    for rule, severity, violation_condition in _rules(table)
)

CHECK_NOT_NULL = union_all(f"""
    SELECT DISTINCT '{feed.name}' AS table_name, message_id, '{name}' AS column_name
    FROM {feed.name} WHERE {name} IS NULL
    """ for feed in FEEDS for name in feed.columns if name != "discharge_date")

CHECK_WIDTH = union_all(f"""
    SELECT DISTINCT '{feed.name}' AS table_name, message_id, '{field.name}' AS column_name,
        {field.width} AS declared_width, length({field.name})::INT AS actual_length
    FROM {feed.name} WHERE length({field.name}) > {field.width}
    """ for feed in FEEDS for field in feed.fields if field.width)

CHECK_UNIQUE = union_all(f"""
    SELECT '{feed.name}' AS table_name, {" || '|' || ".join(feed.key)} AS record_key,
        count(*) AS row_count, count(DISTINCT message_id) AS message_count
    FROM {feed.name} WHERE record_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    """ for feed in FEEDS)

CHECK_FOREIGN_KEYS = union_all(f"""
    SELECT '{table.name}' AS table_name, '{fk.column}' AS column_name,
        {fk.column}::VARCHAR AS missing_value, count(*) AS row_count
    FROM {table.name} t WHERE {_is_orphan(table, fk)} GROUP BY ALL
    """ for table in _CHECKED_TABLES for fk in table.foreign_keys)

CHECK_ONE_PRIMARY = """
SELECT encounter_id, count(*) FILTER (is_primary) AS primary_count,
    count(diagnosis_sequence) AS diagnosis_count
FROM encounters LEFT JOIN diagnoses USING (encounter_id)
GROUP BY ALL HAVING primary_count <> 1
"""

CHECK_DATE_ORDER = """
SELECT encounter_id, 'discharge_before_admit' AS rule_name,
    (admit_date - discharge_date)::INT AS days_early
FROM encounters WHERE discharge_date < admit_date
UNION ALL
SELECT encounter_id, 'admit_before_birth', (birth_date - admit_date)::INT
FROM encounters JOIN patients USING (patient_id) WHERE admit_date < birth_date
"""

CHECK_ACCEPTED_VALUES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value,
        count(*) AS row_count
    FROM {table} WHERE {column} NOT {constraint} GROUP BY ALL
    """
    for table, column, constraint in [
        ("patients", "gender", "IN ('F', 'M', 'U')"),
        ("patients", "birth_date", "BETWEEN '1905-01-01' AND '2025-12-31'"),
        ("departments", "bed_count", "BETWEEN 1 AND 500"),
        (
            "departments",
            "department_type",
            "IN ('Inpatient', 'Observation', 'Outpatient', 'Rehabilitation')",
        ),
        (
            "encounters",
            "admission_type",
            "IN ('Emergent', 'Unplanned', 'Scheduled', 'Trauma', 'Newborn')",
        ),
    ]
)

CHECK_DIAGNOSIS_DESCRIPTIONS = """
SELECT icd10_code, diagnosis_description, count(*) AS row_count,
    diagnosis_description = max(diagnosis_description) OVER code AS is_greatest
FROM diagnoses WHERE is_primary GROUP BY icd10_code, diagnosis_description
WINDOW code AS (PARTITION BY icd10_code)
QUALIFY count(*) OVER code > 1
"""

CHECK_DUPLICATE_STAYS = """
SELECT patient_id, facility_id, department_id, admit_date, discharge_date,
    count(*) AS encounter_count, min(encounter_id) AS first_encounter_id,
    max(encounter_id) AS last_encounter_id
FROM encounters GROUP BY ALL HAVING count(*) > 1
"""

EXCLUDED_ENCOUNTERS = f"""
SELECT encounter_id,
    facility_id NOT IN (SELECT facility_id FROM facilities) AS unknown_facility_id,
    department_id NOT IN (SELECT department_id FROM departments) AS unknown_department_id,
    patient_id NOT IN (SELECT patient_id FROM patients) AS unknown_patient_id
FROM encounters ANTI JOIN {STAYS} USING (encounter_id)
"""

PROFILE_TABLES = union_all(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(*) FILTER ({f"{field.name} = ''" if field.dtype == TEXT else "false"}) AS empty_count
    FROM {table.name}
    """ for table in _CHECKED_TABLES for field in table.fields)

DISCOVER_KEYS = union_all(
    f"""
    SELECT '{table.name}' AS table_name, '{",".join(key_columns)}' AS column_names,
        count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
        count(DISTINCT ({", ".join(key_columns)})) FILTER (NOT has_null) AS distinct_values,
        distinct_values = row_count AS is_key
    FROM (
        SELECT *, {" OR ".join(f"{name} IS NULL" for name in key_columns)} AS has_null FROM {table.name}
    )
    """
    for table in SOURCE_TABLES
    for key_columns in [
        *([name] for name in table.columns),
        *KEY_CANDIDATES.get(table.name, ()),
    ]
)

DISCOVER_JOINS = union_all(
    f"""
    SELECT '{left.name}' AS left_table, '{right.name}' AS right_table, '{join_key}' AS column_name,
        count(*) AS left_rows, count(*) FILTER (matches > 0) AS matched_rows,
        matched_rows / nullif(left_rows, 0) AS match_rate,
        coalesce(sum(matches), 0)::BIGINT AS joined_rows, coalesce(max(matches), 0) AS max_fan_out
    FROM (
        SELECT (SELECT count(*) FROM {right.name} r WHERE r.{join_key} = l.{join_key}) AS matches
        FROM {left.name} l
    )
    """
    for left, right in permutations(SOURCE_TABLES, 2)
    for join_key in left.columns
    if join_key.endswith("_id") and join_key in right.columns
)

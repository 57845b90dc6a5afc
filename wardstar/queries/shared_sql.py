"""Shared DuckDB SQL fragments. Each input table is exposed as a view with the same name."""

from collections.abc import Iterable

from wardstar.catalog import FEED_BY_SOURCE
from wardstar.schema import Table

AGE = """(year(admit_date) - year(birth_date)
    - (strftime(admit_date, '%m%d') < strftime(birth_date, '%m%d'))::INT)"""

AGE_GROUP = f"""CASE WHEN {AGE} <= 17 THEN '0-17' WHEN {AGE} <= 34 THEN '18-34'
    WHEN {AGE} <= 49 THEN '35-49' WHEN {AGE} <= 64 THEN '50-64' ELSE '65+' END"""

NEXT_ADMIT_DATE = (
    "lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id)"
)

NEXT_FLAG = f"coalesce({NEXT_ADMIT_DATE} - discharge_date BETWEEN 1 AND 30, false)::INT"

ENCOUNTER_COUNT = "count(*) AS encounter_count"
DISCHARGE_COUNT = "count(discharge_date) AS discharge_count"
READMISSION_COUNT = (
    "count(*) FILTER (readmission_30d_flag = 1) AS readmission_count_30d"
)
READMISSION_RATE = "sum(readmission_30d_flag) / nullif(count(discharge_date), 0) AS readmission_rate_30d"
AVERAGE_LENGTH = "avg(length_of_stay_days) AS average_length_of_stay"
READMISSION_AGGREGATES = f"{DISCHARGE_COUNT}, {READMISSION_COUNT}, {READMISSION_RATE}"
HEADLINE_AGGREGATES = f"{ENCOUNTER_COUNT}, {READMISSION_AGGREGATES}, {AVERAGE_LENGTH}"


def any_readmission_flag(encounters_table: str) -> str:
    """Return SQL that flags row ``e`` if any row in ``encounters_table`` is its readmission."""
    return f"""EXISTS (
        SELECT 1 FROM {encounters_table} r
        WHERE r.patient_id = e.patient_id AND r.admit_date - e.discharge_date BETWEEN 1 AND 30
    )::INT"""


def stays(flag_expr: str = NEXT_FLAG, prefix: str = "") -> str:
    """Build a subquery of all stays and their attributes from tables with the given ``prefix``."""
    return f"""(
        SELECT e.*, gender, insurance_type, zip_code, facility_name, region, department_name,
            department_type, icd10_code, diagnosis_description, {AGE_GROUP} AS age_group,
            (discharge_date - admit_date)::INT AS length_of_stay_days,
            strftime(admit_date, '%Y%m%d')::INT AS admit_date_key,
            strftime(discharge_date, '%Y%m%d')::INT AS discharge_date_key
        FROM (SELECT *, {flag_expr} AS readmission_30d_flag FROM {prefix}encounters e) e
        JOIN {prefix}patients USING (patient_id)
        JOIN facilities USING (facility_id)
        JOIN departments USING (department_id)
        LEFT JOIN (
            SELECT encounter_id, icd10_code FROM {prefix}diagnoses WHERE is_primary
            QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_sequence) = 1
        ) USING (encounter_id)
        LEFT JOIN (
            SELECT icd10_code, max(diagnosis_description) AS diagnosis_description
            FROM {prefix}diagnoses WHERE is_primary GROUP BY ALL
        ) USING (icd10_code)
    )"""


STAYS = stays()


def has_null(table: Table) -> str:
    return " OR ".join(
        f"{field.name} IS NULL" for field in table.fields if field.required
    )


def exceeds_max_length(table: Table) -> str:
    predicates = (
        f"length({field.name}) > {field.width}" for field in table.fields if field.width
    )
    return f"coalesce({' OR '.join(predicates)}, false)"


def is_valid_message(feed: Table) -> str:
    return f"NOT ({has_null(feed)} OR {exceeds_max_length(feed)})"


def latest_messages(feed: Table, condition: str) -> str:
    """Build a subquery that filters by ``condition``, then keeps the latest message per key."""
    return f"""(
        SELECT * FROM {feed.name} WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(feed.key)} ORDER BY changed_at DESC, message_id DESC
        ) = 1
    )"""


def latest_valid_messages(feed: Table) -> str:
    return latest_messages(feed, is_valid_message(feed))


def with_feed_applied(table: Table) -> str:
    """Build a subquery of the table with its feed upserted. Changed rows have a ``message_id``."""
    changes = latest_valid_messages(FEED_BY_SOURCE[table])
    return f"""(
        SELECT {", ".join(table.columns)}, message_id FROM {changes}
        UNION ALL
        SELECT *, NULL FROM {table.name} ANTI JOIN {changes} USING ({", ".join(table.key)})
    )"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)

"""DuckDB SQL for the expected output of the ingestion jobs."""

from wardstar.catalog import DIAGNOSES, ENCOUNTERS, FEED_BY_SOURCE, SOURCE_TABLES
from wardstar.queries.shared_sql import (
    HEADLINE_AGGREGATES,
    NEXT_FLAG,
    latest_valid_messages,
    union_all,
)
from wardstar.schema import Table

_DECLARED_COLUMNS = ", ".join(
    f"('{table.name}', '{field.name}', '{field.dtype.simpleString()}', {field.width or 'NULL'})"
    for table in SOURCE_TABLES
    for field in table.fields
)

# ``cells`` has one row per record and declared column. Files with missing columns are excluded.
_CELLS_CTE = f"""
WITH declared (table_name, column_name, kind, width) AS (VALUES {_DECLARED_COLUMNS}),
files AS (SELECT DISTINCT export_no, table_name, file_id FROM export_records),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || if(record_no = 0, regexp_replace(record_text, '^\\x{{FEFF}}', ''), record_text),
            ',("(?:[^"]|"")*"|[^,]*)', 1
        ),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM export_records WHERE record_text <> ''
),
layouts AS (
    SELECT export_no, table_name, file_id, column_name, kind, width,
        len(fields) + 1 - list_position(list_reverse(fields), column_name) AS place,
        bool_and(place IS NOT NULL) OVER (PARTITION BY export_no, table_name, file_id) AS complete
    FROM files JOIN declared USING (table_name)
    LEFT JOIN (FROM records WHERE record_no = 0) USING (export_no, table_name, file_id)
),
cells AS (
    SELECT export_no, table_name, file_id, record_no, column_name, width,
        fields[place] AS raw_value,
        CASE
            WHEN kind = 'string' THEN raw_value
            WHEN kind = 'date' THEN if(
                regexp_full_match(raw_value, '\\d{{4}}-\\d\\d-\\d\\d') AND raw_value >= '0001',
                try_cast(raw_value AS DATE)::VARCHAR, NULL
            )
            WHEN regexp_full_match(raw_value, ' *[+-]?\\d+ *') THEN if(
                kind = 'boolean',
                (try_cast(raw_value AS INT) <> 0)::VARCHAR, try_cast(raw_value AS INT)::VARCHAR
            )
        END AS converted,
        CASE
            WHEN raw_value IS NULL THEN 'absent'
            WHEN converted IS NOT NULL OR (column_name = 'discharge_date' AND raw_value = '')
                THEN NULL
            WHEN kind IN ('int', 'bigint') THEN 'bad_integer'
            ELSE 'bad_' || kind
        END AS reason
    FROM records JOIN layouts USING (export_no, table_name, file_id)
    WHERE record_no > 0 AND complete
)
"""


def _typed_rows(table: Table) -> str:
    columns = (
        f"(max(converted) FILTER (column_name = '{field.name}'))::{field.dtype.simpleString()}"
        f" AS {field.name}"
        for field in table.fields
    )
    return f"""
    SELECT export_no, {", ".join(columns)} FROM cells WHERE table_name = '{table.name}'
    GROUP BY export_no, file_id, record_no HAVING count(reason) = 0
    """


_TEXT_COLUMNS = ", ".join(
    f"max(raw_value) FILTER (column_name = '{name}') AS {name}"
    for name in ENCOUNTERS.columns
)

CSV_SCAN = f"""
{_CELLS_CTE}
SELECT export_no, file_id, {_TEXT_COLUMNS}
FROM cells WHERE table_name = 'encounters' GROUP BY export_no, file_id, record_no
"""

TYPED_CONVERT = f"""
{_CELLS_CTE}
SELECT export_no, table_name, file_id, column_name, raw_value, reason
FROM cells WHERE reason IS NOT NULL
"""

BULK_APPEND = f"{_CELLS_CTE} {_typed_rows(DIAGNOSES)}"

_EXPORTS_WITH_DUPLICATES = union_all(
    f"""SELECT export_no FROM typed_{table.name}
    GROUP BY export_no, {", ".join(table.key)} HAVING count(*) > 1"""
    for table in SOURCE_TABLES
)

_EXPORTS_WITH_ORPHANS = union_all(
    f"""SELECT export_no FROM typed_{table.name}
    ANTI JOIN typed_{fk.parent.name} USING (export_no, {fk.column})"""
    for table in SOURCE_TABLES
    for fk in table.foreign_keys
)

EXPORT_VALIDATION_CTES = f"""
{_CELLS_CTE},
{", ".join(f"typed_{table.name} AS ({_typed_rows(table)})" for table in SOURCE_TABLES)},
verdicts AS (
    SELECT export_no, CASE
        WHEN count(DISTINCT table_name) FILTER (table_name IN (SELECT table_name FROM declared)) < 5
            THEN 'missing_file'
        WHEN export_no IN (SELECT export_no FROM layouts WHERE NOT complete) THEN 'missing_column'
        WHEN export_no IN (SELECT export_no FROM cells WHERE reason IS NOT NULL) THEN 'bad_value'
        WHEN export_no IN (SELECT export_no FROM cells WHERE length(raw_value) > width)
            THEN 'too_long'
        WHEN export_no IN ({_EXPORTS_WITH_DUPLICATES}) THEN 'duplicate_key'
        WHEN export_no IN ({_EXPORTS_WITH_ORPHANS}) THEN 'orphan'
    END AS export_fault
    FROM files GROUP BY export_no
)
"""

SOURCE_FULL_REFRESH = f"""
{EXPORT_VALIDATION_CTES},
counts AS (
    SELECT export_no, table_name, count(record_no) AS record_count, export_fault
    FROM (SELECT *, unnest({[table.name for table in SOURCE_TABLES]}) AS table_name FROM verdicts)
    LEFT JOIN (FROM records WHERE record_no > 0) USING (export_no, table_name)
    GROUP BY ALL
)
SELECT *, coalesce(
    last_value(if(export_fault IS NULL, record_count, NULL) IGNORE NULLS)
        OVER (PARTITION BY table_name ORDER BY export_no),
    0
) AS stored_rows
FROM counts
"""

EXPORTS_TO_DASHBOARD = f"""
{EXPORT_VALIDATION_CTES}
SELECT facility_name, department_name, export_no, {HEADLINE_AGGREGATES}
FROM (
    SELECT *, {NEXT_FLAG} AS readmission_30d_flag,
        discharge_date - admit_date AS length_of_stay_days
    FROM typed_encounters
    WHERE export_no = (SELECT max(export_no) FROM verdicts WHERE export_fault IS NULL)
)
JOIN typed_facilities USING (export_no, facility_id)
JOIN typed_departments USING (export_no, department_id)
GROUP BY ALL
"""

FEED_MERGE_SOURCES = union_all(f"""
    SELECT '{table.name}' AS table_name, concat_ws('|', {", ".join(table.key)}) AS record_key,
        message_id, CASE
            WHEN stored.{table.key[0]} IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"message.{c} IS DISTINCT FROM stored.{c}" for c in table.columns)}
                THEN 'updated'
            ELSE 'unchanged'
        END AS change_kind
    FROM {latest_valid_messages(feed)} message LEFT JOIN {table.name} stored USING ({", ".join(table.key)})
    """ for table, feed in FEED_BY_SOURCE.items())

JDBC_ROUNDTRIP = "SELECT * FROM encounters"

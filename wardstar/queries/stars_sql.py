"""DuckDB SQL for the expected results of the star schema loads."""

from wardstar.catalog import FEED_BY_SOURCE
from wardstar.queries.shared_sql import (
    AVERAGE_LENGTH,
    HEADLINE_AGGREGATES,
    READMISSION_COUNT,
    STAYS,
    any_readmission_flag,
    stays,
    union_all,
    with_feed_applied,
)

STAR_REBUILD = f"""
SELECT encounter_id, patient_id, facility_id, department_id, icd10_code, admit_date_key,
    discharge_date_key, age_group, admit_date, discharge_date, length_of_stay_days,
    1 AS encounter_count, (discharge_date IS NOT NULL)::INT AS discharge_count,
    (discharge_date IS NOT NULL)::INT AS index_discharge_flag, readmission_30d_flag,
    readmission_30d_flag AS readmission_count_30d
FROM {STAYS}
"""

_INCREMENTAL_LOAD_CTES = f"""
WITH {", ".join(f"new_{table.name} AS {with_feed_applied(table)}" for table in FEED_BY_SOURCE)},
first_load AS {stays(any_readmission_flag("encounters"))},
second_load AS {stays(any_readmission_flag("new_encounters"), prefix="new_")}
"""

STAR_MERGE = f"""
{_INCREMENTAL_LOAD_CTES}
SELECT encounter_id, patient_id, age_group, facility_id, department_id, icd10_code, admit_date,
    discharge_date, length_of_stay_days, readmission_30d_flag
FROM (
    SELECT *, 1 AS load_no FROM first_load UNION ALL BY NAME SELECT *, 2 AS load_no FROM second_load
)
WHERE discharge_date IS NOT NULL AND icd10_code IS NOT NULL
QUALIFY load_no = max(load_no) OVER (PARTITION BY encounter_id)
"""

STAR_APPEND = f"""
{_INCREMENTAL_LOAD_CTES}
SELECT encounter_id, patient_id, facility_id, department_id, icd10_code, age_group, admit_date_key,
    discharge_date_key, admission_type, discharge_disposition, length_of_stay_days,
    readmission_30d_flag
FROM (FROM first_load UNION ALL BY NAME FROM second_load ANTI JOIN first_load USING (encounter_id))
"""

TARGET_MODEL_RUN = f"""
SELECT (SELECT count(*) FROM patients) AS patient_rows,
    (SELECT count(*) FROM facilities) AS facility_rows,
    (SELECT count(*) FROM departments) AS department_rows,
    (SELECT count(DISTINCT icd10_code) FROM diagnoses WHERE is_primary) AS diagnosis_rows,
    (
        SELECT count(DISTINCT day)
        FROM (SELECT unnest([admit_date, discharge_date]) AS day FROM encounters)
    ) AS date_rows,
    count(*) AS fact_rows, 0::BIGINT AS duplicate_encounters,
    count(discharge_date) AS index_discharges, {READMISSION_COUNT}, {AVERAGE_LENGTH}
FROM {STAYS}
"""

DASHBOARD_REFRESH = f"""
SELECT metric, figure AS fact_value, figure AS report_value, true AS is_match
FROM (SELECT COLUMNS(*)::DOUBLE FROM (SELECT {HEADLINE_AGGREGATES} FROM {STAYS}))
UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
"""


def _most_frequent(column: str) -> str:
    return f"""(
        SELECT {column} FROM stays WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


def _view_metrics(view_name: str, condition: str) -> str:
    rate_expr = "sum(readmission_30d_flag) / nullif(count(discharge_date), 0)"
    avg_los_expr = "avg(length_of_stay_days)"
    top_ten_clause = (
        "HAVING member IS NOT NULL ORDER BY metric_value DESC, member LIMIT 10"
    )
    return union_all(
        f"""SELECT '{view_name}' AS view_name, '{dataset}' AS dataset, '{item}' AS item,
            {group_col or "NULL::VARCHAR"} AS member, ({metric_expr})::DOUBLE AS metric_value
        FROM stays WHERE {condition} {f"GROUP BY {group_col}" if group_col else ""}
        {top_ten_clause if dataset == "top_diagnoses" else ""}"""
        for dataset, item, group_col, metric_expr in [
            ("kpi_overview", "readmission_rate_30d", None, rate_expr),
            ("kpi_overview", "average_length_of_stay", None, avg_los_expr),
            ("kpi_overview", "encounter_count", None, "count(*)"),
            ("readmission_rate_breakdown", "facility", "facility_name", rate_expr),
            ("readmission_rate_breakdown", "age_group", "age_group", rate_expr),
            ("los_breakdown", "department", "department_name", avg_los_expr),
            ("los_breakdown", "facility", "facility_name", avg_los_expr),
            ("top_diagnoses", "diagnosis", "icd10_code", "sum(readmission_30d_flag)"),
        ]
    )


_SITE_FILTER = f"""facility_name = {_most_frequent("facility_name")}
    AND department_name IN ('Adult Medicine', 'Heart Care')"""
_COHORT_FILTER = f"""diagnosis_description = {_most_frequent("diagnosis_description")}
    AND age_group IN ('50-64', '65+') AND gender = 'F' AND insurance_type = 'Senior Public'"""

DASHBOARD_SLICER_VIEWS = f"""
WITH stays AS MATERIALIZED {STAYS}
{_view_metrics("site", _SITE_FILTER)} UNION ALL {_view_metrics("cohort", _COHORT_FILTER)}
"""

STAR_DATABASE_PUBLISH = f"""
WITH figures AS ({TARGET_MODEL_RUN})
SELECT * FROM (VALUES
    ('dim_patient', (SELECT patient_rows FROM figures), 'patient_key', 'patient_id', 0, ''),
    ('dim_facility', (SELECT facility_rows FROM figures), 'facility_key', 'facility_id', 0, ''),
    (
        'dim_department', (SELECT department_rows FROM figures), 'department_key', 'department_id',
        0, 'bed_count'
    ),
    ('dim_diagnosis', (SELECT diagnosis_rows FROM figures), 'diagnosis_key', 'icd10_code', 0, ''),
    ('dim_date', (SELECT date_rows FROM figures), 'date_key', 'date_value', 0, ''),
    (
        'fact_encounter_outcomes', (SELECT fact_rows FROM figures), 'encounter_id', NULL,
        6, 'diagnosis_key,discharge_date,discharge_date_key,length_of_stay_days'
    )
) tables (table_name, row_count, primary_key, unique_key, foreign_key_count, nullable_columns)
"""

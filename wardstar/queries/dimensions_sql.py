"""DuckDB SQL equivalents of the dimension queries."""

from wardstar.catalog import PATIENT_FEED
from wardstar.queries.shared_sql import AGE_GROUP, latest_messages

DIM_PATIENT = (
    "SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, * FROM patients"
)

DIM_PATIENT_AGE_GROUP = f"""
SELECT row_number() OVER (ORDER BY patient_id, age_group) AS patient_key, *, true AS is_current
FROM (
    SELECT DISTINCT patient_id, {AGE_GROUP} AS age_group, gender, insurance_type, zip_code
    FROM patients JOIN encounters USING (patient_id)
)
"""

DIM_DIAGNOSIS = """
SELECT row_number() OVER (ORDER BY icd10_code) AS diagnosis_key, icd10_code,
    max(diagnosis_description) AS diagnosis_description,
    max(diagnosis_description) FILTER (is_primary) AS primary_description
FROM diagnoses GROUP BY icd10_code
"""

_STAY_DATES = "(SELECT unnest([admit_date, discharge_date]) AS day FROM encounters)"

DIM_DATE = f"""
SELECT DISTINCT strftime(day, '%Y%m%d')::INT AS date_key, day AS date_value,
    year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS month_number, monthname(day) AS month_name, day(day)::INT AS day_of_month
FROM {_STAY_DATES} WHERE day IS NOT NULL
"""

REPORT_CALENDAR = f"""
SELECT day::DATE AS date_value, year(day)::INT AS calendar_year, month(day)::INT AS month_number,
    strftime(day, '%b') AS month_name, strftime(day, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM {_STAY_DATES})
"""

_INCREMENTAL_LOAD_CTES = f"""
WITH stored AS ({DIM_PATIENT}),
offered AS (
    SELECT * EXCLUDE (message_id, changed_at, received_at)
    FROM {latest_messages(PATIENT_FEED, "patient_id IS NOT NULL")}
),
added AS (
    SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY patient_id) AS patient_key, *
    FROM offered ANTI JOIN stored USING (patient_id)
)
"""

DIMENSION_APPEND = f"""
{_INCREMENTAL_LOAD_CTES}
SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM added
"""

DIMENSION_UPSERT = f"""
{_INCREMENTAL_LOAD_CTES}
SELECT *, 'unchanged' AS change_kind FROM stored ANTI JOIN offered USING (patient_id)
UNION ALL
SELECT patient_key, o.*, CASE WHEN o IS DISTINCT FROM p THEN 'updated' ELSE 'unchanged' END
FROM offered o JOIN patients p USING (patient_id) JOIN stored USING (patient_id)
UNION ALL
SELECT *, 'inserted' FROM added
"""

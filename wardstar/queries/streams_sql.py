"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from wardstar.catalog import ENCOUNTER_FEED, ENCOUNTERS, PATIENT_FEED, PATIENTS
from wardstar.queries.shared_sql import (
    AGE_GROUP,
    is_valid_message,
    latest_valid_messages,
    with_feed_applied,
)

STREAM_ENCOUNTER_UPSERT = f"SELECT * FROM {with_feed_applied(ENCOUNTERS)}"

STREAM_DAILY_DISCHARGES = f"""
SELECT facility_id, discharge_date, count(*) AS discharge_count,
    avg(discharge_date - admit_date) AS average_length_of_stay
FROM {latest_valid_messages(ENCOUNTER_FEED)} WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

STREAM_READMISSION_ALERTS = f"""
WITH states AS {with_feed_applied(ENCOUNTERS)}
SELECT e.encounter_id, e.patient_id, e.admit_date, max(o.discharge_date) AS prior_discharge_date,
    min(e.admit_date - o.discharge_date)::INT AS days_since_discharge
FROM states e JOIN states o
    ON o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id
    AND e.admit_date - o.discharge_date BETWEEN 1 AND 30
WHERE e.message_id IS NOT NULL GROUP BY ALL
"""

STREAM_PRIMARY_DIAGNOSIS_JOIN = """
SELECT DISTINCT e.message_id AS encounter_message_id, d.message_id AS diagnosis_message_id,
    encounter_id, icd10_code, (d.changed_at::DATE - e.changed_at::DATE)::INT AS coding_delay_days
FROM encounter_feed e JOIN diagnosis_feed d USING (encounter_id)
WHERE discharge_date IS NOT NULL AND is_primary
    AND d.changed_at BETWEEN e.changed_at - INTERVAL 336 HOURS AND e.changed_at + INTERVAL 336 HOURS
"""

STREAM_FEED_QUALITY = f"""
SELECT changed_at::DATE AS change_date, count(*) AS row_count,
    count(DISTINCT message_id) AS message_count,
    count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS)
        AS late_messages,
    count(DISTINCT message_id) FILTER (NOT {is_valid_message(ENCOUNTER_FEED)}) AS unsound_messages
FROM encounter_feed GROUP BY ALL
"""

STREAM_LATE_PATIENTS = f"""
WITH patient_arrivals AS (
    SELECT patient_id, min(received_at) AS patient_came FROM (
        SELECT patient_id, received_at FROM patient_feed WHERE {is_valid_message(PATIENT_FEED)}
        UNION ALL SELECT patient_id, '-infinity'::TIMESTAMP FROM patients
    ) GROUP BY ALL
),
stay_arrivals AS (
    SELECT encounter_id, patient_id, min(received_at) AS stay_came FROM (
        SELECT encounter_id, patient_id, received_at FROM encounter_feed
        WHERE {is_valid_message(ENCOUNTER_FEED)}
        UNION ALL SELECT encounter_id, patient_id, '-infinity'::TIMESTAMP FROM encounters
    ) GROUP BY ALL
)
SELECT encounter_id, patient_id, admit_date, insurance_type,
    if(birth_date IS NULL, NULL, {AGE_GROUP}) AS age_group,
    CASE WHEN patient_came IS NULL THEN 'missing' WHEN patient_came > stay_came THEN 'late'
        ELSE 'on_time' END AS patient_arrival
FROM {with_feed_applied(ENCOUNTERS)} JOIN stay_arrivals USING (encounter_id, patient_id)
LEFT JOIN {with_feed_applied(PATIENTS)} USING (patient_id)
LEFT JOIN patient_arrivals USING (patient_id)
"""

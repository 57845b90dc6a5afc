"""DuckDB SQL equivalents of the readmission queries."""

from wardstar.catalog import ENCOUNTERS
from wardstar.queries.shared_sql import (
    NEXT_ADMIT_DATE,
    NEXT_FLAG,
    STAYS,
    any_readmission_flag,
    union_all,
    with_feed_applied,
)

READMISSION_NEXT = f"""
SELECT encounter_id, patient_id, discharge_date, {NEXT_ADMIT_DATE} AS next_admit_date,
    discharge_date + 30 AS window_end_date, {NEXT_FLAG} AS readmission_30d_flag
FROM encounters
"""

READMISSION_ANY = f"""
SELECT encounter_id, patient_id, discharge_date,
    (
        SELECT min(r.admit_date) FROM encounters r
        WHERE r.patient_id = e.patient_id AND r.admit_date - e.discharge_date BETWEEN 1 AND 30
    ) AS first_return_date,
    {any_readmission_flag("encounters")} AS readmission_30d_flag
FROM encounters e
"""

READMISSION_RETURN_SIDE = """
SELECT e.encounter_id, e.patient_id, (i.encounter_id IS NOT NULL)::INT AS return_flag,
    i.encounter_id AS index_encounter_id,
    (e.admit_date - i.discharge_date)::INT AS days_since_discharge
FROM encounters e
LEFT JOIN encounters i
    ON i.patient_id = e.patient_id AND e.admit_date - i.discharge_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (
    PARTITION BY e.encounter_id ORDER BY i.discharge_date DESC, i.encounter_id DESC
) = 1
"""

INPATIENT_SCOPE = f"""
SELECT encounter_id, patient_id, department_id, {NEXT_ADMIT_DATE} AS next_admit_date,
    {NEXT_FLAG} AS readmission_30d_flag
FROM encounters JOIN departments USING (department_id)
WHERE department_type = 'Inpatient'
"""

PATIENT_LOOKUP = f"""
SELECT patient_id, encounter_id, discharge_date, readmission_30d_flag
FROM {STAYS} WHERE patient_id = 'P0000000001'
"""

READMISSION_RULE_COMPARISON = union_all(f"""
    SELECT facility_id, {days} AS window_days, count(*) AS discharge_count,
        count(*) FILTER (next_admit_date - discharge_date BETWEEN 1 AND {days}) AS next_rule_count,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM encounters r
            WHERE r.patient_id = e.patient_id
                AND r.admit_date - e.discharge_date BETWEEN 1 AND {days}
        )) AS any_rule_count
    FROM (SELECT *, {NEXT_ADMIT_DATE} AS next_admit_date FROM encounters) e
    WHERE discharge_date IS NOT NULL GROUP BY facility_id
    """ for days in (7, 30, 90))

STALE_FLAG_AUDIT = f"""
WITH changed AS {with_feed_applied(ENCOUNTERS)}
SELECT encounter_id, old_flag, new_flag, message_id IS NOT NULL AS has_message
FROM (SELECT encounter_id, {any_readmission_flag("encounters")} AS old_flag FROM encounters e)
JOIN (SELECT *, {any_readmission_flag("changed")} AS new_flag FROM changed e) USING (encounter_id)
WHERE old_flag <> new_flag
"""

CARE_EPISODES = """
WITH closed AS (SELECT * FROM encounters WHERE discharge_date >= admit_date),
starts AS (
    SELECT DISTINCT patient_id, admit_date AS episode_start FROM closed e
    WHERE NOT EXISTS (
        SELECT 1 FROM closed o
        WHERE o.patient_id = e.patient_id
            AND o.admit_date < e.admit_date AND o.discharge_date >= e.admit_date
    )
)
SELECT e.patient_id, episode_start, max(discharge_date) AS episode_end, count(*) AS encounter_count,
    count(DISTINCT facility_id) AS facility_count,
    coalesce(
        lead(episode_start) OVER (PARTITION BY e.patient_id ORDER BY episode_start)
            - max(discharge_date) <= 30,
        false
    )::INT AS readmission_30d_flag
FROM closed e ASOF JOIN starts s ON e.patient_id = s.patient_id AND admit_date >= episode_start
GROUP BY e.patient_id, episode_start
"""

READMISSION_CHAINS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (links_on = 0) OVER (
        PARTITION BY patient_id ORDER BY admit_date, encounter_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS chain_no
    FROM (SELECT *, {NEXT_FLAG} AS links_on FROM encounters)
)
SELECT first(encounter_id ORDER BY admit_date, encounter_id) AS first_encounter_id, patient_id,
    last(encounter_id ORDER BY admit_date, encounter_id) AS last_encounter_id,
    min(admit_date) AS first_admit_date, max(admit_date) AS last_admit_date,
    count(*) AS chain_length
FROM numbered GROUP BY patient_id, chain_no HAVING count(*) > 1
"""

READMISSION_FLOWS = """
WITH returns AS (
    SELECT i.facility_id AS discharge_facility_id, e.facility_id AS return_facility_id,
        if(patient_id = 'P-UNKNOWN', NULL, e.admit_date - i.discharge_date) AS days
    FROM encounters e JOIN encounters i USING (patient_id)
    WHERE e.admit_date - i.discharge_date BETWEEN 1 AND 30 AND i.discharge_date >= i.admit_date
    QUALIFY row_number() OVER (
        PARTITION BY e.encounter_id ORDER BY i.discharge_date DESC, i.encounter_id DESC
    ) = 1
)
SELECT discharge_facility_id, return_facility_id, count(days) AS return_count,
    count(days) / nullif(sum(count(days)) OVER (PARTITION BY discharge_facility_id), 0)
        AS return_share,
    avg(days) AS average_days_to_return, count(*) - count(days) AS placeholder_count
FROM returns GROUP BY discharge_facility_id, return_facility_id
"""

READMISSION_CURVE = f"""
WITH days AS (
    SELECT facility_id, s.discharge_date, unnest(range(1, 31))::INT AS day,
        if(s.readmission_30d_flag = 1, next_admit_date, NULL) AS first_return_date
    FROM {STAYS} s JOIN ({READMISSION_NEXT}) USING (encounter_id) WHERE length_of_stay_days >= 0
),
counts AS (
    SELECT facility_id, day AS days_since_discharge, count(*) AS at_risk,
        count(*) FILTER (discharge_date + day = first_return_date) AS readmissions
    FROM days
    WHERE discharge_date + day <= least(first_return_date, (SELECT max(admit_date) FROM encounters))
    GROUP BY ALL
)
SELECT *, 1 - product(1 - readmissions / at_risk)
    OVER (PARTITION BY facility_id ORDER BY days_since_discharge) AS cumulative_rate
FROM counts
"""

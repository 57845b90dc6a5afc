"""DuckDB reference SQL for the analytics queries that have exact results."""

from wardstar.queries.shared_sql import STAYS

BED_OCCUPANCY = """
WITH nights AS (
    SELECT department_id, unnest(range(
        admit_date,
        coalesce(discharge_date, (SELECT max(admit_date) + 1 FROM encounters)),
        INTERVAL 1 DAY
    )) AS night
    FROM encounters
),
census AS (SELECT department_id, night, count(*) AS occupied FROM nights GROUP BY ALL)
SELECT department_id, strftime(night, '%Y-%m') AS year_month, sum(occupied)::BIGINT AS bed_days,
    max(occupied) AS peak_census,
    (count(*) FILTER (occupied > bed_count))::INT AS days_over_capacity,
    sum(occupied) / max(bed_count * day(last_day(night))) FILTER (bed_count > 0) AS occupancy_rate
FROM census JOIN departments USING (department_id) GROUP BY ALL
"""

RISK_ADJUSTED_READMISSION = f"""
SELECT facility_id, count(*) AS discharge_count,
    sum(readmission_30d_flag)::BIGINT AS observed_readmissions,
    sum(stratum_rate) AS expected_readmissions,
    observed_readmissions / nullif(expected_readmissions, 0) AS observed_to_expected
FROM (
    SELECT *, avg(readmission_30d_flag) OVER (PARTITION BY icd10_code, age_group) AS stratum_rate
    FROM {STAYS} WHERE discharge_date IS NOT NULL
)
GROUP BY facility_id
"""

COMORBIDITY_PAIRS = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY icd10_code) AS stays
    FROM (SELECT DISTINCT encounter_id, icd10_code FROM diagnoses)
)
SELECT a.icd10_code AS code_a, b.icd10_code AS code_b, count(*) AS pair_count, a.stays AS count_a,
    b.stays AS count_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM held) / (a.stays * b.stays) AS lift
FROM held a JOIN held b ON a.encounter_id = b.encounter_id AND a.icd10_code < b.icd10_code
GROUP BY code_a, code_b, count_a, count_b HAVING count(*) >= 5
"""

COMORBIDITY_SETS = """
WITH RECURSIVE held AS (SELECT DISTINCT encounter_id, icd10_code FROM diagnoses),
threshold AS (SELECT greatest(5, count(DISTINCT encounter_id) / 1000) FROM held),
occurrences AS (
    SELECT encounter_id, [icd10_code] AS codes FROM held
    UNION ALL
    SELECT o.encounter_id, list_append(o.codes, h.icd10_code)
    FROM occurrences o JOIN held h ON h.encounter_id = o.encounter_id AND h.icd10_code > o.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY o.codes, h.icd10_code) >= (FROM threshold)
)
SELECT array_to_string(codes, '|') AS code_set, len(codes)::INT AS set_size,
    count(*) AS encounter_count
FROM occurrences WHERE len(codes) > 1 GROUP BY codes
"""

PATIENT_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM patients a JOIN patients b USING (mrn) WHERE mrn <> ''
    UNION
    SELECT a.patient_id, b.patient_id
    FROM patients a JOIN patients b USING (birth_date, gender, zip_code)
    WHERE zip_code NOT IN ('', '00000') AND birth_date <> '1900-01-01'
),
reach AS (
    SELECT patient_id, patient_id AS reached FROM patients
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

READMISSIONS_ACROSS_IDENTITIES = f"""
WITH stays AS (FROM encounters JOIN ({PATIENT_IDENTITY_CLUSTERS}) USING (patient_id))
SELECT e.encounter_id, e.patient_id, e.person_id, e.discharge_date,
    min(r.admit_date) AS first_return_date
FROM stays e JOIN stays r
    ON r.person_id = e.person_id AND r.admit_date - e.discharge_date BETWEEN 1 AND 30
GROUP BY ALL HAVING bool_and(r.patient_id <> e.patient_id)
"""

APPROX_LOS_PERCENTILES = """
SELECT department_id, count(*) AS discharge_count, quantile_disc(days, 0.5) AS p50_days,
    quantile_disc(days, 0.9) AS p90_days, quantile_disc(days, 0.99) AS p99_days
FROM (SELECT department_id, (discharge_date - admit_date)::INT AS days FROM encounters)
WHERE days IS NOT NULL GROUP BY ROLLUP (department_id)
"""

"""DuckDB SQL equivalents of the report queries."""

from wardstar.queries.shared_sql import (
    AVERAGE_LENGTH,
    DISCHARGE_COUNT,
    ENCOUNTER_COUNT,
    HEADLINE_AGGREGATES,
    READMISSION_COUNT,
    READMISSION_AGGREGATES,
    READMISSION_RATE,
    STAYS,
    union_all,
)

KPI_OVERVIEW = (
    f"SELECT {READMISSION_RATE}, {AVERAGE_LENGTH}, {ENCOUNTER_COUNT} FROM {STAYS}"
)

SLICED_METRICS = f"""
SELECT facility_name, {HEADLINE_AGGREGATES} FROM {STAYS}
WHERE department_name IN ('Adult Medicine', 'Heart Care') AND gender = 'F'
    AND insurance_type IN ('Senior Public', 'State Assistance') AND age_group IN ('50-64', '65+')
GROUP BY ALL
"""

HIERARCHY_DRILLDOWN = union_all(
    f"""
    SELECT '{hierarchy}' AS hierarchy,
        (2 - grouping({parent}) - grouping({child}))::INT AS drill_level,
        {parent} AS parent_member, {child} AS child_member,
        {ENCOUNTER_COUNT}, {DISCHARGE_COUNT}, {READMISSION_COUNT}, {AVERAGE_LENGTH}
    FROM {STAYS} GROUP BY ROLLUP ({parent}, {child}) HAVING count(*) > 0
    """
    for hierarchy, parent, child in [
        ("facility", "region", "facility_name"),
        ("department", "department_type", "department_name"),
        ("diagnosis", "icd10_code", "diagnosis_description"),
    ]
)

STAR_DENORMALIZE = f"""
SELECT encounter_id, admit_date, discharge_date, length_of_stay_days, age_group, gender,
    insurance_type, zip_code, facility_name, region, department_name, department_type, icd10_code,
    diagnosis_description
FROM {STAYS}
"""

ENCOUNTER_VOLUMES = union_all(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', day)::DATE AS period_start, facility_id,
        department_id, count(*) FILTER (admitted) AS encounter_count,
        count(*) FILTER (NOT admitted) AS discharge_count
    FROM (
        SELECT facility_id, department_id, unnest([admit_date, discharge_date]) AS day,
            unnest([true, false]) AS admitted
        FROM {STAYS}
    )
    WHERE day IS NOT NULL GROUP BY ALL
    """ for grain in ("day", "month"))

METRICS_BY_DATE_ROLE = union_all(f"""
    SELECT '{role}' AS date_role, strftime({role}_date, '%Y-%m') AS year_month, {HEADLINE_AGGREGATES}
    FROM {STAYS} GROUP BY ALL
    """ for role in ("admit", "discharge"))

MONTHLY_READMISSION_RATE = f"""
SELECT strftime(discharge_date, '%Y-%m') AS discharge_month, facility_id, department_id, icd10_code,
    age_group, {READMISSION_AGGREGATES}
FROM {STAYS} WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_LENGTH_OF_STAY = f"""
SELECT strftime(admit_date, '%Y-%m') AS admit_month, facility_id, department_id, icd10_code,
    age_group, {ENCOUNTER_COUNT}, {DISCHARGE_COUNT}, sum(length_of_stay_days)::BIGINT AS total_days,
    {AVERAGE_LENGTH}, sum(length_of_stay_days) / count(*) AS weighted_length_of_stay
FROM {STAYS} GROUP BY ALL
"""

READMISSION_RATE_BY_SEGMENT = f"""
SELECT *, row_number() OVER (
    ORDER BY readmission_rate_30d DESC NULLS LAST, facility_id, department_name,
        icd10_code NULLS LAST, age_group
) AS sort_position
FROM (
    SELECT facility_id, department_name, icd10_code, age_group, {READMISSION_AGGREGATES}
    FROM {STAYS} GROUP BY ALL
)
"""

HIGHEST_READMISSION_RATES = f"""
SELECT *, rank() OVER (PARTITION BY breakdown ORDER BY readmission_rate_30d DESC)::INT AS rate_rank
FROM (
    SELECT 'department' AS breakdown, department_name AS member, {READMISSION_AGGREGATES}
    FROM {STAYS} GROUP BY ALL
    UNION ALL
    SELECT 'diagnosis', icd10_code, {READMISSION_AGGREGATES}
    FROM {STAYS} WHERE icd10_code IS NOT NULL GROUP BY ALL
)
WHERE discharge_count >= 30
"""

READMISSION_RATE_BREAKDOWN = f"""
SELECT 'facility' AS breakdown, facility_name AS member, {READMISSION_AGGREGATES}
FROM {STAYS} GROUP BY ALL
UNION ALL
SELECT 'age_group', age_group, {READMISSION_AGGREGATES} FROM {STAYS} GROUP BY ALL
"""

READMISSION_MATRIX = f"""
SELECT (3 - bit_count(grouping(facility_name, department_name, diagnosis_description)))::INT
        AS drill_level,
    facility_name, department_name, diagnosis_description, {READMISSION_AGGREGATES}
FROM {STAYS} GROUP BY ROLLUP (facility_name, department_name, diagnosis_description)
HAVING count(*) > 0
"""

TOP_DIAGNOSES = f"""
SELECT row_number() OVER (ORDER BY readmission_count_30d DESC, icd10_code)::INT AS sort_position, *
FROM (
    SELECT icd10_code, diagnosis_description, {DISCHARGE_COUNT}, {READMISSION_COUNT}
    FROM {STAYS} WHERE icd10_code IS NOT NULL GROUP BY ALL
)
QUALIFY sort_position <= 10
"""

ENCOUNTER_DETAIL = f"""
SELECT row_number() OVER (ORDER BY encounter_id) AS sort_position, encounter_id,
    length_of_stay_days, (discharge_date IS NOT NULL)::INT AS index_discharge_flag,
    readmission_30d_flag
FROM {STAYS}
"""

RECENT_ENCOUNTERS = f"""
SELECT row_number() OVER (ORDER BY discharge_date DESC, encounter_id)::INT AS sort_position,
    encounter_id, admit_date, discharge_date, length_of_stay_days, readmission_30d_flag
FROM {STAYS} WHERE discharge_date IS NOT NULL
QUALIFY sort_position <= 10
"""

AVG_LOS_BY_FACILITY_DEPARTMENT = f"""
SELECT facility_name, department_name, {DISCHARGE_COUNT}, {AVERAGE_LENGTH}
FROM {STAYS} WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

LOS_BREAKDOWN = f"""
SELECT 'department' AS breakdown, department_name AS member, {DISCHARGE_COUNT}, {AVERAGE_LENGTH}
FROM {STAYS} GROUP BY ALL
UNION ALL
SELECT 'facility', facility_name, {DISCHARGE_COUNT}, {AVERAGE_LENGTH} FROM {STAYS} GROUP BY ALL
"""

LOS_MATRIX = f"""
SELECT diagnosis_description,
    count(*) FILTER (age_group = '0-17') AS encounters_0_17,
    avg(length_of_stay_days) FILTER (age_group = '0-17') AS avg_los_0_17,
    count(*) FILTER (age_group = '18-34') AS encounters_18_34,
    avg(length_of_stay_days) FILTER (age_group = '18-34') AS avg_los_18_34,
    count(*) FILTER (age_group = '35-49') AS encounters_35_49,
    avg(length_of_stay_days) FILTER (age_group = '35-49') AS avg_los_35_49,
    count(*) FILTER (age_group = '50-64') AS encounters_50_64,
    avg(length_of_stay_days) FILTER (age_group = '50-64') AS avg_los_50_64,
    count(*) FILTER (age_group = '65+') AS encounters_65_plus,
    avg(length_of_stay_days) FILTER (age_group = '65+') AS avg_los_65_plus
FROM {STAYS} GROUP BY ALL
"""

COHORT_COUNTS = (
    f"SELECT insurance_type, age_group, {ENCOUNTER_COUNT} FROM {STAYS} GROUP BY ALL"
)

INSURANCE_MATRIX = f"""
SELECT facility_name, department_name,
    count(*) FILTER (insurance_type = 'Employer Plan') AS employer_plan,
    count(*) FILTER (insurance_type = 'Senior Public') AS senior_public,
    count(*) FILTER (insurance_type = 'State Assistance') AS state_assistance,
    count(*) FILTER (insurance_type = 'Individual Plan') AS individual_plan,
    count(*) FILTER (insurance_type = 'Self Pay') AS self_pay,
    count(*) FILTER (insurance_type = 'Service Plan') AS service_plan,
    count(*) - employer_plan - senior_public - state_assistance - individual_plan - self_pay
        - service_plan AS other_insurance,
    {ENCOUNTER_COUNT}
FROM {STAYS} GROUP BY facility_name, department_name
"""

DEMOGRAPHIC_SLICE = f"""
SELECT age_group, gender, insurance_type, zip_code, {ENCOUNTER_COUNT} FROM {STAYS} GROUP BY ALL
"""

PRIORITY_COHORTS = f"""
SELECT *, rank() OVER (ORDER BY readmission_rate_30d DESC, readmission_count_30d DESC)::INT
    AS priority_rank
FROM (SELECT insurance_type, age_group, {READMISSION_AGGREGATES} FROM {STAYS} GROUP BY ALL)
WHERE discharge_count >= 30
"""

"""DuckDB SQL equivalents of the script queries. Text is parsed by line and by segment."""

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NON_WORD = r"[^\p{L}\p{N}_]"
_SEPARATOR = r"E'\n\nGO\n\n'"


def _strip(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


RESPONSE_TEXT = rf"""
WITH responses AS (
    SELECT response_id, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS response
    FROM agent_payloads
),
texts AS (
    SELECT response_id, response, coalesce([
        {_strip("part ->> '$'")} FOR part IN json_extract(response, '$.output[*].content[*].text')
        IF json_type(part) = 'VARCHAR' AND {_strip("part ->> '$'")} <> ''
    ], []) AS texts
    FROM responses
)
SELECT response_id, nullif(array_to_string(texts, E'\n\n'), '') AS reply_text,
    len(texts)::INT AS text_count,
    CASE WHEN response IS NULL THEN 'invalid_json' WHEN texts = [] THEN 'no_text' END AS error_code
FROM texts
"""


def _build_parse_ctes(replies_query: str) -> str:
    """Build ``sections``, ``blocks``, ``faults`` and ``scripts`` CTEs over (id, Markdown) rows."""
    return rf"""
    WITH replies (id, markdown) AS ({replies_query}),
    required (section_no, heading) AS (
        VALUES (1, 'DDL'), (2, 'Transformation SQL'), (3, 'Validation Queries')
    ),
    lines AS (
        SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT id, string_split(markdown, E'\n') AS lines FROM replies)
    ),
    placed AS (
        SELECT *, max(line_no)
            FILTER (regexp_matches(line, '^##{_SPACE}') AND {_strip("line[3:]")} <> '')
            OVER (PARTITION BY id ORDER BY line_no) AS heading_line
        FROM lines
    ),
    sections AS (
        SELECT id, {_strip("arg_min(line, line_no)[3:]")} AS heading,
            {_strip(r"array_to_string(list(line ORDER BY line_no)[2:], E'\n')")} AS body
        FROM placed WHERE heading_line IS NOT NULL GROUP BY id, heading_line
        QUALIFY heading_line = max(heading_line) OVER (PARTITION BY id, heading)
    ),
    blocks AS (
        SELECT id, section_no, heading, [
            {_strip("block")} FOR block IN regexp_extract_all(body, '(?is)```sql(.*?)```', 1)
            IF {_strip("block")} <> ''
        ] AS blocks
        FROM (SELECT id, unnest([1, 2, 3]) AS section_no FROM replies)
        JOIN required USING (section_no) LEFT JOIN sections USING (id, heading)
    ),
    faults AS (
        SELECT id, if(has_sections, heading, NULL) AS faulty_heading,
            CASE WHEN NOT has_sections THEN 'no_sections'
                WHEN blocks IS NULL THEN 'missing_section' ELSE 'no_sql_block' END AS error_code
        FROM (
            SELECT *, id IN (SELECT id FROM sections) AS has_sections
            FROM blocks WHERE coalesce(len(blocks), 0) = 0
            QUALIFY section_no = min(section_no) OVER (PARTITION BY id)
        )
    ),
    scripts AS (
        SELECT id, if(error_code IS NULL, E'-- Generated from an agent response.\n\n' || string_agg(
            '-- ' || heading || E'\n' || array_to_string(blocks, {_SEPARATOR}), {_SEPARATOR}
            ORDER BY section_no
        ) || E'\n', NULL) AS script, error_code
        FROM blocks LEFT JOIN faults USING (id) GROUP BY id, error_code
    )
    """


_SAVED_REPLIES_CTES = _build_parse_ctes("SELECT reply_id, markdown FROM saved_replies")

MARKDOWN_SECTIONS = f"""
{_SAVED_REPLIES_CTES}
SELECT id AS reply_id, heading, body, if(heading IS NULL, 'no_sections', NULL) AS error_code
FROM replies LEFT JOIN sections USING (id)
"""

EXTRACT_SQL_BLOCKS = f"""
{_SAVED_REPLIES_CTES}
SELECT id AS reply_id, heading, generate_subscripts(blocks, 1)::INT AS block_no,
    unnest(blocks) AS sql_text, NULL AS error_code
FROM blocks ANTI JOIN faults USING (id)
UNION ALL
SELECT id, faulty_heading, NULL, NULL, error_code FROM faults
"""

ASSEMBLE_SCRIPTS = (
    f"{_SAVED_REPLIES_CTES} SELECT id AS reply_id, script, error_code FROM scripts"
)

GENERATE_SCRIPTS = f"""
{_build_parse_ctes(f"SELECT response_id, reply_text FROM ({RESPONSE_TEXT})")}
SELECT response_id, script, coalesce(r.error_code, s.error_code) AS error_code
FROM ({RESPONSE_TEXT}) r JOIN scripts s ON s.id = r.response_id
"""


def _count_segments(text_expr: str) -> str:
    """Return SQL that counts non-blank segments delimited by GO lines or NUL characters."""
    lines = rf"string_split({text_expr}, E'\n')"
    delimited_lines = (
        f"[if(upper({_strip('line')}) = 'GO', chr(0), line) FOR line IN {lines}]"
    )
    segments = f"string_split(array_to_string({delimited_lines}, ' '), chr(0))"
    return f"len([piece FOR piece IN {segments} IF {_strip('piece')} <> ''])::INT"


def with_statistics(scripts_table: str) -> str:
    return rf"""(
        SELECT *, {_count_segments("replace(clean_sql, ';', chr(0))")} AS statement_count,
            {_count_segments("coalesce(sql_text, '')")} AS batch_count
        FROM (
            SELECT *, regexp_replace(
                regexp_replace(coalesce(sql_text, ''), '(?s)/\*.*?\*/', '', 'g'), '--.*', '', 'g'
            ) AS clean_sql
            FROM {scripts_table}
        )
    )"""


def _contains_phrase(phrases: str, text_expr: str = "clean_sql") -> str:
    pattern = phrases.replace(" ", f"{_SPACE}+")
    return (
        f"regexp_matches({text_expr}, '(?i)(^|{_NON_WORD})({pattern})($|{_NON_WORD})')"
    )


_AFTER_LAST_DELETE = f"regexp_extract(piece, '(?is)^(.*{_NON_WORD})?DELETE{_SPACE}+FROM({_NON_WORD}.*)?$', 2)"

RULE_LISTS = rf"""
concat_ws(',',
    if(lower(target_environment) = 'dev', NULL, 'non_dev_environment'),
    if(approved_by <> '', NULL, 'missing_approval'),
    if(statement_count = 0, 'empty_sql', NULL),
    if(
        {_contains_phrase(r"DROP DATABASE|(CREATE|ALTER|DROP) LOGIN|sp_configure|xp_[\p{L}\p{N}_]*")},
        'forbidden_server_scope_statement', NULL
    ),
    if({_contains_phrase("EXEC|EXECUTE")}, 'forbidden_execution_statement', NULL),
    if({_contains_phrase(r"USE \[?(master|msdb|tempdb)")}, 'forbidden_database_switch', NULL)
) AS blocking_rules,
concat_ws(',',
    if({_contains_phrase("(DROP|TRUNCATE) TABLE")}, 'destructive_table_reset', NULL),
    if(list_bool_or([
        {_contains_phrase("DELETE FROM", "piece")} AND NOT {_contains_phrase("WHERE", _AFTER_LAST_DELETE)}
        FOR piece IN string_split(clean_sql, ';')
    ]), 'delete_without_where', NULL),
    if({_contains_phrase("SELECT")}, NULL, 'missing_validation_queries')
) AS warning_rules
"""

SCRIPT_STATISTICS = f"""
SELECT script_id, clean_sql, statement_count, batch_count FROM {with_statistics("sql_scripts")}
"""

SCRIPT_POLICY_AUDIT = f"""
SELECT script_id, statement_count, {RULE_LISTS}, blocking_rules = '' AS execution_allowed
FROM {with_statistics("sql_scripts")}
"""

GENERATE_AND_GATE_SCRIPTS = f"""
WITH generated AS (
    SELECT *, script AS sql_text FROM ({GENERATE_SCRIPTS}) JOIN agent_payloads USING (response_id)
),
audits AS (
    SELECT response_id, statement_count, {RULE_LISTS}
    FROM {with_statistics("generated")} WHERE script IS NOT NULL
)
SELECT response_id,
    CASE WHEN script IS NULL THEN 'failed' WHEN blocking_rules <> '' THEN 'blocked'
        ELSE 'released' END AS status,
    error_code, statement_count, blocking_rules, warning_rules
FROM generated LEFT JOIN audits USING (response_id)
"""

"""All replies, approvers and SQL in these tests are synthetic. The SQL is never executed."""

import json
import time

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import create_table_df, collect_sorted_rows, stopped_at
from wardstar.catalog import AGENT_PAYLOADS, SAVED_REPLIES, SQL_SCRIPTS
from wardstar.scripts import jobs
from wardstar.scripts.markdown import extract_blocks, split_sections, with_script
from wardstar.scripts.policy import (
    POLICY,
    PolicyRule,
    sql_contains_any,
    with_policy_audit,
    with_script_statistics,
)
from wardstar.scripts.responses import with_reply_text
from wardstar.sources.store import Draft


def make_reply(validation_sql: str = "SELECT 1;") -> str:
    return (
        "Preamble\n## Validation Queries\n```sql\n" + validation_sql + "\n```\n"
        "## DDL\n```sql\nOLD;\n```\n"
        "## DDL\n```SQL\nCREATE A;\n```\ntext\n```sql\n\n```\n```sql\nCREATE B;\n```\n"
        "## Transformation SQL\r\n```sql\r\nINSERT;\r\n```"
    )


def make_payload(*texts) -> str:
    return json.dumps({"output": [{"content": [{"text": text}]} for text in texts]})


def test_reply_text_concatenates_strings_and_sets_error_codes(spark):
    cases = {
        make_payload(" one\xa0", 2, "", ["three"], "four"): ("one\n\nfour", 2, None),
        make_payload("\n", 1.5): (None, 0, "no_text"),
        make_payload("one") + " trailing": (None, 0, "invalid_json"),
        make_payload("one") + ', "other": 1': (None, 0, "invalid_json"),
        '{"id": 1, "id": 2, "output": [{"content": [{"text": "a", "text": "b"}]}]}': (
            "b",
            1,
            None,
        ),
        "[]": (None, 0, "invalid_json"),
    }
    responses_df = create_table_df(
        spark, AGENT_PAYLOADS, [(1, payload, None, None) for payload in cases]
    )
    rows = collect_sorted_rows(
        with_reply_text(responses_df),
        "payload",
        "reply_text",
        "text_count",
        "error_code",
    )
    assert {row[0]: row[1:] for row in rows} == cases


def test_parses_json_with_large_values_deep_nesting_and_duplicate_keys(spark):
    nested_array = "[" * 1200 + "]" * 1200
    long_string = f'"{"x" * 21_000_000}"'
    extra_fields = [
        f'"a": {long_string}',
        f'"a": {"9" * 1200}',
        f'"a": {nested_array}',
        '"a": "\\"", "a": 2',
    ]
    payloads = [
        make_payload("one").replace("{", f"{{{field},", 1) for field in extra_fields
    ]
    payloads += [
        make_payload("one").replace("{", f"{{{field},") for field in extra_fields[1:]
    ]
    responses_df = create_table_df(
        spark, AGENT_PAYLOADS, [(1, payload, None, None) for payload in payloads]
    )
    original_conf = spark.conf.getAll
    assert (
        collect_sorted_rows(with_reply_text(responses_df), "reply_text", "error_code")
        == [("one", None)] * 7
    )
    assert spark.conf.getAll == original_conf


def test_duplicate_json_key_does_not_affect_other_fields(spark):
    payloads = [
        row[1] for row in generate_edge_case_tables()["agent_payloads"] if row[1]
    ]
    payloads.append(
        json.dumps({"output": json.dumps([{"content": [{"text": "quoted"}]}])})
    )

    def parse_with_prefix(prefix: str) -> list[tuple]:
        rows = [
            (i, payload.replace('{"', prefix, 1), "", "")
            for i, payload in enumerate(payloads)
        ]
        return collect_sorted_rows(
            with_reply_text(create_table_df(spark, AGENT_PAYLOADS, rows)).drop(
                "payload"
            )
        )

    assert parse_with_prefix('{"a": 1, "a": 2, "') == parse_with_prefix('{"')


def test_script_orders_sections_and_keeps_last_duplicate(spark):
    assert collect_sorted_rows(
        with_script(create_table_df(spark, SAVED_REPLIES, [(1, make_reply())])),
        "script",
    ) == [
        (
            "-- Generated from an agent response.\n\n"
            "-- DDL\nCREATE A;\n\nGO\n\nCREATE B;\n\nGO\n\n"
            "-- Transformation SQL\nINSERT;\n\nGO\n\n"
            "-- Validation Queries\nSELECT 1;\n",
        )
    ]


def test_reports_first_invalid_section(spark):
    replies = [
        (1, None),
        (2, make_reply(" ")),
        (3, make_reply(" ").replace("## Transformation", "## Load")),
    ]
    blocks_df = extract_blocks(
        create_table_df(spark, SAVED_REPLIES, replies), "reply_id"
    )
    assert collect_sorted_rows(blocks_df, "reply_id", "heading", "error_code") == [
        (1, None, "no_sections"),
        (2, "Validation Queries", "no_sql_block"),
        (3, "Transformation SQL", "missing_section"),
    ]


def test_statistics_ignore_comments_and_empty_statements(spark):
    script = "a; /* b; */\nGO\n-- c;\r\n go \r\nd /* open; e"
    stats_df = with_script_statistics(
        create_table_df(spark, SQL_SCRIPTS, [(1, script, None, None)])
    )
    assert collect_sorted_rows(
        stats_df, "clean_sql", "statement_count", "batch_count"
    ) == [("a; \nGO\n\n go \r\nd /* open; e", 3, 3)]


@pytest.mark.parametrize(
    ("sql", "environment", "approver", "blocking", "warnings"),
    [
        ("SELECT 1", "DEV", " ", [], []),
        ("SELECT 1", "prod", None, ["non_dev_environment", "missing_approval"], []),
        ("-- EXEC p", "dev", "Kim", ["empty_sql"], ["missing_validation_queries"]),
        (
            "SELECT 'exec', executed",
            "dev",
            "Kim",
            ["forbidden_execution_statement"],
            [],
        ),
        ("SELECT xp_cmdshell", "dev", "Kim", ["forbidden_server_scope_statement"], []),
        ("use\n[Master] SELECT 1", "dev", "Kim", ["forbidden_database_switch"], []),
        ("DELETE FROM t; SELECT 1 WHERE x", "dev", "Kim", [], ["delete_without_where"]),
        ("DELETE FROM t\nGO\nSELECT 1 WHERE x", "dev", "Kim", [], []),
        (
            "TRUNCATE TABLE t; SELECT éexec",
            "dev",
            "Kim",
            [],
            ["destructive_table_reset"],
        ),
        ("SELECT \U00020000exec, exec\U00020000", "dev", "Kim", [], []),
        (
            "SELECT \U0001f600exec\U0001f600",
            "dev",
            "Kim",
            ["forbidden_execution_statement"],
            [],
        ),
        (
            "SELECT 1; DELETE FROM \U00020000where",
            "dev",
            "Kim",
            [],
            ["delete_without_where"],
        ),
        (
            "SELECT 1; DELETE FROM where\U00020000",
            "dev",
            "Kim",
            [],
            ["delete_without_where"],
        ),
    ],
)
def test_policy_rules(spark, sql, environment, approver, blocking, warnings):
    audit_df = with_policy_audit(
        create_table_df(spark, SQL_SCRIPTS, [(1, sql, environment, approver)])
    )
    rows = collect_sorted_rows(
        audit_df, "blocking_findings.rule", "warnings.rule", "execution_allowed"
    )
    assert rows == [(blocking, warnings, not blocking)]


def test_policy_supports_custom_rules(spark):
    rule = PolicyRule(
        "grants_rights",
        True,
        "The script grants rights.",
        sql_contains_any("GRANT ALL"),
    )
    scripts_df = create_table_df(
        spark, SQL_SCRIPTS, [(1, "grant  all TO x", "dev", "Kim")]
    )
    assert with_policy_audit(
        scripts_df, policy=[*POLICY, rule]
    ).first().blocking_findings == [("grants_rights", "The script grants rights.")]


def test_large_repetitive_inputs_are_fully_parsed_within_time_limit(spark):
    repeats = 100_000
    script = (
        "/* " * repeats + "DELETE FROM t " * repeats + " " * repeats + "WHERE x; EXEC p"
    )
    markdown = "".join(f"## H{i % 50_000}\n{i}\n" for i in range(repeats))
    start_time = time.monotonic()

    audit_df = with_policy_audit(
        create_table_df(spark, SQL_SCRIPTS, [(1, script, "dev", "Kim")])
    )
    assert collect_sorted_rows(audit_df, "blocking_findings.rule", "warnings.rule") == [
        (["forbidden_execution_statement"], ["missing_validation_queries"])
    ]
    sections_df = split_sections(
        create_table_df(spark, SAVED_REPLIES, [(1, markdown)]), "reply_id"
    )
    assert sorted(int(row.body) for row in sections_df.collect()) == list(
        range(50_000, repeats)
    )
    assert time.monotonic() - start_time < 60


RESPONSES = [
    (1, make_payload(make_reply()), "dev", "Kim"),
    (2, make_payload(make_reply("EXEC p;")), "dev", "Kim"),
    (3, make_payload("no headings"), "dev", "Kim"),
    (4, "{", "dev", "Kim"),
]


def test_generation_saves_replies_and_replaces_earlier_scripts(spark, store):
    jobs.publish_scripts(create_table_df(spark, AGENT_PAYLOADS, RESPONSES[:1]), store)
    snapshot = jobs.publish_scripts(
        create_table_df(spark, AGENT_PAYLOADS, RESPONSES[1:]), store
    )
    assert collect_sorted_rows(snapshot["replies"]) == [
        (2, make_reply("EXEC p;")),
        (3, "no headings"),
    ]
    assert collect_sorted_rows(snapshot["scripts"], "response_id") == [(2,)]
    assert collect_sorted_rows(snapshot["quarantine"]) == [
        (3, "no_sections"),
        (4, "invalid_json"),
    ]


def test_audit_reports_findings_with_messages_and_counts_blocked_scripts(spark, store):
    scripts = [(1, "SELECT 1", "dev", "Kim"), (2, "SELECT 1", "dev", "")]
    audit = jobs.publish_audit(create_table_df(spark, SQL_SCRIPTS, scripts), store)
    assert audit.blocked_scripts == 1
    assert collect_sorted_rows(audit.reports) == [
        (1, "dev", "Kim", 1, [], [], True),
        (
            2,
            "dev",
            "",
            1,
            [("missing_approval", "Nobody has approved the script.")],
            [],
            False,
        ),
    ]


def test_responses_are_processed_exactly_once_across_failures_and_reruns(spark, store):
    responses_df = create_table_df(spark, AGENT_PAYLOADS, RESPONSES)
    jobs.release_scripts(responses_df.filter("response_id IN (1, 3)"), store)
    with stopped_at(Draft, "publish"):
        jobs.release_scripts(responses_df, store)
    jobs.release_scripts(responses_df, store)
    snapshot = jobs.release_scripts(responses_df, store)

    assert collect_sorted_rows(snapshot["outcomes"], "response_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(snapshot["released"], "response_id") == [(1,)]
    assert collect_sorted_rows(snapshot["audit_reports"], "response_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        snapshot["quarantine"], "response_id", "status", "reasons"
    ) == [
        (2, "blocked", ["forbidden_execution_statement"]),
        (3, "failed", ["no_sections"]),
        (4, "failed", ["invalid_json"]),
    ]


def test_folder_is_audited_per_file_and_rerun_overwrites_release(
    spark, store, tmp_path
):
    folder = tmp_path / "to screen+1%"
    with pytest.raises(FileNotFoundError):
        jobs.audit_and_release_folder(str(folder), store, "dev", "Kim")
    (folder / "new").mkdir(parents=True)
    file_contents = {
        "a b+é.sql": "SELECT 1\rGO\r\nSELECT 2",
        "empty.sql": "",
        "new/empty.md": "",
        "new/reply.md": make_reply(),
        "notes.txt": "EXEC p",
    }
    for name, text in file_contents.items():
        (folder / name).write_text(text, newline="")
    snapshot = jobs.audit_and_release_folder(str(folder), store, "dev", "Kim")
    assert collect_sorted_rows(
        snapshot["outcomes"], "file_path", "status", "statement_count", "reasons"
    ) == [
        ("a b+é.sql", "released", 2, []),
        ("empty.sql", "blocked", 0, ["empty_sql"]),
        ("new/empty.md", "failed", None, ["no_sections"]),
        ("new/reply.md", "released", 4, []),
    ]
    assert (snapshot.notes["refused_files"], snapshot.row_count("audit_reports")) == (
        2,
        3,
    )
    assert (
        collect_sorted_rows(
            jobs.audit_and_release_folder(str(folder), store, "prod", "Kim")["released"]
        )
        == []
    )

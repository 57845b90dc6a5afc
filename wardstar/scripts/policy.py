"""Count the statements in SQL scripts and audit the scripts against the approval policy.

The rules match keywords and ignore quoting, so they guard against mistakes but are not a security
control. Every pattern runs in time linear in the script length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.text import (
    INLINE_SPACE,
    SPACE,
    WORD_CHARACTER,
    count_non_blank_segments,
)

_GO_LINE = rf"(?idm:^{INLINE_SPACE}*+GO{INLINE_SPACE}*+$)"
# An unclosed comment is captured to the end of the text and restored, so it is scanned only once.
_BLOCK_COMMENT = r"(?s)/\*.*?\*/|(/\*.*)"
_LINE_COMMENT = r"--[^\n]*+"


class Submission(NamedTuple):
    """The input columns available to a policy rule. All are non-null."""

    sql: Column
    statement_count: Column
    environment: Column
    approver: Column


class PolicyRule(NamedTuple):
    name: str
    blocks: bool
    message: str
    fires: Callable[[Submission], Column]


def words(*phrases: str) -> str:
    """Build a case-insensitive, whole-word regex for any of the phrases, with flexible whitespace."""
    alternatives = "|".join(phrase.replace(" ", f"{SPACE}++") for phrase in phrases)
    # Java lookbehind counts UTF-16 code units, and a letter above U+FFFF takes two.
    return rf"(?<!{WORD_CHARACTER}{{1,2}})(?i:{alternatives})(?!{WORD_CHARACTER})"


def sql_contains_any(*phrases: str) -> Callable[[Submission], Column]:
    """Return a rule predicate that checks the comment-free SQL for any of the phrases."""
    return lambda submission: submission.sql.rlike(words(*phrases))


# Only a statement's last DELETE is scanned to the end, since a WHERE after it counts for them all.
_UNFILTERED_DELETE = (
    rf"{words('DELETE FROM')}(?:(?!{words('WHERE', 'DELETE FROM')})[^;])*+(?![^;])"
)

# The policy rules and the keywords they match, in reporting order.
POLICY = (
    PolicyRule(
        "non_dev_environment",
        blocks=True,
        message="Scripts may run only in the dev environment.",
        fires=lambda submission: ~submission.environment.rlike(r"(?i)\Adev\z"),
    ),
    PolicyRule(
        "missing_approval",
        blocks=True,
        message="Nobody has approved the script.",
        fires=lambda submission: submission.approver == "",
    ),
    PolicyRule(
        "empty_sql",
        blocks=True,
        message="The script has no statement.",
        fires=lambda submission: submission.statement_count == 0,
    ),
    PolicyRule(
        "forbidden_server_scope_statement",
        blocks=True,
        message="The script administers the server, its logins or whole databases.",
        fires=sql_contains_any(
            "DROP DATABASE",
            "CREATE LOGIN",
            "ALTER LOGIN",
            "DROP LOGIN",
            "sp_configure",
            f"xp_{WORD_CHARACTER}*+",
        ),
    ),
    PolicyRule(
        "forbidden_execution_statement",
        blocks=True,
        message="The script calls a procedure or runs dynamic SQL.",
        fires=sql_contains_any("EXEC", "EXECUTE"),
    ),
    PolicyRule(
        "forbidden_database_switch",
        blocks=True,
        message="The script switches to a system database.",
        fires=sql_contains_any(r"USE \[?(?:master|msdb|tempdb)"),
    ),
    PolicyRule(
        "destructive_table_reset",
        blocks=False,
        message="The script drops or empties a table.",
        fires=sql_contains_any("DROP TABLE", "TRUNCATE TABLE"),
    ),
    PolicyRule(
        "delete_without_where",
        blocks=False,
        message="A DELETE has no condition and removes every row.",
        fires=lambda submission: submission.sql.rlike(_UNFILTERED_DELETE),
    ),
    PolicyRule(
        "missing_validation_queries",
        blocks=False,
        message="The script has no SELECT with which to check its outcome.",
        fires=lambda submission: ~submission.sql.rlike(words("SELECT")),
    ),
)


def with_script_statistics(scripts: DataFrame, sql_col: str = "sql_text") -> DataFrame:
    """Add the comment-free ``clean_sql``, its ``statement_count`` and the script's ``batch_count``.

    Batches are delimited by lines containing only GO, and statements by those lines or semicolons.
    Blank segments are not counted, and a null script is treated as empty.
    """
    without_block_comments = F.regexp_replace(
        _coalesce_empty(sql_col), _BLOCK_COMMENT, "$1"
    )
    clean_sql = F.regexp_replace(without_block_comments, _LINE_COMMENT, "")
    return scripts.withColumn("clean_sql", clean_sql).withColumns(
        {
            "statement_count": count_non_blank_segments(
                F.col("clean_sql"), f";|{_GO_LINE}"
            ),
            "batch_count": count_non_blank_segments(_coalesce_empty(sql_col), _GO_LINE),
        }
    )


def with_policy_audit(
    scripts: DataFrame, sql_col: str = "sql_text", policy: Sequence[PolicyRule] = POLICY
) -> DataFrame:
    """Add ``statement_count``, ``blocking_findings``, ``warnings`` and ``execution_allowed``.

    ``scripts`` must also have ``target_environment`` and ``approved_by`` columns. Each finding is a
    struct of ``rule`` and ``message``. Execution is allowed when there are no blocking findings,
    regardless of warnings.
    """
    submission = Submission(
        F.col("clean_sql"),
        F.col("statement_count"),
        _coalesce_empty("target_environment"),
        _coalesce_empty("approved_by"),
    )

    def build_findings(blocks: bool) -> Column:
        findings = (
            F.when(
                rule.fires(submission), F.struct(F.lit(rule.name), F.lit(rule.message))
            )
            for rule in policy
            if rule.blocks == blocks
        )
        return F.array_compact(
            F.array(*findings).cast("array<struct<rule: string, message: string>>")
        )

    return (
        with_script_statistics(scripts, sql_col)
        .select(
            *scripts.columns,
            "statement_count",
            build_findings(blocks=True).alias("blocking_findings"),
            build_findings(blocks=False).alias("warnings"),
        )
        .withColumn("execution_allowed", F.size("blocking_findings") == 0)
    )


def _coalesce_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit(""))

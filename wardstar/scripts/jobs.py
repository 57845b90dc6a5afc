"""Jobs that generate scripts from logged responses, audit them and release those that pass."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.changes import get_new_rows
from wardstar.scripts.markdown import with_script
from wardstar.scripts.policy import with_policy_audit
from wardstar.scripts.responses import with_reply_text
from wardstar.session import map_concurrently
from wardstar.sources.scratch import stage
from wardstar.sources.store import Snapshot, TableStore
from wardstar.sources.text_files import read_text_files

log = logging.getLogger(__name__)

_FINDING_COLUMNS = ("statement_count", "blocking_findings", "warnings")
_AUDIT_REPORT_COLUMNS = (
    "target_environment",
    "approved_by",
    *_FINDING_COLUMNS,
    "execution_allowed",
)


class AuditResult(NamedTuple):
    reports: DataFrame
    blocked_scripts: int


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with the parsed ``reply_text`` and a ``script`` or ``error_code``."""
    replies = with_reply_text(responses).withColumnRenamed("error_code", "_reply_error")
    return (
        with_script(replies, "reply_text")
        .withColumn("error_code", F.coalesce("_reply_error", "error_code"))
        .drop("payload", "text_count", "_reply_error")
    )


def publish_scripts(responses: DataFrame, store: TableStore) -> Snapshot:
    """Overwrite the raw ``replies``, ``scripts`` and ``quarantine`` (failed responses) tables."""
    parsed = stage(parse_responses(responses))
    draft = store.begin()
    draft.replace_all(
        {
            "replies": parsed.select("response_id", "reply_text").dropna(),
            "scripts": parsed.select("response_id", "script").dropna(),
            "quarantine": parsed.select("response_id", "error_code").dropna(),
        }
    )
    return draft.publish()


def publish_audit(scripts: DataFrame, store: TableStore) -> AuditResult:
    """Overwrite ``audit_reports`` with one JSON line per script, and count the blocked scripts."""
    draft = store.begin()
    draft.replace(
        "audit_reports",
        with_policy_audit(scripts).select("script_id", *_AUDIT_REPORT_COLUMNS),
        "json",
    )
    blocked_count = draft["audit_reports"].filter(~F.col("execution_allowed")).count()
    log.info(
        "%d of %d scripts are blocked", blocked_count, draft.row_count("audit_reports")
    )
    return AuditResult(
        draft.publish(blocked_scripts=blocked_count)["audit_reports"], blocked_count
    )


def release_scripts(responses: DataFrame, store: TableStore) -> Snapshot:
    """Generate and audit scripts from unprocessed responses, and release those that pass.

    Every response is appended to ``outcomes`` with a ``status`` of 'released', 'blocked' or
    'failed'. Appends to ``released``, ``quarantine`` and ``audit_reports`` are part of the same
    commit, so each response is processed exactly once, even across restarts.
    """
    draft = store.begin()
    if "outcomes" in draft:
        responses = get_new_rows(responses, draft["outcomes"], ["response_id"])

    audited = stage(_with_release_status(parse_responses(responses).drop("reply_text")))
    has_script = F.isnotnull("script")
    is_released = F.col("status") == "released"
    appends = [
        (
            "outcomes",
            audited.select("response_id", "status", "error_code", *_FINDING_COLUMNS),
        ),
        (
            "released",
            audited.filter(is_released).select("response_id", "script", "approved_by"),
        ),
        (
            "quarantine",
            audited.filter(~is_released).select(
                "response_id", "status", "reasons", "script"
            ),
        ),
        (
            "audit_reports",
            audited.filter(has_script).select("response_id", *_AUDIT_REPORT_COLUMNS),
            "json",
        ),
    ]
    map_concurrently(store.spark, lambda args: draft.append(*args), appends)
    return draft.publish()


def audit_and_release_folder(
    folder: str, store: TableStore, environment: str, approver: str | None
) -> Snapshot:
    """Audit a folder of ``.sql`` files and ``.md`` replies, and release the scripts that pass.

    Overwrites ``outcomes`` (all files), ``audit_reports`` (JSON, for files that produced a script),
    ``released`` and ``quarantine``. The number of quarantined files is recorded as
    ``refused_files`` in the store's notes.
    """
    is_reply = F.col("file_path").endswith(".md")
    text_files = read_text_files(store.spark, folder, ("sql", "md"))
    scripts = with_script(
        text_files.withColumn("markdown", F.when(is_reply, F.col("text")))
    ).select(
        "file_path",
        F.when(is_reply, F.col("script")).otherwise(F.col("text")).alias("script"),
        F.when(is_reply, F.col("error_code")).alias("error_code"),
        F.lit(environment).cast("string").alias("target_environment"),
        F.lit(approver).cast("string").alias("approved_by"),
    )
    draft = store.begin()
    draft.replace("outcomes", _with_release_status(scripts))
    audited = draft["outcomes"]
    is_released = F.col("status") == "released"
    reports = audited.dropna(subset="script").select(
        "file_path", *_AUDIT_REPORT_COLUMNS
    )
    replacements = [
        (
            "released",
            audited.filter(is_released).select("file_path", "script", "approved_by"),
        ),
        (
            "quarantine",
            audited.filter(~is_released).select(
                "file_path", "status", "reasons", "script"
            ),
        ),
        ("audit_reports", reports, "json"),
    ]
    map_concurrently(store.spark, lambda args: draft.replace(*args), replacements)
    return draft.publish(refused_files=draft.row_count("quarantine"))


def _with_release_status(scripts: DataFrame) -> DataFrame:
    """Audit each ``script`` and add its release ``status`` and rejection ``reasons``."""
    has_script = F.isnotnull("script")
    is_allowed = F.col("execution_allowed")
    status = (
        F.when(~has_script, "failed").when(is_allowed, "released").otherwise("blocked")
    )
    reasons = F.when(has_script, F.col("blocking_findings.rule")).otherwise(
        F.array("error_code")
    )
    return (
        with_policy_audit(scripts, "script")
        .withColumns({"status": status, "reasons": reasons})
        .withColumns(
            {name: F.when(has_script, F.col(name)) for name in _FINDING_COLUMNS}
        )
    )

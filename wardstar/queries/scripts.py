"""Queries that extract and audit SQL scripts from agent replies. The SQL is never executed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.catalog import AGENT_PAYLOADS, SAVED_REPLIES, SQL_SCRIPTS
from wardstar.operators.frames import repartition_small_scan
from wardstar.schema import Table
from wardstar.scripts import jobs, markdown
from wardstar.scripts.policy import with_script_statistics
from wardstar.scripts.responses import with_reply_text
from wardstar.sources.parquet import read_table
from wardstar.sources.store import TableStore


def response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply text from each logged JSON response."""
    replies = with_reply_text(_texts(spark, data_dir, AGENT_PAYLOADS))
    return replies.select("response_id", "reply_text", "text_count", "error_code")


def markdown_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each saved reply into its level-2 Markdown sections."""
    return markdown.split_sections(_texts(spark, data_dir, SAVED_REPLIES), "reply_id")


def extract_sql_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fenced SQL from each reply's required sections, or report the first invalid one."""
    return markdown.extract_blocks(_texts(spark, data_dir, SAVED_REPLIES), "reply_id")


def assemble_scripts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one labelled script per saved reply and return the published table."""
    scripts = markdown.with_script(_texts(spark, data_dir, SAVED_REPLIES)).drop(
        "markdown"
    )
    transaction = TableStore(spark, target).begin()
    transaction.replace("scripts", scripts)
    return transaction.publish()["scripts"]


def generate_scripts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a script per logged response and return the scripts and quarantined records."""
    snapshot = jobs.publish_scripts(
        _texts(spark, data_dir, AGENT_PAYLOADS), TableStore(spark, target)
    )
    return snapshot["scripts"].unionByName(
        snapshot["quarantine"], allowMissingColumns=True
    )


def script_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted script's SQL without comments, plus its statement and batch counts."""
    scripts = with_script_statistics(_texts(spark, data_dir, SQL_SCRIPTS))
    return scripts.select("script_id", "clean_sql", "statement_count", "batch_count")


def script_policy_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an audit report for each submitted script and return its policy violations."""
    audit = jobs.publish_audit(
        _texts(spark, data_dir, SQL_SCRIPTS), TableStore(spark, target)
    )
    return audit.reports.select(
        "script_id", "statement_count", *_rule_list_columns(), "execution_allowed"
    )


def generate_and_gate_scripts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Generate and audit a script for each logged response, releasing only those that pass."""
    snapshot = jobs.release_scripts(
        _texts(spark, data_dir, AGENT_PAYLOADS), TableStore(spark, target)
    )
    return snapshot["outcomes"].select(
        "response_id", "status", "error_code", "statement_count", *_rule_list_columns()
    )


def _texts(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, table))


def _rule_list_columns() -> list[Column]:
    return [
        F.array_join("blocking_findings.rule", ",").alias("blocking_rules"),
        F.array_join("warnings.rule", ",").alias("warning_rules"),
    ]

"""Parse sections and fenced SQL blocks from Markdown replies, and assemble them into scripts.

All transformations operate on one row at a time, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.text import (
    INLINE_SPACE,
    NON_SPACE,
    strip,
    strip_and_drop_blanks,
)

# Script layout: the header line, the required sections in order, and the separator between blocks.
SCRIPT_HEADER = "-- Generated from an agent response.\n\n"
REQUIRED_HEADINGS = ("DDL", "Transformation SQL", "Validation Queries")
BATCH_SEPARATOR = "\n\nGO\n\n"

_HEADING_PREFIX = rf"\n##{INLINE_SPACE}++(?={NON_SPACE})"
_SQL_FENCE = r"(?is)```sql(.*?)```"


def split_sections(
    replies: DataFrame, key_col: str, markdown_col: str = "markdown"
) -> DataFrame:
    """Return one row per reply and level-2 ``heading``, with the ``body`` of its last occurrence.

    A reply without headings produces one row with the ``error_code`` 'no_sections'.
    """
    sorted_sections = F.col("sections")

    def is_last_occurrence(section: Column, index: Column) -> Column:
        return ~section["heading"].eqNullSafe(
            F.get(sorted_sections, index + 1)["heading"]
        )

    return (
        replies.select(
            key_col,
            F.sort_array(_parse_sections(F.col(markdown_col))).alias("sections"),
        )
        .select(key_col, F.inline_outer(F.filter(sorted_sections, is_last_occurrence)))
        .drop("position")
        .withColumn("error_code", F.when(F.isnull("heading"), "no_sections"))
    )


def extract_blocks(
    replies: DataFrame,
    key_col: str,
    markdown_col: str = "markdown",
    required_headings: Sequence[str] = REQUIRED_HEADINGS,
) -> DataFrame:
    """Return one row per reply, required ``heading`` and SQL block, numbered within its section.

    An invalid reply produces a single row instead, with its ``error_code`` and the failing heading.
    """

    def enumerate_blocks(section: Column) -> Column:
        return F.transform(
            section["blocks"],
            lambda block, index: F.struct(
                section["heading"].alias("heading"),
                (index + 1).alias("block_no"),
                block.alias("sql_text"),
            ),
        )

    blocks = F.when(
        F.isnull("_fault"), F.flatten(F.transform("_required", enumerate_blocks))
    )
    return (
        _with_required_sections(replies, markdown_col, required_headings)
        .select(key_col, "_fault", F.inline_outer(blocks))
        .select(
            key_col,
            F.coalesce("heading", "_fault.heading").alias("heading"),
            "block_no",
            "sql_text",
            "_fault.error_code",
        )
    )


def with_script(
    replies: DataFrame,
    markdown_col: str = "markdown",
    required_headings: Sequence[str] = REQUIRED_HEADINGS,
) -> DataFrame:
    """Add a ``script`` assembled from the required sections' SQL, or an ``error_code`` on failure.

    The error is 'no_sections', or 'missing_section' or 'no_sql_block' for the first invalid section.
    """

    def format_section(section: Column) -> Column:
        sql = F.array_join(section["blocks"], BATCH_SEPARATOR)
        return F.concat(F.lit("-- "), section["heading"], F.lit("\n"), sql)

    body = F.array_join(F.transform("_required", format_section), BATCH_SEPARATOR)
    script = F.when(
        F.isnull("_fault"), F.concat(F.lit(SCRIPT_HEADER), body, F.lit("\n"))
    )
    return _with_required_sections(replies, markdown_col, required_headings).select(
        *replies.columns, script.alias("script"), "_fault.error_code"
    )


def _parse_sections(markdown: Column) -> Column:
    """Return an array of (``heading``, ``position``, ``body``) structs in document order."""

    def parse_section(text: Column, position: Column) -> Column:
        first_line = F.substring_index(text, "\n", 1)
        return F.struct(
            strip(first_line).alias("heading"),
            position.alias("position"),
            strip(F.substr(text, F.length(first_line) + 1)).alias("body"),
        )

    segments = F.split(
        F.concat(F.lit("\n"), F.coalesce(markdown, F.lit(""))), _HEADING_PREFIX
    )
    return F.transform(F.filter(segments, lambda _, index: index > 0), parse_section)


def _with_required_sections(
    replies: DataFrame, markdown_col: str, required_headings: Sequence[str]
) -> DataFrame:
    """Add ``_required`` (each required heading with its blocks) and ``_fault`` (the first error)."""

    def extract_section(heading: Column) -> Column:
        matching_sections = F.filter(
            "_sections", lambda section: section["heading"] == heading
        )
        body = F.try_element_at(matching_sections, F.lit(-1))["body"]
        blocks = strip_and_drop_blanks(F.regexp_extract_all(body, F.lit(_SQL_FENCE), 1))
        return F.struct(heading.alias("heading"), blocks.alias("blocks"))

    def make_error(heading: Column, error_code: str) -> Column:
        return F.struct(heading.alias("heading"), F.lit(error_code).alias("error_code"))

    def get_section_error(section: Column) -> Column:
        heading = section["heading"]
        blocks = section["blocks"]
        missing_error = F.when(blocks.isNull(), make_error(heading, "missing_section"))
        return missing_error.when(
            F.size(blocks) == 0, make_error(heading, "no_sql_block")
        )

    first_error = F.when(
        F.size("_sections") == 0, make_error(F.lit(None).cast("string"), "no_sections")
    ).otherwise(F.get(F.array_compact(F.transform("_required", get_section_error)), 0))
    return (
        replies.withColumn("_sections", _parse_sections(F.col(markdown_col)))
        .withColumn(
            "_required", F.transform(F.lit(list(required_headings)), extract_section)
        )
        .withColumn("_fault", first_error)
    )

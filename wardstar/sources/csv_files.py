"""Read a folder of CSV files into export records, one row per CSV record.

In multiline mode, Spark's CSV reader processes each file in a single task. This module reads files
as text lines instead, so large files remain splittable. Each line's ending quote state is computed
for both possible starting states: inside and outside a quoted value. Chaining these transitions
identifies the multiline records, and only their lines are grouped together.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.catalog import EXPORT_RECORDS, SOURCE_TABLES
from wardstar.sources.scratch import stage
from wardstar.sources.text_files import relative_path

# Matches a line that ends inside a quoted value. A quote within an unquoted value is a literal.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'

_SPLIT_KEY = ["file_id", "split"]


def read_export(spark: SparkSession, folder: str, export_no: int = 1) -> DataFrame:
    """Read records from the UTF-8 files ``<table>.csv`` or ``<table>/*.csv`` in ``folder``.

    ``record_no`` is the zero-based line on which a record starts, and ``file_id`` is a hash of the
    path relative to the folder. Raises ``ValueError`` for an unclosed quoted value.
    """
    return _assemble_records(_read_numbered_lines(spark, folder, F.lit(export_no)))


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_export`, for each subfolder whose name ends in its export number."""
    export_no = F.regexp_extract("path", r"\A[^/]*?(\A-[0-9]+|[0-9]+)/", 1).try_cast(
        "int"
    )
    return _assemble_records(
        _read_numbered_lines(spark, folder, export_no).dropna(subset="export_no")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    line_key = ["file_id", "line_no"]
    multiline_lookup = _find_multiline_records(lines).select(
        "file_id",
        "record_no",
        F.explode(F.sequence("record_no", "last_line")).alias("line_no"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    multiline = (
        lines.join(multiline_lookup, line_key)
        .groupBy("export_no", "table_name", "file_id", "record_no")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    single_line = lines.join(multiline_lookup, line_key, "left_anti").select(
        "export_no", "table_name", *line_key, "text"
    )
    text = F.col("text")
    without_line_end = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return EXPORT_RECORDS.conform(
        stage(multiline).union(single_line), {"record_text": without_line_end}
    )


def _table_name(path: Column) -> Column:
    """Return the parent folder name if it is a source table, otherwise the file name's stem."""
    folder, file_name = (
        F.split_part(path, F.lit("/"), F.lit(index)) for index in (-2, -1)
    )
    return F.when(
        folder.isin([table.name for table in SOURCE_TABLES]), folder
    ).otherwise(F.substring_index(file_name, ".csv", 1))


def _read_numbered_lines(
    spark: SparkSession, folder: str, export_no: Column
) -> DataFrame:
    """Read each file's lines and assign ``line_no`` without shuffling the lines themselves.

    ``opens`` and ``stays_open`` indicate whether a line ends inside a quoted value when it starts
    outside or inside one, respectively.
    """
    raw_lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    text = F.col("value")
    quote_prefixed = F.concat(F.lit('"'), text)
    lines = stage(
        raw_lines.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            text.alias("text"),
            (text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
            (~text.contains('"') | quote_prefixed.rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
                "stays_open"
            ),
        ).withColumn("serial", F.monotonically_increasing_id())
    )
    running_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("uri").orderBy("split")
    )
    splits = (
        lines.groupBy("uri", "split")
        .agg((running_line_count - F.count("*") - F.min("serial")).alias("offset"))
        .withColumn("path", relative_path(spark, folder, F.col("uri")))
        .withColumns(
            {
                "export_no": export_no,
                "table_name": _table_name(F.col("path")),
                "file_id": F.xxhash64("path"),
            }
        )
    )
    lines_with_offsets = lines.join(stage(splits), ["uri", "split"])
    return lines_with_offsets.withColumn("line_no", F.col("serial") + F.col("offset"))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the first line (``record_no``) and ``last_line`` of each multiline record.

    Each line preserves the quote state (inside or outside), toggles it, or resets it to a fixed
    value. A line that resets it is an anchor. The current state is the state at the latest anchor,
    flipped once for each toggle since.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    line_no = F.col("line_no")
    transitions = lines.filter(opens | ~stays_open).select(
        *_SPLIT_KEY, "path", line_no, opens, stays_open
    )
    transitions = _with_prefix_aggregate(
        transitions, "turns", F.sum, (opens & ~stays_open).cast("long")
    )
    is_toggled = F.zeroifnull("turns") % 2 == 1
    anchor = F.when(
        opens == stays_open, F.struct(line_no, (opens != is_toggled).alias("inside"))
    )
    transitions = _with_prefix_aggregate(transitions, "anchor", F.max, anchor)

    starts_in_quotes = F.nvl(F.col("anchor.inside"), F.lit(False)) != is_toggled
    boundaries = transitions.filter(
        F.when(starts_in_quotes, ~stays_open).otherwise(opens)
    )
    start_line = F.when(~starts_in_quotes, line_no)
    spans = stage(
        _with_prefix_aggregate(stage(boundaries), "opened", F.max, start_line)
        .groupBy("path", "file_id", F.coalesce(start_line, "opened").alias("record_no"))
        .agg(F.max(F.when(starts_in_quotes, line_no)).alias("last_line"))
    )
    if unclosed := spans.filter(F.isnull("last_line")).orderBy("path").first():
        raise ValueError(
            f"Unclosed quote on line {unclosed.record_no + 1} of {unclosed.path}"
        )
    return spans


def _with_prefix_aggregate(
    lines: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add a running aggregate of ``value`` over the file's preceding lines.

    The window is partitioned by split to avoid processing a whole file in one task. Each partition
    starts with an extra row holding the aggregate of all preceding splits.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    split_window = (
        Window.partitionBy("file_id").orderBy("split").rowsBetween(*preceding_rows)
    )
    line_window = (
        Window.partitionBy(*_SPLIT_KEY).orderBy("line_no").rowsBetween(*preceding_rows)
    )
    split_prefixes = lines.groupBy(*_SPLIT_KEY).agg(
        agg_func(agg_func(value)).over(split_window).alias(output_col)
    )
    return (
        lines.withColumn(output_col, value)
        .unionByName(split_prefixes, allowMissingColumns=True)
        .withColumn(output_col, agg_func(F.col(output_col)).over(line_window))
        .dropna(subset="line_no")
    )

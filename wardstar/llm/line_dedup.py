"""Deduplicate lines across the corpus, keeping each only in the first document that contains it.

Only hashes are sorted. To avoid skew, rows are range-partitioned on hash, document and position
together, so a line shared by a third of the corpus is spread over a third of the tasks.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import run_starts
from wardstar.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_RANK,
    join_results,
    id_rank,
    select_keyed_text,
    sanitised_text,
)
from wardstar.llm.words import WHITESPACE, ascii_lower
from wardstar.sources.scratch import checkpoint, stage

LineHash = tuple[int, int]


def mark_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and a ``keep_bitmap`` for :func:`deduplicated_text`.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. For a
    line of at least ``min_length`` code points, all occurrences in the lowest ``doc_id`` containing
    it are kept and the rest are dropped. The bitmap has one bit per line and is run-length encoded
    as the ``start`` and ``length`` of each run of kept lines.

    A null or empty text is one empty line. Rows that share an id count as one document and are not
    deduplicated against each other. Rows with a null id count as one document that sorts last.
    """
    sort_keys = ("high", "low", F.asc_nulls_last("doc_id"), "position")
    # Range partitioning needs a separate sampling pass; stage the hashes to avoid rereading the texts.
    hashes_df = stage(_hash_lines(docs, min_length))
    sorted_df = checkpoint(
        hashes_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    broadcast_owners = docs.sparkSession.sparkContext.broadcast(
        _find_boundary_hash_owners(sorted_df)
    )
    duplicates_df = (
        sorted_df.mapInArrow(
            lambda batches: _find_duplicate_lines(batches, broadcast_owners.value),
            "doc_id long, variant long, position int",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )

    def derive_dedup_columns(result: Column) -> dict[str, Column]:
        dropped_positions = F.coalesce(result.positions, F.array())
        return {
            "n_dropped": F.size(dropped_positions).cast("long"),
            "keep_bitmap": _kept_line_ranges(
                dropped_positions, F.col("n_lines").cast("int")
            ),
        }

    with_counts_df = docs.withColumn(
        "n_lines", F.size(F.split(sanitised_text(), "\n")).cast("long")
    )
    return join_results(with_counts_df, duplicates_df, derive_dedup_columns)


def deduplicated_text() -> Column:
    """Return the lines of ``text`` selected by ``keep_bitmap``, joined by line feeds."""

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep_bitmap", lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return F.array_join(F.flatten(runs), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per run.
    return F.transform(F.array(F.split(sanitised_text(), "\n")), join_kept_lines)[0]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Compute a 128-bit hash (``high``, ``low``) of each normalised line that meets ``min_length``."""
    return (
        select_keyed_text(docs)
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns({"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")})
        .drop("line")
    )


def _find_boundary_hash_owners(sorted_df: DataFrame) -> dict[LineHash, int]:
    """Map each partition's last hash to its first document. Only these hashes can span partitions."""
    last_run = F.max(F.struct("high", "low", F.bitwise_not(id_rank()))).alias("run")
    boundary_runs = [
        row.run
        for row in sorted_df.groupBy(F.spark_partition_id()).agg(last_run).collect()
    ]
    return {
        (high, low): ~inverted_rank
        for high, low, inverted_rank in sorted(boundary_runs)
    }


def _find_duplicate_lines(
    batches: Iterable[pa.RecordBatch], boundary_owners: Mapping[LineHash, int]
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and yield the lines whose hash occurs in an earlier document."""
    for batch in filter(len, batches):
        high = batch["high"].to_numpy()
        low = batch["low"].to_numpy()
        ranks = batch["doc_id"].fill_null(NULL_ID_RANK).to_numpy()
        is_run_start = run_starts(high, low)
        owner_ranks = ranks[is_run_start]
        owner_ranks[0] = boundary_owners.get((high[0], low[0]), owner_ranks[0])
        boundary_owners = {(high[-1], low[-1]): owner_ranks[-1]}
        is_duplicate = ranks != owner_ranks[np.cumsum(is_run_start) - 1]
        yield batch.select([*DOCUMENT_KEY, "position"]).filter(is_duplicate)


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of lines that remain after removing the sorted ``dropped_positions``."""

    def make_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return F.struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), dropped_positions),
        F.array_append(dropped_positions, n_lines),
        make_run,
    )
    return F.filter(runs, lambda run: run.length > 0)

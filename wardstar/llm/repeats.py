"""Remove long duplicate passages using a sparse word-level suffix array.

A suffix's *head* is the hash of its first few words. In each window of the minimum repeat length,
the smallest head is the *minimiser*, and only suffixes that start at a minimiser are sampled.
Identical windows select the same minimiser, so sampling about 1 in 17 suffixes misses no repeats.

Suffixes with a recurring head are joined to their surrounding words and sorted. Comparing adjacent
suffixes then gives the left and right extent of each match.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.batches import (
    map_slices,
    map_values,
    run_starts,
    value_lengths,
    slice_by_budget,
    make_struct_array,
    rebatch_by_group,
)
from wardstar.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_RANK,
    join_results,
    id_rank,
    select_keyed_text,
    sanitised_text,
)
from wardstar.llm.words import (
    Ragged,
    sizes_to_offsets,
    from_bytes,
    window_coverage_mask,
    hash_words,
    to_bytes,
)
from wardstar.operators.skew import join_lookup
from wardstar.sources.scratch import stage

# Heads with more suffixes than this are salted into parts of roughly this size.
PART_SUFFIXES = 1024

_CONTEXT_SCHEMA = "doc_id long, variant long, position int, head long, parts long, before binary, after binary"
_MARK_SCHEMA = (
    "doc_id long, variant long, start long, end long, later boolean, pending long"
)
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


@dataclass(frozen=True)
class _WindowParams:
    """Word counts for a ``window``, its ``head`` and the remainder to match (``reach``)."""

    window: int

    @property
    def head(self) -> int:
        return max(self.window // 3, 1)

    @property
    def reach(self) -> int:
        return self.window - self.head


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deduplicate sequences of ``min_words`` words that repeat within or across documents.

    Words are split on ASCII whitespace and compared exactly. Adds these columns:

    - ``repeated_spans``: word ranges ``[start, end)`` covered by a repeated sequence.
    - ``removed_spans``: ranges whose sequence also occurs earlier, by ``doc_id`` and position.
    - ``deduplicated_text``: the text without the removed words and their trailing whitespace.

    Null, empty and short texts have no spans and are unchanged. Rows with the same id and text
    count as one document. Null ids sort last, and texts that share an id are ordered by hash.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words")
    params = _WindowParams(min_words)
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "position"), F.col("parts"))
    matches = (
        join_results(
            docs.select("doc_id", "text"),
            _find_recurring_suffixes(docs, params),
            lambda result: {"found": result},
            how="inner",
        )
        .select("found.*", sanitised_text().alias("text"))
        .mapInArrow(
            lambda batches: _add_suffix_contexts(
                _deduplicate_partition(batches), params
            ),
            _CONTEXT_SCHEMA,
        )
        .withColumn("part", salt)
        .repartition("head", "part")
        .distinct()
        .sortWithinPartitions("head", "part", "after")
        .mapInArrow(lambda batches: _compare_neighbours(batches, params), _MARK_SCHEMA)
    )
    span = F.struct(F.col("start").cast("int"), F.col("end").cast("int"))
    spans = (
        _resolve_pending_matches(matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(span).alias("repeated"),
            F.collect_set(F.when(F.col("later"), span)).alias("removed"),
        )
        .withColumns(
            {name: _merge_spans(F.col(name)) for name in ("repeated", "removed")}
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        affected_text = F.when(F.size(result.removed) > 0, sanitised_text())
        deduplicated_text = map_values(
            _remove_spans, "string", affected_text, result.removed
        )
        return {
            "repeated_spans": F.coalesce(result.repeated, F.array()),
            "removed_spans": F.coalesce(result.removed, F.array()),
            "deduplicated_text": F.coalesce(deduplicated_text, "text"),
        }

    return join_results(docs, spans, build_output_columns)


def _compute_minimisers(
    words: Ragged, params: _WindowParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the head hashes, the window starts and each window's leftmost minimiser index."""
    heads = window_coverage_mask(words, params.head)
    window_min = (heads >> 32 << 32) | np.arange(len(heads), dtype=np.uint64)
    compared = 1
    while compared <= params.reach:
        step = min(compared, params.reach + 1 - compared)
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        compared += step
    starts = np.flatnonzero(words.fits(params.window))
    return (
        heads.view(np.int64),
        starts,
        window_min[starts].astype(np.uint32).astype(np.int64),
    )


def _find_recurring_suffixes(docs: DataFrame, params: _WindowParams) -> DataFrame:
    """Return each document's sampled ``suffixes`` whose head recurs, with its ``parts`` count."""

    def sample_suffixes(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        heads, _, minimisers = _compute_minimisers(words, params)
        indices = minimisers[run_starts(minimisers)]
        samples = make_struct_array(
            position=words.positions()[indices], head=heads[indices]
        )
        bounds = np.searchsorted(indices, words.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, samples)

    sampled = map_slices(
        sample_suffixes, "array<struct<position: int, head: long>>", F.col("text")
    )
    suffixes = stage(select_keyed_text(docs).select(*DOCUMENT_KEY, F.inline(sampled)))
    recurring_heads = (
        suffixes.groupBy("head")
        .count()
        .filter(F.col("count") > 1)
        .select("head", F.ceil(F.col("count") / PART_SUFFIXES).alias("parts"))
    )
    return (
        join_lookup(suffixes, recurring_heads, "head")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("position", "parts")).alias("suffixes"))
    )


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by document key so heavily duplicated rows don't cause skew."""
    seen = set()
    for batch in filter(len, batches):
        is_new = []
        for doc_key in zip(
            *(batch[name].to_pylist() for name in DOCUMENT_KEY), strict=True
        ):
            is_new.append(doc_key not in seen)
            seen.add(doc_key)
        yield batch.filter(is_new)


def _add_suffix_contexts(
    batches: Iterable[pa.RecordBatch], params: _WindowParams
) -> Iterator[pa.RecordBatch]:
    """Add the words ``before`` and ``after`` each head, within the windows that selected it."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_budget(value_lengths(batch["text"]))
    ):
        words = hash_words(rows["text"])
        heads, starts, minimisers = _compute_minimisers(words, params)
        doc_indices = np.repeat(np.arange(len(rows)), value_lengths(rows["suffixes"]))
        positions, parts = rows["suffixes"].flatten().flatten()
        indices = words.bounds[doc_indices] + positions.to_numpy()
        first_start = starts[np.searchsorted(minimisers, indices)]
        last_start = starts[np.searchsorted(minimisers, indices, side="right") - 1]
        # Reserve 0 as the end-of-context sentinel.
        fingerprints = np.maximum(words.values.astype(np.uint32), 1)
        yield pa.record_batch(
            {
                **{name: rows[name].take(doc_indices) for name in DOCUMENT_KEY},
                "position": positions,
                "head": heads[indices],
                "parts": parts,
                "before": _pack_contexts(
                    fingerprints, indices - 1, indices - first_start, -1
                ),
                "after": _pack_contexts(
                    fingerprints,
                    indices + params.head,
                    last_start + params.reach - indices,
                    1,
                ),
            }
        )


def _pack_contexts(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, direction: int
) -> pa.Array:
    """Pack ``sizes`` values from each start, read in ``direction``, into a binary array."""
    runs = Ragged(np.repeat(starts, sizes), sizes_to_offsets(sizes))
    return from_bytes(
        values[runs.values + direction * runs.positions()], runs.bounds, pa.binary()
    )


def _unpack_contexts(contexts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per packed context, and the context lengths."""
    data = to_bytes(contexts)
    matrix = np.zeros((len(contexts), 4 * width), np.uint8)
    matrix[np.arange(4 * width) < data.sizes[:, None]] = data.values
    return matrix.view(np.uint32), data.sizes // 4


def _common_prefix_lengths(contexts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) array of sorted contexts, with -1 at group starts."""
    equals_previous = contexts == np.roll(contexts, 1, axis=0)
    lengths = np.logical_and.accumulate(equals_previous, axis=1).sum(axis=1)
    lengths[bounds[:-1]] = -1
    return lengths


def _compare_neighbours(
    batches: Iterable[pa.RecordBatch], params: _WindowParams
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted suffix's match spans: overall, and against earlier occurrences (``later``).

    When a head is salted, the first occurrence of a window in one part may have a match in another
    part. It is emitted with the window's hash in ``pending``, to be resolved downstream.
    """
    weights = np.random.default_rng(0).integers(-(2**63), 2**63, params.reach + 1)
    for rows, bounds in rebatch_by_group(
        batches, ("head", "part"), "after", row_bytes=params.reach
    ):
        heads = rows["head"].to_numpy()
        is_salted = rows["parts"].to_numpy() > 1
        contexts = [
            _unpack_contexts(rows[side], params.reach) for side in ("before", "after")
        ]
        (before, _), (after, _) = contexts
        left_extents, right_extents = np.full((2, 2, len(rows)), -1)
        matches = []
        for left, indices, is_first in _find_matching_windows(rows, bounds, *contexts):
            right = params.reach - left
            is_unique = is_first & np.roll(is_first, -1)
            for later, matched in enumerate((indices[~is_unique], indices[~is_first])):
                left_extents[later, matched] = left
                right_extents[later, matched] = np.maximum(
                    right_extents[later, matched], right
                )
            if len(first_indices := indices[is_first & is_salted[indices]]):
                window = np.hstack(
                    [before[first_indices, :left], after[first_indices, :right]]
                )
                pending = window @ weights[1:] + (heads[first_indices] + left) * (
                    weights[0] | 1
                )
                matches.append(
                    _build_match_batch(
                        rows, first_indices, left, params.head + right, False, pending
                    )
                )
        for later, (left, right) in enumerate(
            zip(left_extents, right_extents, strict=True)
        ):
            hits = np.flatnonzero(left >= 0)
            matches.append(
                _build_match_batch(
                    rows, hits, left[hits], params.head + right[hits], bool(later)
                )
            )
        yield pa.concat_batches(matches)


def _find_matching_windows(
    rows: pa.RecordBatch, bounds: np.ndarray, before: tuple, after: tuple
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group identical windows for every split of the reach into left and right context.

    Two suffixes share n words on one side if and only if all adjacent pairs between them do, when
    sorted by that side. Yields the left context length, the indices of suffixes that have such a
    window (grouped by window, earliest first), and a mask of each group's first occurrence.
    """
    (left_words, left_sizes), (right_words, right_sizes) = before, after
    num_suffixes, reach = right_words.shape
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left_order = np.lexsort((left_words.view(f"S{4 * reach}").ravel(), group_ids))
    left_lcp = _common_prefix_lengths(left_words[left_order], bounds)
    right_lcp = _common_prefix_lengths(right_words, bounds)
    left_rank = np.argsort(left_order)
    sort_keys = (
        rows["position"],
        rows["variant"],
        rows["doc_id"].fill_null(NULL_ID_RANK),
    )
    corpus_order = np.lexsort([column.to_numpy() for column in sort_keys])
    for left in range(reach + 1):
        indices = corpus_order[
            ((left_sizes >= left) & (right_sizes >= reach - left))[corpus_order]
        ]
        window_ids = np.cumsum(right_lcp < reach - left)[indices] * (num_suffixes + 1)
        window_ids += np.cumsum(left_lcp < left)[left_rank[indices]]
        order = np.argsort(window_ids, kind="stable")
        yield left, indices[order], run_starts(window_ids[order])


def _build_match_batch(
    rows: pa.RecordBatch,
    indices: np.ndarray,
    left_extent: np.ndarray | int,
    right_extent: np.ndarray | int,
    later: bool,
    pending: np.ndarray | None = None,
) -> pa.RecordBatch:
    positions = rows["position"].to_numpy()[indices].astype(np.int64)
    return pa.record_batch(
        {
            **{name: rows[name].take(indices) for name in DOCUMENT_KEY},
            "start": positions - left_extent,
            "end": positions + right_extent,
            "later": np.full(len(indices), later),
            "pending": (
                pa.nulls(len(indices), pa.int64()) if pending is None else pending
            ),
        }
    )


def _resolve_pending_matches(matches: DataFrame) -> DataFrame:
    """Match pending windows across salted parts, each of which emits one row per distinct window.

    Resolved matches pass through, partitioned by document hash to avoid skew on the null key.
    """
    is_resolved = F.col("pending").isNull()
    sort_key = F.struct(id_rank().alias("rank"), "variant", "start")
    hash_window = Window.partitionBy(
        "pending", F.when(is_resolved, F.xxhash64(*DOCUMENT_KEY))
    )
    return matches.select(
        *DOCUMENT_KEY,
        "start",
        "end",
        (
            F.col("later")
            | (~is_resolved & (sort_key > F.min(sort_key).over(hash_window)))
        ).alias("later"),
        (is_resolved | (F.count("*").over(hash_window) > 1)).alias("matched"),
    ).filter("matched")


def _merge_spans(spans: Column) -> Column:
    """Merge spans into sorted, disjoint spans, splitting where a start exceeds the previous end."""

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints.starts, endpoints.ends
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    typed_spans = spans.cast("array<struct<start: int, end: int>>")
    endpoints = F.struct(
        *(
            F.sort_array(typed_spans[side]).alias(f"{side}s")
            for side in ("start", "end")
        )
    )
    return F.transform(F.array(endpoints), merge)[0]


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    words = _WORD_AND_SPACE.findall(text)
    leading_whitespace = text[: len(text) - sum(map(len, words))]
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return leading_whitespace + "".join(words)

"""Detect benchmark items in training documents, even when their parts are reordered or separated.

A *seed* is the hash of a word n-gram of the minimum match length. Documents and items are joined on
their seeds, and pairs that share enough of them are verified with greedy string tiling.
"""

from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.batches import map_slices, map_values, make_struct_array
from wardstar.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_text,
    sanitised_text,
)
from wardstar.llm.tiling import greedy_tiles
from wardstar.llm.words import (
    Ragged,
    covered,
    from_bytes,
    window_coverage_mask,
    hash_words,
    to_bytes,
)
from wardstar.operators.frames import with_pushdown_barrier
from wardstar.operators.skew import join_lookup
from wardstar.sources.scratch import stage

# Maximum Bloom filter size in 64-bit cells (32 MB). More seeds only raise the false positive rate.
MAX_FILTER_CELLS = 1 << 22
# A seed shared by more items than this is treated as template text, such as a question prefix.
TEMPLATE_ITEMS = 8

_WIDE_PUNCTUATION = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def mark_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Check each full text against ``benchmark_df`` and add ``contaminated`` and ``leaks`` columns.

    An item leaks into a document if tiles cover at least ``min_coverage`` of the item's words. Tiles
    are shared runs of ``min_tile`` or more words that do not overlap in either text. Matching ignores
    case and punctuation. Each leak has ``coverage``, ``item_id`` and ``tiles`` fields, and leaks are
    sorted by descending coverage.

    A null or empty text has no leaks. Items shorter than ``min_tile`` words never match, duplicate
    items count once, and items with a null id are matched normally.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = stage(_prepare_benchmark_items(benchmark_df, min_tile, min_coverage))
    excerpts_df = stage(_extract_candidate_excerpts(docs, items_df, min_tile))

    shared_seeds_df = join_lookup(
        excerpts_df.select(*DOCUMENT_KEY, F.explode("seeds").alias("seed")),
        _select_probe_seeds(items_df, min_tile),
        "seed",
    )
    candidates_df = (
        shared_seeds_df.groupBy(*DOCUMENT_KEY, "item_no", "needed")
        .agg(F.sum("reach").alias("reach"))
        .filter(F.col("reach") >= F.col("needed"))
        .select(F.struct(*DOCUMENT_KEY).alias("doc"), "item_no")
    )
    pairs_df = candidates_df.join(
        excerpts_df.withColumn("doc", F.struct(*DOCUMENT_KEY)), "doc"
    ).join(items_df.select("item_no", "item_id", "item_words"), "item_no")
    tiles = map_values(
        lambda *pair: _tile_excerpt(*pair, min_tile),
        _TILES_TYPE,
        *map(F.col, ("words", "positions", "item_words")),
    )
    tiled_word_count = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile.length
    )
    leak = F.struct("coverage", "item_id", "tiles")
    leaks_df = (
        with_pushdown_barrier(pairs_df, tiles=tiles)
        .withColumn("coverage", tiled_word_count / F.size("item_words"))
        .filter(F.col("coverage") >= min_coverage)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(leak), asc=False).alias("leaks"))
    )

    def derive_contamination_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaks": F.coalesce(result.leaks, F.array()),
        }

    # Staging gives Spark the size of the usually small leaks table, so it can avoid shuffling docs.
    return join_results(docs, stage(leaks_df), derive_contamination_columns)


def _hash_normalised_words(texts: pa.Array) -> Ragged:
    lowercased = to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " ")
    )
    normalised = np.frombuffer(
        lowercased.values.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return hash_words(from_bytes(normalised, lowercased.bounds, pa.string()))


def _prepare_benchmark_items(
    benchmark_df: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Return each distinct item's words, seeds and a lower bound on the words ``needed`` for a leak."""

    def extract_words_and_seeds(texts: pa.Array) -> pa.Array:
        words = _hash_normalised_words(texts)
        seeds = words.select(
            words.fits(ngram_size), window_coverage_mask(words, ngram_size)
        )
        return make_struct_array(item_words=words.to_arrow(), seeds=seeds.to_arrow())

    distinct_df = benchmark_df.select(
        "item_id", sanitised_text().alias("text")
    ).distinct()
    item_type = "struct<item_words: array<long>, seeds: array<long>>"
    item = map_slices(extract_words_and_seeds, item_type, distinct_df.text)
    return (
        with_pushdown_barrier(distinct_df, item=item)
        .select("item_id", "item.*")
        .filter(F.size("seeds") > 0)
        .withColumn("needed", F.floor(F.size("item_words") * min_coverage))
        .withColumn("item_no", F.monotonically_increasing_id())
    )


def _extract_candidate_excerpts(
    docs: DataFrame, items_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each document's ``seeds`` that pass the Bloom filter, with their ``words`` and ``positions``.

    Every tile lies within these words, so the full texts are never shuffled.
    """
    seed_count, min_required_words = items_df.agg(
        F.sum(F.size("seeds")), F.min("needed")
    ).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(items_df, seed_count or 0)
    )

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        words = _hash_normalised_words(texts)
        seeds = window_coverage_mask(words, ngram_size)
        seed_mask = words.fits(ngram_size) & _might_contain(
            broadcast_filter.value, seeds
        )
        word_mask = covered(seed_mask, ngram_size)
        return make_struct_array(
            seeds=words.select(seed_mask, seeds).to_arrow(),
            words=words.select(word_mask).to_arrow(),
            positions=words.select(word_mask, words.positions()).to_arrow(),
        )

    excerpt_type = (
        "struct<seeds: array<long>, words: array<long>, positions: array<int>>"
    )
    return (
        with_pushdown_barrier(
            select_keyed_text(docs),
            excerpt=map_slices(extract_excerpts, excerpt_type, F.col("text")),
        )
        .select(*DOCUMENT_KEY, "excerpt.*")
        .filter(F.size("words") >= max(min_required_words or 0, ngram_size))
        .withColumn("seeds", F.array_distinct("seeds"))
        .dropDuplicates(DOCUMENT_KEY)
    )


# A seed's low bits select a Bloom filter cell; the six bits at each offset select a bit in that cell.
_FILTER_SHIFTS = (40, 46, 52, 58)


def _build_seed_bloom_filter(items_df: DataFrame, seed_count: int) -> np.ndarray:
    """Build a size-bounded Bloom filter of all benchmark seeds."""
    bloom_filter = np.zeros(
        min(4 << seed_count.bit_length(), MAX_FILTER_CELLS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    populated_cells = (
        items_df.select(F.explode("seeds").alias("seed"))
        .groupBy(F.col("seed").bitwiseAND(len(bloom_filter) - 1).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter[populated_cells["cell"].to_numpy()] = populated_cells[
        "bits"
    ].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cells = bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)]
    bits = [cells >> ((seeds >> shift) & 63) for shift in _FILTER_SHIFTS]
    return (np.bitwise_and.reduce(bits) & 1).astype(bool)


def _select_probe_seeds(items_df: DataFrame, ngram_size: int) -> DataFrame:
    """Select the seeds to use as join keys, each with the number of item words it covers (``reach``).

    Template seeds would cause a many-to-many join of all documents and items that contain them.
    Unless they alone suffice for a leak, they are dropped and assumed to match, lowering ``needed``.
    """

    def flatten_distinct(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(arrays))

    ngram_positions = F.sequence("position", F.col("position") + ngram_size - 1)
    seed_positions_df = (
        items_df.select(
            "item_no", "needed", F.posexplode("seeds").alias("position", "seed")
        )
        .groupBy("item_no", "needed", "seed")
        .agg(flatten_distinct(F.collect_list(ngram_positions)).alias("covers"))
    )
    template_seeds_df = (
        seed_positions_df.groupBy("seed")
        .count()
        .filter(F.col("count") > TEMPLATE_ITEMS)
    )
    is_template_seed = F.col("count").isNotNull()
    template_positions = F.collect_list(F.when(is_template_seed, F.col("covers")))
    remaining = F.col("needed") - F.size(
        flatten_distinct(template_positions.over(Window.partitionBy("item_no")))
    )
    needs_non_template_seeds = F.col("remaining") > 0
    return (
        join_lookup(seed_positions_df, template_seeds_df, "seed", how="left")
        .withColumn("remaining", remaining)
        .filter(~(is_template_seed & needs_non_template_seeds))
        .withColumn(
            "needed",
            F.when(needs_non_template_seeds, F.col("remaining")).otherwise(
                F.col("needed")
            ),
        )
        .select("item_no", "seed", F.size("covers").alias("reach"), "needed")
    )


def _tile_excerpt(
    words: list[int], positions: list[int], item_words: list[int], min_tile: int
) -> list[tuple]:
    """Run greedy string tiling on an item and an excerpt. Tiles cannot span gaps in the excerpt."""
    tokens, doc_positions = [], []
    for word, position in zip(words, positions, strict=True):
        if doc_positions and position != doc_positions[-1] + 1:
            tokens.append(None)
            doc_positions.append(None)
        tokens.append(word)
        doc_positions.append(position)
    tiles = sorted(greedy_tiles(item_words, tokens, min_tile))
    return [
        (tile.pattern_start, doc_positions[tile.text_start], tile.length)
        for tile in tiles
    ]

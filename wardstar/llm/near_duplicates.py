"""Near-duplicate detection and clustering via a Jaccard similarity self-join on word shingles.

Identical texts are deduplicated into one *node*, and Chosen Path search buckets similar nodes.
Near duplicates collide in dozens of buckets, so buckets with the same leader are merged into one
*cell*. Large cells are split into blocks, and each block pair is a *tile* that any task can process.
Each tile is compared exactly and emits a count and one edge per node instead of all matching pairs.

The tile count is quadratic in cell size, so the most similar texts in an oversized bucket are first
linked as a clique. These form the cell's *core*, and no tile is generated for two core blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import (
    map_slices,
    run_starts,
    value_lengths,
    make_struct_array,
    rebatch_by_group,
)
from wardstar.llm.chosen_path import compute_minhash_signatures, find_buckets
from wardstar.llm.cliques import clique_links, find_cliques, mark_core_members
from wardstar.llm.documents import (
    NULL_ID_RANK,
    id_rank,
    unique_column_name,
    sanitised_text,
)
from wardstar.llm.words import Ragged, sizes_to_offsets, hash_shingles
from wardstar.operators.components import connected_components
from wardstar.operators.frames import union_frames
from wardstar.operators.skew import join_lookup, force_shuffle_join
from wardstar.sources.scratch import stage

# Target block size in texts. Blocks of long texts are limited by the shingle count instead.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 19
# At or above this bucket size, replicating texts to all their tiles costs more than a clique search.
CROWDED_BUCKET = 16 * BLOCK_TEXTS

_TILE = ("cell", "low_block", "high_block")
_MATRIX_CELLS = 1 << 21

# Nodes are labelled by (minimum id, digest), so a cluster's minimum label gives its class_id.
_LABEL_TYPE = "struct<rank: long, digest: binary>"
_LABEL_ORDER = [("rank", "ascending"), ("digest", "ascending")]


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Link rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked to each row, and ``class_id``, the minimum
    ``doc_id`` in its connected component. Every link is verified exactly. A pair at the threshold
    is found with probability at least ``recall``, and more similar pairs with higher probability.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is a single shingle, so null, empty and blank texts are all linked. Duplicate rows are linked
    like any other identical texts. ``class_id`` is null if every id in the cluster is null.
    """
    nodes, comparisons, components = _build_similarity_graph(
        docs, threshold, shingle_words, recall
    )
    partial_stats = [
        nodes.filter("copies > 1").select(
            "digest", "rank", (F.col("copies") - 1).alias("links")
        ),
        comparisons.select("node.*", "links"),
        components.select("node.digest", "parent.rank", F.lit(0).alias("links")),
    ]
    aggregations = (F.min("rank").alias("rank"), F.sum("links").alias("links"))
    link_stats = force_shuffle_join(
        union_frames(partial_stats).groupBy("digest").agg(*aggregations)
    )

    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "result")
    result = F.col(result_col)
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(
            link_stats.select(F.struct("*").alias(result_col)),
            F.col(digest_col) == result.digest,
            "left",
        )
        .withColumn(
            "class_id",
            F.coalesce(F.nullif(result["rank"], F.lit(NULL_ID_RANK)), "doc_id"),
        )
        .withColumn("n_links", F.zeroifnull(result.links))
        .drop(digest_col, result_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, choosing the lowest ``doc_id``."""
    *_, duplicate_nodes = _build_similarity_graph(
        docs, threshold, shingle_words, recall
    )
    return (
        docs.select(
            _text_digest().alias("digest"),
            id_rank().alias("rank"),
            F.struct("*").alias("row"),
        )
        .groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .join(
            force_shuffle_join(duplicate_nodes.select("node.digest")),
            "digest",
            "left_anti",
        )
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(sanitised_text(), 256)), 1, 16)


def _build_similarity_graph(
    docs: DataFrame, threshold: float, shingle_words: int, recall: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all nodes, their link counts, and each linked ``node`` with its component's minimum."""
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "Expected 0 < threshold <= 1, 0 < recall < 1 and shingle_words > 0"
        )
    nodes = stage(_build_nodes(docs, shingle_words))
    buckets = find_buckets(nodes.select("node", "tokens"), threshold, recall)
    texts = docs.select(_text_digest().alias("digest"), sanitised_text().alias("text"))
    comparisons = stage(
        _compare_candidates(
            buckets, nodes, texts.dropDuplicates(["digest"]), threshold, shingle_words
        )
    )
    edges = comparisons.filter("parent < node").select("node", "parent")
    return nodes, comparisons, connected_components(edges)


def _build_nodes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one numbered node per distinct text, with its minimum ``rank``, ``copies`` and ``tokens``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, shingle_words)
        return make_struct_array(
            shingles=shingle_sets.sizes, tokens=compute_minhash_signatures(shingle_sets)
        )

    sketch = map_slices(
        compute_sketches, "struct<shingles: long, tokens: binary>", sanitised_text()
    )
    return (
        docs.select(
            _text_digest().alias("digest"),
            id_rank().alias("rank"),
            sketch.alias("sketch"),
        )
        .groupBy("digest", "sketch.shingles", "sketch.tokens")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _compare_candidates(
    buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return the ``links`` count and a reachable ``parent`` for each ``node`` per tile or clique."""

    def compare_by_tile(members: DataFrame) -> DataFrame:
        return (
            _assign_tiles(members, texts)
            .repartition(*_TILE)
            .sortWithinPartitions(*_TILE, "block")
            .mapInArrow(
                lambda batches: _compare_tiles(batches, threshold, shingle_words),
                f"node {_LABEL_TYPE}, parent {_LABEL_TYPE}, links long",
            )
        )

    members = stage(_assign_cells(buckets, nodes))
    oversized_buckets = buckets.filter(F.col("size") >= CROWDED_BUCKET)
    if oversized_buckets.isEmpty():
        core_defaults = {"clique": F.lit(None).cast("long"), "in_core": F.lit(False)}
        return compare_by_tile(members.withColumns(core_defaults))
    node_texts = nodes.drop("tokens").join(force_shuffle_join(texts), "digest")
    cliques = find_cliques(oversized_buckets, node_texts, threshold, shingle_words)
    return compare_by_tile(mark_core_members(members, cliques)).unionByName(
        clique_links(cliques)
    )


def _assign_cells(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``cell``, with all its ``cells`` and its block-sizing ``weight``."""
    weight = F.greatest("shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias(
        "weight"
    )
    return (
        buckets.groupBy("node")
        .agg(F.collect_set("leader").alias("cells"))
        .join(force_shuffle_join(nodes), "node")
        .select(
            "digest",
            "rank",
            "copies",
            weight,
            "cells",
            F.explode("cells").alias("cell"),
        )
    )


def _assign_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per node and tile, with its ``text``, ``block`` and ``earlier_cells``.

    Core blocks are numbered after the non-core blocks and are paired only with non-core blocks.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, F.col("weight")))
        return F.least(F.ceil(total_weight / BLOCK_SHINGLES), F.count_if(condition))

    in_core = F.col("in_core")
    non_core_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    split_cells = (
        members.groupBy("cell")
        .agg(
            count_blocks(~in_core).alias("loose_blocks"),
            count_blocks(in_core).alias("core_blocks"),
        )
        .filter((non_core_blocks > 1) | (core_blocks > 0))
    )
    node_hash = F.xxhash64("digest")
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    n_paired_blocks = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        join_lookup(members, split_cells, "cell", how="left")
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .filter(non_core_blocks > 0)
        .join(force_shuffle_join(texts), "digest")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            "cell",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            "block",
            F.struct("rank", "digest").alias("label"),
            "copies",
            "clique",
            F.filter("cells", lambda cell: cell < F.col("cell")).alias("earlier_cells"),
            "text",
        )
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's ``links`` count and minimum reachable node within each tile.

    Pairs that share several cells are counted only in the first. Pairs within a clique are not counted.
    """
    for batch, tile_offsets in rebatch_by_group(batches, _TILE, "text"):
        shingle_sets = hash_shingles(batch["text"], shingle_words)
        earlier_cells = batch["earlier_cells"]
        earlier_cell_sets = Ragged(
            earlier_cells.flatten().to_numpy(),
            sizes_to_offsets(value_lengths(earlier_cells)),
        )
        copies = batch["copies"].to_numpy()
        blocks = batch["block"].to_numpy()
        labels = batch["label"]
        cliques = batch["clique"].fill_null(-1).to_numpy()
        label_order = pc.sort_indices(labels, _LABEL_ORDER).to_numpy()
        nodes = np.argsort(label_order)
        on_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        parents = nodes.copy()
        links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(tile_offsets):
            tile = slice(start, end)
            intersections = _pairwise_intersection_sizes(shingle_sets, start, end)
            sizes = intersections.diagonal()
            is_similar = (
                intersections / (sizes[:, None] + sizes - intersections) >= threshold
            )
            np.fill_diagonal(is_similar, False)
            if is_similar.any():
                parents[tile] = _label_components(is_similar, nodes[tile])
                is_similar &= on_diagonal[start] | (blocks[tile, None] != blocks[tile])
                is_similar &= (cliques[tile] < 0) | (
                    cliques[tile, None] != cliques[tile]
                )
                links[tile] = (
                    is_similar
                    & (_pairwise_intersection_sizes(earlier_cell_sets, start, end) == 0)
                ) @ copies[tile]
        result = {
            "node": labels,
            "parent": labels.take(label_order[parents]),
            "links": links,
        }
        yield pa.record_batch(result).filter((links > 0) | (parents < nodes))


def _pairwise_intersection_sizes(sets: Ragged, start: int, end: int) -> np.ndarray:
    """Return a matrix counting the distinct values shared by each pair of sets in ``[start, end)``."""
    n_sets = end - start
    values = sets.values[sets.bounds[start] : sets.bounds[end]]
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(
        codes * n_sets + np.repeat(np.arange(n_sets), sets.sizes[start:end])
    )
    codes, set_ids = np.divmod(entries[run_starts(entries)], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(codes)[codes] > 1
    columns = np.cumsum(run_starts(codes[is_shared])) - 1
    set_ids = set_ids[is_shared]
    intersections = np.zeros((n_sets, n_sets))
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    for first_col in range(0, columns.max(initial=-1) + 1, chunk_size):
        low, high = np.searchsorted(columns, [first_col, first_col + chunk_size])
        incidence = np.zeros((n_sets, columns[high - 1] - first_col + 1), np.float32)
        incidence[set_ids[low:high], columns[low:high] - first_col] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _label_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    labels = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(nodes):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = nodes[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels

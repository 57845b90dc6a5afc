"""Link very large groups of near-duplicates without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a
*centroid* are all linked to each other. They form a *clique*, whose link count follows from its
size. Any set is a valid centroid, so the choice affects only performance. Texts outside that
radius still go through the usual comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_slices
from wardstar.llm.words import hash_shingles
from wardstar.operators.frames import with_pushdown_barrier
from wardstar.operators.skew import join_lookup, force_shuffle_join
from wardstar.sources.scratch import stage

# Approximate number of texts sampled per cell to compute its centroid.
CENTROID_SAMPLE_SIZE = 32


def find_cliques(
    buckets_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the ``digest``, ``rank``, ``copies`` and ``clique`` of each text that is in a clique.

    Each ``node`` in ``buckets_df`` is compared only with the centroid of its largest cell.
    """
    members_df = buckets_df.select("node", "leader").distinct()
    assignments_df = (
        join_lookup(members_df, members_df.groupBy("leader").count(), "leader")
        .groupBy("node")
        .agg(F.max(F.struct("count", F.col("leader").alias("clique"))).alias("home"))
    )
    candidates_df = stage(
        texts_df.join(
            force_shuffle_join(assignments_df.select("node", "home.*")), "node"
        )
    )
    centroids_df = stage(
        candidates_df.filter(
            F.pmod(F.xxhash64("digest"), F.col("count")) < CENTROID_SAMPLE_SIZE
        )
        .select("clique", "text")
        .groupBy("clique")
        .applyInArrow(
            lambda sample: _compute_centroid(sample, shingle_size),
            "clique long, centre array<long>",
        )
    )
    shingles = map_slices(
        lambda batch: hash_shingles(batch, shingle_size).to_arrow(),
        "array<long>",
        F.col("text"),
    )
    intersection = F.array_intersect("own", "centre")
    union = F.array_union("own", "centre")
    return stage(
        with_pushdown_barrier(
            join_lookup(candidates_df, centroids_df, "clique"), own=shingles
        )
        .filter(F.size(intersection) / F.size(union) > (1 + threshold) / 2)
        .select("digest", "rank", "copies", "clique")
    )


def clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each member's ``node``, ``parent`` (its clique's minimum node) and ``links`` count."""
    members_df = cliques_df.select(
        "clique", F.struct("rank", "digest").alias("node"), "copies"
    )
    totals_df = members_df.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return join_lookup(members_df, totals_df, "clique").select(
        "node", "parent", link_count
    )


def mark_core_members(members_df: DataFrame, cliques_df: DataFrame) -> DataFrame:
    """Add each member's ``clique`` and an ``in_core`` flag for the largest clique in its ``cell``."""
    with_cliques_df = members_df.join(
        force_shuffle_join(cliques_df.select("digest", "clique")), "digest", "left"
    )
    cores_df = with_cliques_df.groupBy("cell").agg(
        F.mode("clique", deterministic=True).alias("core")
    )
    in_core = F.nvl(F.col("clique") == F.col("core"), F.lit(False))
    with_cores_df = join_lookup(with_cliques_df, force_shuffle_join(cores_df), "cell")
    return stage(with_cores_df.withColumn("in_core", in_core).drop("core"))


def _compute_centroid(sample: pa.Table, shingle_size: int) -> pa.Table:
    """Return the shingles found in over half the sample. For edited copies, these are the original's."""
    shingles = hash_shingles(sample["text"].combine_chunks(), shingle_size)
    shingle_sets = [
        np.unique(text_shingles)
        for text_shingles in np.split(shingles.values, shingles.bounds[1:-1])
    ]
    hashes, doc_counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    centroid = hashes[2 * doc_counts > len(shingle_sets)].astype(np.int64)
    return pa.table({"clique": sample["clique"][:1], "centre": [centroid]})

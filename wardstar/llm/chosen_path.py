"""Candidate generation for the chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is embedded as a fixed-length MinHash signature, so the expected fraction of matching tokens equals
the Jaccard similarity. A bucket is split by sampling token positions: sets that share the token at
a sampled position form a child bucket. With 1 / threshold samples on average, a pair at the
threshold is expected to collide in one child bucket, while less similar pairs are gradually pruned.
"""

from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.words import Ragged, from_bytes
from wardstar.operators.frames import union_frames
from wardstar.operators.skew import join_lookup, force_shuffle_join
from wardstar.sources.scratch import stage

TOKENS = 128
# Buckets with at most this many sets are compared by brute force.
SMALL_BUCKET = 250
# So are buckets with at least this fraction of their parent: too similar to benefit from splitting.
DENSE_SHARE = 0.25

# Computing bucket sizes requires a shuffle, so they are only checked after this many splits.
_SPLITS_PER_PASS = 3
_EXPECTED_DEPTH = 3 * _SPLITS_PER_PASS


def compute_minhash_signatures(sets: Ragged) -> pa.Array:
    """Compute ``TOKENS`` two-byte MinHash tokens for each set of hashes. Sets must be non-empty."""
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=TOKENS, dtype=np.uint32) | 1
    )
    hashes = (sets.values >> 32).astype(np.uint32)
    signatures = np.empty((len(sets.sizes), TOKENS), np.uint16)
    for i, multiplier in enumerate(multipliers):
        signatures[:, i] = np.minimum.reduceat(hashes * multiplier, sets.bounds[:-1])
    return from_bytes(
        signatures.ravel(), np.arange(len(signatures) + 1) * TOKENS, pa.binary()
    )


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the run count to reach ``recall`` for pairs at ``threshold`` after ``depth`` splits."""
    base_samples, extra_prob = divmod(1 / threshold, 1)
    match_counts = np.arange(TOKENS + 1)
    binomial_coeffs = np.array([float(comb(TOKENS, k)) for k in match_counts])
    pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (TOKENS - match_counts)
    )
    miss_prob = np.zeros(TOKENS + 1)
    for _ in range(depth):
        child_miss_prob = 1 - match_counts / TOKENS * (1 - miss_prob)
        miss_prob = child_miss_prob**base_samples * (
            1 - extra_prob + extra_prob * child_miss_prob
        )
    return next(runs for runs in count(1) if pmf @ miss_prob**runs <= 1 - recall)


def find_buckets(signatures: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return each ``node`` with the ``size`` and ``leader`` (minimum node) of its leaf buckets.

    Runs are processed in parallel in Spark. More are added until a pair at ``threshold`` shares a
    bucket with probability ``recall``, even at the maximum depth reached by any bucket.
    """
    leaves = []
    completed_runs = 0
    depth = _EXPECTED_DEPTH
    while completed_runs < (required_runs := runs_needed(threshold, recall, depth)):
        leaves_by_pass = _split_recursively(
            signatures, range(completed_runs, required_runs), threshold
        )
        leaves += leaves_by_pass
        completed_runs = required_runs
        depth = max(depth, len(leaves_by_pass) * _SPLITS_PER_PASS)
    return union_frames(leaves)


def _split_recursively(
    signatures: DataFrame, runs: range, threshold: float
) -> list[DataFrame]:
    """Return the leaf bucket members from each pass. Unfinished buckets shrink on every pass."""
    roots = F.sequence(F.lit(runs[0]).cast("long"), F.lit(runs[-1]))
    members = signatures.select(
        "*",
        F.explode(roots).alias("path"),
        F.lit(None).cast("long").alias("parent_size"),
    )
    is_dense = F.nvl(F.col("size") >= DENSE_SHARE * F.col("parent_size"), F.lit(False))
    leaves = []
    while True:
        for _ in range(_SPLITS_PER_PASS):
            members = _extend_paths(members, threshold)
        members = members.drop("tokens")
        buckets = (
            members.groupBy("path")
            .agg(F.count("*").alias("size"), F.min("node").alias("leader"))
            .filter(F.col("size") > 1)
        )
        bucketed_members = stage(
            join_lookup(members, force_shuffle_join(buckets), "path")
            .withColumn("finished", (F.col("size") <= SMALL_BUCKET) | is_dense)
            .drop("parent_size")
        )
        leaves.append(
            bucketed_members.filter("finished").select("node", "leader", "size")
        )
        members_to_split = bucketed_members.filter(~F.col("finished"))
        if members_to_split.isEmpty():
            return leaves
        members = members_to_split.join(force_shuffle_join(signatures), "node").select(
            "node", "tokens", "path", members_to_split["size"].alias("parent_size")
        )


def _extend_paths(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each ``path`` with the set's tokens at positions sampled using the path's hash."""
    uniform_draw = F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    num_samples = F.floor(1 / threshold + uniform_draw).cast("int")
    position = F.pmod(F.xxhash64("path", "sample"), F.lit(TOKENS)).cast("int")
    token = F.substring("tokens", 2 * position + 1, 2)
    return (
        members.withColumn("sample", F.explode(F.sequence(F.lit(1), num_samples)))
        .withColumn("path", F.xxhash64("path", "sample", token))
        .drop("sample")
    )

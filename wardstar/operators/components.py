"""Compute connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
passes is logarithmic in component size, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.skew import join_lookup, with_group_minimum
from wardstar.sources.scratch import checkpoint


def build_group_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge to each group's minimum node (``parent``) from every other ``node`` in it."""
    group_parents = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("parent"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return (
        join_lookup(members, group_parents, *group_cols)
        .filter(F.col(node_col) != F.col("parent"))
        .select(F.col(node_col).alias("node"), "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, returned as ``parent``.

    Input edges must satisfy ``parent < node``. Component roots have no row in the output.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", F.col("parent").alias("neighbour"))
    backward = F.struct(F.col("parent").alias("node"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("node"))
    not_converged = (has_parent & (F.count("*") > 1)).alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        with_group_minimum(_symmetrize_edges(edges), ["node"], "neighbour", "least")
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"), F.least("node", "least").alias("parent")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_group_minimum(edges, ["node"], "parent", "least").select(
        child.alias("node"), F.col("least").alias("parent")
    )

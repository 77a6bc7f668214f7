"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even on long chains and never collects a node's neighbors into one row.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each connected `node` with its `root`, the minimum node in its component.

    `input_edges_df` must have two columns of the same type. Edges are treated as undirected, and
    duplicate edges and self-loops are ignored.
    """
    edges_df = _contract_partitions(input_edges_df.toDF("node", "root"))
    while not _has_converged(edges_df):
        edges_df = _contract_partitions(_small_star(_large_star(edges_df)))
    return edges_df.union(edges_df.select("root", "root").distinct())


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest.

    `roots` maps each index to the minimum index in its component. Returns an updated copy.
    """
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each node to the minimum node that its root points to, if any."""
    next_roots_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return lookup_join(edges_df, next_roots_df, "root", "left").select(
        "node", F.coalesce("onward", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Point each node and all of its roots to the minimum of those roots."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    return min_roots_df.union(
        lookup_join(edges_df, min_roots_df, "node").select("root", "least")
    ).toDF("node", "root")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node that points to a root appears in no other edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("points")).union(
        edges_df.select("root", F.lit(False))
    )
    is_unconverged = (F.count("*") > 1) & F.bool_or("points")
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    """Compress paths within each partition to reduce the number of distributed iterations."""
    distinct_edges_df = edges_df.where(F.col("node") != F.col("root")).distinct()
    return materialize(
        distinct_edges_df.mapInPandas(_find_partition_components, edges_df.schema)
    )


def _find_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edge_arrays = [batch.to_numpy() for batch in batches]
    if not edge_arrays:
        return
    codes, nodes = pd.factorize(np.concatenate(edge_arrays).ravel(), sort=True)
    roots = union_edges(np.arange(len(nodes)), codes[0::2], codes[1::2])
    non_root_mask = roots != np.arange(len(nodes))
    yield pd.DataFrame(
        {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
    )

"""Connected components for clustering exact and near duplicates.

Rows with the same fingerprint form one node. Each task reduces its edges to star graphs, which are
merged using the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The steps use only min aggregations and joins on materialised tables,
so a high-degree node is pre-aggregated or split by adaptive query execution, and its neighbours
are never collected in one place.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.sources.workspace import store


def build_distinct_nodes(df: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Materialise one ``node`` per non-null ``fingerprint``, with ``first_id`` and ``copies``."""
    nodes = (
        df.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min(id_col).alias("first_id"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in content_cols],
        )
    )
    return store(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component."""
    nodes_with_roots = nodes.join(connected_components(edges), "node", "left")
    nodes_with_roots = store(
        nodes_with_roots.withColumn("root", F.coalesce("root", "node")), "rooted"
    )
    component_ids = store(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "ids",
    )
    return nodes_with_roots.join(component_ids, "root").drop("root")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    oriented_edges = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = _materialise_edges(oriented_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def local_connected_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node of a symmetric adjacency matrix."""
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return _materialise_edges(
        joined_df.select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_find_min_neighbours(edges), "node")
    return _materialise_edges(
        joined_df.select(source_node.alias("node"), F.col("least").alias("root"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return store(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
    )


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return store(edges.filter("node != root").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    has_extra_edges = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )

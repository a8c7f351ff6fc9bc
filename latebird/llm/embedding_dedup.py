"""Detect near-duplicate embeddings with an exact range join on the unit sphere.

For unit vectors, a cosine similarity of at least c equals a Euclidean distance of at most
sqrt(2 - 2c). Sampled pivots partition each label's vectors into Voronoi cells, vectors near a
boundary are replicated to the neighbouring cell, and each cell is then self-joined independently
(Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).

By the triangle inequality, if a matching pair spans two cells, one of its vectors is within half
that distance of the hyperplane between them. Only those vectors are replicated, and each pair is
counted in the cell whose pivot is closer to its midpoint. Clustered vectors need little
replication. Vectors distributed uniformly in 64 dimensions are replicated to a quarter of 300
cells, or 7% of 6,000, so their cost still grows almost quadratically.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm import batches, components, tiles
from latebird.llm.components import local_connected_components
from latebird.llm.tiles import BOTH, RIGHT
from latebird.llm.vectors import is_finite
from latebird.sources.tables import write_table
from latebird.sources.workspace import new_scratch_path, store, temporary

# Cap on the total number of vector components across all pivots, since every task receives them.
MAX_PIVOT_COMPONENTS = 2**22

_MAX_MATRIX_CELLS = 2**21
_ROUNDING_TOLERANCE = 1e-6


def near_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.93, rows_per_cell: int = 2048
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a non-null ``label`` and their ``embedding`` values have the
    same dimension and a cosine similarity of at least ``min_cosine``. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked. Each connected component is
    identified by its smallest ``vec_id``, and that row is kept. Duplicate rows link to each other,
    and ``component_id`` is null only if the component has no non-null ``vec_id``. Other columns
    are ignored. ``rows_per_cell``, the target vector count per pivot, does not affect the result.
    """
    is_valid_vector = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    hashes = F.array(
        *[F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2)]
    )
    fingerprinted = embeddings.select(
        "vec_id",
        "embedding",
        F.when(F.col("label").isNotNull() & is_valid_vector, hashes).alias(
            "fingerprint"
        ),
        F.xxhash64("label", F.size("embedding")).alias("scope"),
    )
    output_path = new_scratch_path(embeddings.sparkSession, "embedding-groups")
    with temporary(embeddings.sparkSession):
        nodes = components.build_distinct_nodes(
            fingerprinted, "vec_id", "scope", "embedding"
        )
        links = store(_range_join(nodes, min_cosine, rows_per_cell), "links")
        match_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        labelled = components.assign_component_ids(
            nodes.drop("scope", "embedding"), links
        )
        groups = write_table(labelled.join(match_counts, "node", "left"), output_path)

    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "partners", F.lit(0)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return fingerprinted.join(groups, "fingerprint", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivots by scope (label and dimension). A scope with no pivots is one cell."""

    by_scope: dict[int, np.ndarray]
    radius: float

    def cells(self, scopes: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return each vector's home cell ID, followed by the cells it is replicated to."""
        scopes = scopes.to_numpy()
        cells = [np.zeros(1, np.int64)] * len(scopes)
        for scope in self.by_scope.keys() & set(scopes.tolist()):
            pivots = self.by_scope[scope]
            positions = np.flatnonzero(scopes == scope)
            n_chunks = math.ceil(len(positions) * len(pivots) / _MAX_MATRIX_CELLS)
            for chunk in np.array_split(positions, min(n_chunks, len(positions))):
                for position, cosines in zip(
                    chunk, _l2_normalise(vectors.take(chunk)) @ pivots.T
                ):
                    cells[position] = self._reach(cosines, pivots)
        return batches.to_list_array(cells)

    def answers_for(
        self, scope: int, cell: int, home_cells: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs owned by this cell rather than by a replica's home cell.

        Both cells sum the same products with opposite signs, so exactly one owns each pair
        regardless of rounding. A midpoint exactly on the hyperplane goes to the lower cell ID.
        """
        is_owned = np.ones((len(home_cells), len(home_cells)), bool)
        for home in np.unique(home_cells[home_cells != cell]):
            cell_pivot, home_pivot = self.by_scope[scope][[cell, home]]
            projections = (vectors * (cell_pivot - home_pivot)).sum(axis=1)
            compare = np.greater_equal if cell < home else np.greater
            is_owned[home_cells == home] = compare(
                projections, -projections[home_cells == home, None]
            )
        return is_owned & is_owned.T

    def _reach(self, cosines: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        home = cosines.argmax()
        margin = self.radius / 2 + _ROUNDING_TOLERANCE
        distances = _cosine_to_euclidean(cosines)
        nearby = np.flatnonzero(distances <= distances[home] + 2 * margin)
        nearby = nearby[nearby != home]
        # Distance to the bisecting hyperplane = cosine difference / distance between the pivots.
        pivot_distances = (
            _cosine_to_euclidean(pivots[nearby] @ pivots[home]) + _ROUNDING_TOLERANCE
        )
        return np.append(
            home, nearby[cosines[home] - cosines[nearby] <= margin * pivot_distances]
        )


def _range_join(nodes: DataFrame, min_cosine: float, rows_per_cell: int) -> DataFrame:
    """Return each linked ``node`` with its local ``root`` and ``partners`` count, per tile."""
    pivots = Pivots(
        _sample_pivots(nodes, rows_per_cell), float(_cosine_to_euclidean(min_cosine))
    )
    cells = F.arrow_udf(pivots.cells, "array<long>")("scope", "embedding")
    assignments = store(
        nodes.select("node", "copies", "scope", "embedding", cells.alias("cells")),
        "cells",
    )
    members = (
        assignments.withColumn("home", F.col("cells")[0])
        .withColumn("cell", F.explode("cells"))
        .withColumns(
            {"group": F.xxhash64("scope", "cell"), "is_guest": F.expr("cell != home")}
        )
        .drop("cells")
    )
    return tiles.apply(
        tiles.split(members, F.lit(1), 2 * rows_per_cell),
        partial(_join_tile, pivots, min_cosine),
        "node long, root long, partners long",
    )


def _sample_pivots(nodes: DataFrame, rows_per_cell: int) -> dict[int, np.ndarray]:
    """Sample about one in ``rows_per_cell`` distinct vectors, within ``MAX_PIVOT_COMPONENTS``."""
    count, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    max_pivots = max(1, MAX_PIVOT_COMPONENTS // (max_dim or 1))
    is_sampled = (
        F.pmod(F.col("fingerprint")[0], max(rows_per_cell, count // max_pivots)) == 0
    )
    sample = (
        nodes.where(is_sampled).select("scope", "embedding").limit(max_pivots).toArrow()
    )
    scopes = sample["scope"].to_pandas()
    vectors = sample["embedding"].combine_chunks()
    positions = scopes.groupby(scopes).indices
    return {
        int(scope): _l2_normalise(vectors.take(idx)) for scope, idx in positions.items()
    }


def _join_tile(
    pivots: Pivots, min_cosine: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    vectors = _l2_normalise(tile["embedding"])
    first_column, n_rows = tile["side"].to_numpy().searchsorted([BOTH, RIGHT])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(tile))
    for start in range(0, n_rows, chunk_size):
        chunk = slice(start, min(start + chunk_size, n_rows))
        col_start = max(first_column, start)
        is_similar = vectors[chunk] @ vectors[col_start:].T >= min_cosine
        adjacency[chunk, col_start:] = np.triu(is_similar, start - col_start + 1)

    matched = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency = adjacency[matched][:, matched]
    adjacency |= adjacency.T
    nodes, copies, home_cells = (
        tile[name].to_numpy()[matched] for name in ("node", "copies", "home")
    )
    scope = tile["scope"][0].as_py()
    cell = tile["cell"][0].as_py()
    adjacency &= pivots.answers_for(scope, cell, home_cells, vectors[matched])
    n_matches = np.fromiter((copies[row].sum() for row in adjacency), np.int64)
    return pa.record_batch(
        {
            "node": nodes,
            "root": local_connected_components(adjacency, nodes),
            "partners": n_matches,
        }
    )


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with unit-length rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))

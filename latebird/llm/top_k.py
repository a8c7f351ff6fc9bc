"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Spark partitions queries and candidates into blocks. Within a block each dimension is a sorted
list, scanned from both ends inwards so that all queries share one scan regardless of sign. An
unread component lies between the values at the two cursors, which gives a lower and upper bound
on every score. A query terminates once no candidate outside its top k can still enter it
(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebird.llm.batches import flatten_lists
from latebird.llm.vectors import is_finite
from latebird.session import get_shuffle_parallelism

_QUERY_BATCH_SIZE = 64
_SHRINK_PER_ROUND = 4
_INT64_INFO = np.iinfo(np.int64)
# The excess column holds the part of a score that overflows a long.
_HIT_SCHEMA = "query_id long, vec_id long, score long, excess double"
_HIT_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "i8"), ("excess", "f8")]
)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``vec_id``'s ``embedding`` to an integer ``vector``: floor(scale * component).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components
    are clamped to the range of a long.
    """
    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def search(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top k hits: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs come from ``quantise``. Ties go to the smaller ``vec_id``. A query never matches
    its own id, and gets all candidates if there are fewer than k. Shorter vectors are zero-padded.
    Duplicate candidates get consecutive ranks, and queries with the same id share one ranking.
    Scores that overflow a long are ranked in double precision and clamped in the output.
    ``block_rows`` only controls task size.
    """
    query_blocks, candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id", "vector"), num_blocks)
            .cast("int")
            .alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
                other_col
            ),
        ).repartition(get_shuffle_parallelism(df.sparkSession), *tile_cols)

    tile_cols = ("query_block", "candidate_block")
    distinct_queries = queries.select("vec_id", "vector").distinct()
    tiled_queries = assign_blocks(
        distinct_queries, tile_cols[0], query_blocks, tile_cols[1], candidate_blocks
    )
    tiled_candidates = assign_blocks(
        candidates, tile_cols[1], candidate_blocks, tile_cols[0], query_blocks
    )
    hits = (
        tiled_queries.groupBy(*tile_cols)
        .cogroup(tiled_candidates.groupBy(*tile_cols))
        .applyInArrow(partial(_search_block, k), _HIT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("excess"), "vec_id"
    )
    rank = F.row_number().over(rank_window)
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, is_excluded: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield (query index, remaining candidates, unread entries per list) as each query terminates.

    More than k candidates remain only on a tie, which is detected after a full scan of the lists.
    """
    active_queries = np.arange(len(queries))
    kth_index = max(0, len(candidates) - k)
    for lower, upper, num_unread in _iter_component_bounds(candidates):
        # Bounds are doubled so that the midpoints of the component ranges remain integers.
        midpoints = (upper + lower).T
        widths = (upper - lower).T
        finished = []
        for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
            batch = active_queries[start : start + _QUERY_BATCH_SIZE]
            estimate = queries[batch] @ midpoints
            margin = np.abs(queries[batch]) @ widths
            estimate[is_excluded[batch]] = -np.inf
            threshold = np.partition(estimate - margin, kth_index, axis=1)[
                :, [kth_index]
            ]
            is_viable = (estimate + margin >= threshold) & ~is_excluded[batch]
            for i in np.flatnonzero((is_viable.sum(axis=1) <= k) | (num_unread == 0)):
                finished.append(start + i)
                yield batch[i], np.flatnonzero(is_viable[i]), num_unread
        active_queries = np.delete(active_queries, finished)
        if not len(active_queries):
            return


def _iter_component_bounds(
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each component's lower and upper bounds and the unread count after every round."""
    sort_indices = np.argsort(candidates, axis=0)
    sorted_values = np.take_along_axis(candidates, sort_indices, axis=0)
    seen = np.zeros_like(candidates)
    is_seen = np.zeros(candidates.shape, bool)
    low, high = 0, len(sorted_values)
    while low < high:
        num_unread = (high - low) // _SHRINK_PER_ROUND
        next_low = low + (high - low - num_unread + 1) // 2
        for scan_range in (slice(low, next_low), slice(next_low + num_unread, high)):
            np.put_along_axis(
                seen, sort_indices[scan_range], sorted_values[scan_range], axis=0
            )
            np.put_along_axis(is_seen, sort_indices[scan_range], True, axis=0)
        low, high = next_low, next_low + num_unread
        lower = sorted_values[low - 1]
        upper = sorted_values[min(high, len(sorted_values) - 1)]
        yield np.where(is_seen, seen, lower), np.where(is_seen, seen, upper), num_unread


def _search_block(k: int, asking: pa.Table, offered: pa.Table) -> pa.Table:
    """Search a block of queries (``asking``) against a block of candidates (``offered``).

    Uses doubles, falling back to slower big integers only for pairs that could lose precision.
    """
    hits = [np.empty(0, _HIT_DTYPE)]
    if len(asking) and len(offered):
        query_ids = asking["vec_id"].to_numpy()
        candidate_ids = offered["vec_id"].to_numpy()
        queries, candidates = _to_padded_matrices(asking["vector"], offered["vector"])
        for needs_bigint in product((False, True), repeat=2):
            query_mask = _exceeds_double_precision(queries) == needs_bigint[0]
            candidate_mask = _exceeds_double_precision(candidates) == needs_bigint[1]
            if query_mask.any() and candidate_mask.any():
                dtype = object if any(needs_bigint) else np.float64
                matrices = queries[query_mask].astype(dtype), candidates[
                    candidate_mask
                ].astype(dtype)
                hits += _top_k_hits(
                    k, query_ids[query_mask], candidate_ids[candidate_mask], *matrices
                )
    all_hits = np.concatenate(hits)
    return pa.table({name: all_hits[name] for name in _HIT_DTYPE.names})


def _top_k_hits(
    k: int,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[np.ndarray]:
    """Compute exact scores for each query's remaining candidates and yield the top k."""
    for row, remaining, _ in prune_candidates(
        queries, candidates, query_ids[:, None] == candidate_ids, k
    ):
        scores = candidates[remaining] @ queries[row]
        top_indices = np.lexsort(
            (candidate_ids[remaining], -np.unique(scores, return_inverse=True)[1])
        )[:k]
        clamped = scores[top_indices].clip(_INT64_INFO.min, _INT64_INFO.max)
        hits = np.empty(len(top_indices), _HIT_DTYPE)
        hits["query_id"], hits["vec_id"] = (
            query_ids[row],
            candidate_ids[remaining[top_indices]],
        )
        hits["score"], hits["excess"] = clamped, scores[top_indices] - clamped
        yield hits


def _to_padded_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert queries and candidates to zero-padded matrices of equal width."""
    values, lengths = flatten_lists(
        pa.concat_arrays([*queries.chunks, *candidates.chunks])
    )
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.split(matrix, [len(queries)])


def _exceeds_double_precision(vectors: np.ndarray) -> np.ndarray:
    """Flag rows with a component large enough to cause float64 rounding in their score bounds."""
    limit = math.isqrt(2**53 // (4 * vectors.shape[1]))
    return ((vectors >= limit) | (vectors <= -limit)).any(axis=1)

"""Tests for embedding near-duplicate detection and top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from latebird.llm import embedding_dedup, queries, top_k
from latebird.llm.components import local_connected_components
from tests.llm.made_up import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    sample_dir,
    table,
)

INVALID_VECTORS = [None, [1.0, None, 0.0], [1.0, NAN, 0.0], [-INF, 1.0, 0.0]]


@pytest.mark.parametrize(("dimensions", "cell_rows"), [(5, 6), (3, 40), (5, 2048)])
def test_near_duplicates_match_brute_force_for_any_cell_size(
    spark, dimensions, cell_rows
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(900, dimensions)).astype(np.float32)
    vectors[600:850] = vectors[0] + rng.normal(scale=0.02, size=(250, dimensions))
    vectors[850:] = vectors[1]
    labels = rng.integers(3, size=900)
    df = table(
        spark, EMBEDDINGS_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )

    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    reachability = adjacency.astype(np.float32)
    for _ in range(10):
        reachability = np.minimum(reachability @ reachability, 1)
    ids = reachability.argmax(axis=1).tolist()
    assert local_connected_components(adjacency, np.arange(900)).tolist() == ids
    expected = [
        (i, int(adjacency[i].sum()) - 1, ids[i], i == ids[i]) for i in range(900)
    ]
    assert_same_rows(
        embedding_dedup.near_duplicates(df, 0.93, cell_rows).collect(), expected
    )


def test_vectors_near_a_pivot_are_assigned_to_a_single_cell():
    pivots = embedding_dedup.Pivots({0: np.eye(4)}, radius=0.3)
    vectors = pa.array([[1, 0.1, 0, 0], [0, 0, 0.1, 1], [1, 0.9, 0, 0]])
    assert pivots.cells(pa.array([0, 0, 0]), vectors).to_pylist() == [[0], [3], [0, 1]]


def test_uniform_vectors_replicate_to_a_smaller_fraction_as_cell_count_grows():
    points = np.random.default_rng(0).normal(size=(6200, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for num_pivots, max_fraction in [(300, 0.3), (6000, 0.1)]:
        pivots = embedding_dedup.Pivots(
            {0: points[:num_pivots]}, radius=math.sqrt(2 - 2 * 0.93)
        )
        cells = pivots.cells(pa.array([0] * 200), pa.array(points[6000:].tolist()))
        assert len(cells.flatten()) < max_fraction * num_pivots * 200


def test_cross_cell_pairs_are_counted_once_even_when_symmetric():
    pivots = embedding_dedup.Pivots({0: np.eye(3)[:2]}, radius=0.4)
    points = np.random.default_rng(0).uniform(
        [0.7, 0.5, 0], [0.9, 0.7, 0.1], size=(40, 3)
    )
    vectors = np.vstack([points, points[:, [1, 0, 2]]])
    cell_ids = np.repeat([0, 1], 40)
    mask_0, mask_1 = (
        pivots.answers_for(0, cell, cell_ids, vectors)[:40, 40:] for cell in (0, 1)
    )
    assert (mask_0 ^ mask_1).all() and mask_0.diagonal().all() and mask_1.any()


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [*INVALID_VECTORS, [], [0.0, -0.0, 0.0]] * 2
    unit = [1.0, 0.0, 0.0]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, unit, None), (21, unit, None), (22, [1.0, 0.0], 1), (23, unit, 2)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, unit, 1),
        (30, unit, 1),
        (31, [3e38, 1.0, 0.0], 1),
        (None, [1e-40, 0.0, 0.0], 1),
    ]
    result_df = embedding_dedup.near_duplicates(
        with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows))
    )
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert_same_rows(result_df.collect(), singletons + duplicates)


def as_long(value: float) -> int:
    return max(-(2**63), min(math.floor(value), 2**63 - 1))


def brute_force_top_k(rows: list[tuple], k: int, query_stride: int) -> list[tuple]:
    vectors = [
        (i, [as_long(1024 * float(np.float32(x))) for x in vector])
        for i, vector in rows
    ]
    hits = []
    for query_id, query in dict(vectors).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        ranked = enumerate(
            sorted(scores)[:k] if query_id % query_stride == 0 else [], 1
        )
        hits += [(query_id, rank, i, as_long(-score)) for rank, (score, i) in ranked]
    return hits


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, block_rows):
    rng = np.random.default_rng(1)
    coarse = [
        *rng.integers(-1, 2, size=(150, 6)).tolist(),
        [0] * 6,
        [],
        [5.0],
        [-1e-9] * 9,
    ]
    rows = list(enumerate(coarse + rng.normal(size=(150, 6)).tolist()))
    rows += [
        (400, [2e6, -1e6]),
        (401, [2e6, -1e6 + 0.125]),
        rows[200],
        rows[201],
        (504, [1e30]),
    ]
    invalid_rows = [*enumerate(INVALID_VECTORS, 500), (None, [1.0])]
    df = top_k.quantise(
        with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows + invalid_rows))
    )
    result_df = top_k.search(df.filter("vec_id % 10 = 0"), df, 10, block_rows)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, 10, 10))


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [0.5])]
    df = top_k.quantise(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(top_k.search(df, df).collect(), brute_force_top_k(rows, 10, 1))


def test_candidate_pruning_keeps_top_k_and_terminates_early():
    candidates = np.random.default_rng(0).normal(scale=1000, size=(4000, 16)).round()
    results = list(
        top_k.prune_candidates(
            candidates[:50], candidates, np.zeros((50, 4000), bool), 5
        )
    )
    for query_idx, retained, _ in results:
        assert set(retained) == set(np.argsort(candidates @ candidates[query_idx])[-5:])
    assert len(results) == 50
    heavy_tailed = np.random.default_rng(0).standard_cauchy(size=(4000, 4)).round()
    results = top_k.prune_candidates(
        heavy_tailed[:50], heavy_tailed, np.zeros((50, 4000), bool), 5
    )
    assert np.median([num_skipped for *_, num_skipped in results]) >= 1000


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert embedding_dedup.near_duplicates(empty_df).count() == 0
    assert top_k.search(top_k.quantise(empty_df), top_k.quantise(empty_df)).count() == 0


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["duplicates", "nearest"],
)
def test_sample_embeddings_match_sql(spark, job, sql):
    assert_matches_sql(job(spark, sample_dir("sf0.1")), sql, sample_dir("sf0.1"))


@pytest.mark.parametrize("block_rows", [2, 4096])
def test_large_magnitude_vectors_are_included_and_ranked_by_unclamped_score(
    spark, block_rows
):
    scales = [1.0, 2.0**22, 2.0**45, 2.0**50, -(2.0**100), 0.5]
    rows = [(vec_id, [scale, 0.0], 1) for vec_id, scale in enumerate(scales)]
    df = top_k.quantise(table(spark, EMBEDDINGS_SCHEMA, rows))
    result_df = top_k.search(df.filter("vec_id = 0"), df, 10, block_rows)
    assert sorted(result_df.drop("query_id").collect()) == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**63 - 1),
        (3, 1, 2**42),
        (4, 5, 2**19),
        (5, 4, -(2**63)),
    ]

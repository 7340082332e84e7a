"""Tests for cross-polytope LSH deduplication and nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.embeddings import normalize_rows
from barloom.llm.nearest import nearest_neighbours
from barloom.llm.polytopes import CrossPolytopeLSH, hadamard
from barloom.llm.vector_duplicates import near_duplicate_vectors
from tests.llm.support import (
    VECTOR_SCHEMA,
    reference_components,
    table,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def make_vector_df(spark, matrix):
    return make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))


@pytest.fixture(scope="module")
def crowd():
    """Return vectors of varying norm: near-threshold clusters, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 48))
    loose_clusters = centres[rng.integers(0, 40, 400) * (rng.random(400) < 0.7)]
    loose_clusters += rng.normal(0, 0.33, loose_clusters.shape)
    dense_cluster = centres[0] + rng.normal(0, 0.05, (200, 48))
    scaled = np.vstack([loose_clusters, dense_cluster]) * rng.uniform(0.5, 2, (600, 1))
    return (
        rng.permutation(np.vstack([scaled, [scaled[0]] * 300]))
        .astype(np.float32)
        .astype(float)
    )


def brute_force_neighbours(matrix, query_id, k):
    scores = (matrix * matrix[query_id]).sum(1)
    return [n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id][:k]


def measure_recall(results, matrix, query_ids, k):
    """Validate the ranking and scores of the search results, then return recall@k."""
    assert [row[:2] for row in results] == [
        (n, rank) for n in query_ids for rank in range(1, k + 1)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(matrix[n] @ matrix[hit], 1e-12)
        for n, _, hit, score in results
    )
    ground_truth = {
        (n, hit) for n in query_ids for hit in brute_force_neighbours(matrix, n, k)
    }
    return len(ground_truth & {(n, hit) for n, _, hit, _ in results}) / len(
        ground_truth
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == signs


def test_probes_start_at_primary_bucket_and_can_cover_all_buckets():
    lsh = CrossPolytopeLSH.sized(20, buckets=200, tables=3)
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(50, 20)))
    all_probes = lsh.probes(unit_vectors, lsh.buckets)
    assert lsh.axes == (32, 2)
    assert (np.sort(all_probes.reshape(50, -1)) == np.arange(3 * 256)).all()
    for n_probes in (1, 5):
        assert (
            lsh.probes(unit_vectors[:9], n_probes) == all_probes[:9, :, :n_probes]
        ).all()


@pytest.mark.parametrize(
    "limits", [{}, {"bucket_size": 2, "block_vectors": 24, "probes": 3}]
)
def test_near_duplicates_match_brute_force(spark, crowd, limits):
    adjacency = normalize_rows(crowd) @ normalize_rows(crowd).T >= 0.9
    roots = reference_components(
        range(len(crowd)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result_df = near_duplicate_vectors(
        make_vector_df(spark, crowd), recall=1 - 1e-7, **limits
    )
    assert collect_rows(result_df) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in roots
    ]


def test_matches_pairs_just_above_threshold_but_not_just_below(spark):
    base, orthogonal = np.random.default_rng(2).normal(size=(2, 1000, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(1, keepdims=True)
    )
    cosines = np.repeat([[0.90001], [0.89999]], 500, 0)
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    results = collect_rows(
        near_duplicate_vectors(make_vector_df(spark, np.vstack([base, rotated])))
    )
    assert sum(row[1] for row in results[:500]) >= 495 and not any(
        row[1] for row in results[500:1000]
    )


def test_deduplication_handles_edge_case_rows(spark):
    rows = [
        (7, [3e38, 0.0]),
        (7, [3e38, 0.0]),
        (7, None),
        (8, [1e-40]),
        (None, [1.0]),
        (9, [-1.0]),
    ]
    df = with_clashing_columns(
        make_df(spark, VECTOR_SCHEMA, [*enumerate(INVALID_VECTORS), (6, []), *rows])
    )
    assert collect_rows(near_duplicate_vectors(df)) == [
        *((n, 0, n, True) for n in range(7)),
        *[(7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True)],
    ]


def test_search_recall_with_dense_clusters_and_varying_norms(spark, crowd):
    df = make_vector_df(spark, crowd)
    result_df = nearest_neighbours(
        df.filter("vec_id % 5 = 0"),
        df,
        10,
        bucket_size=4,
        sample_queries=90,
        block_vectors=32,
    )
    assert (
        measure_recall(collect_rows(result_df), crowd, range(0, len(crowd), 5), 10)
        >= 0.9
    )


def test_search_breaks_ties_by_lowest_id(spark):
    df = make_vector_df(spark, np.eye(100))
    result_df = nearest_neighbours(df.filter("vec_id = 1"), df, 3, recall=1, tables=1)
    assert collect_rows(result_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_search_handles_edge_case_rows_and_fewer_than_k_vectors(spark):
    rows = [
        (6, [1.0, 0.0]),
        *[(7, [2.0])] * 2,
        (8, [2.0, 5.0]),
        (9, [-1.0, 0.5]),
        (None, [9.0]),
    ]
    df = with_clashing_columns(
        make_df(spark, VECTOR_SCHEMA, [*enumerate(INVALID_VECTORS), *rows])
    )
    result_df = nearest_neighbours(df.filter("vec_id <= 6"), df)
    assert collect_rows(result_df) == [(6, 1, 7, 2.0), (6, 2, 8, 2.0), (6, 3, 9, -1.0)]


def test_handles_empty_input(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert (
        nearest_neighbours(single_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, single_df).isEmpty()
    )


def test_embedding_queries_against_brute_force(spark, large_dir):
    ids, matrix = zip(
        *collect_rows(table(large_dir, "embeddings"), "vec_id", "embedding")
    )
    matrix = np.array(matrix)
    assert ids == tuple(range(len(ids)))
    neighbours = collect_rows(queries.embedding_neighbours(spark, large_dir))
    assert measure_recall(neighbours, matrix, ids[::20], 20) >= 0.95
    link_counts = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9).sum(1) - 1
    results = collect_rows(
        queries.embedding_duplicates(spark, large_dir), "vec_id", "n_links"
    )
    assert results == list(enumerate(link_counts))


def test_dot_product_that_overflows_to_nan_ranks_last(spark):
    rows = [(0, [4.0, 4.0]), (1, [1e308, -1e308]), (2, [1.0, 1.0]), (3, [2.0, 2.0])]
    df = make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    for k, expected in ((2, [(1, 3), (2, 2)]), (3, [(1, 3), (2, 2), (3, 1)])):
        result_df = nearest_neighbours(df.filter("vec_id = 0"), df, k)
        assert collect_rows(result_df, "rank", "vec_id") == expected

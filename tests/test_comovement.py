"""Compare graph, neighbour, factor and portfolio results with brute-force implementations."""

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from barloom.models import portfolios, similarity
from barloom.operators import graph, neighbours
from barloom.plans import comovement, risk
from tests.support import make_df, collect_rows, run_sql, run_statement

pytestmark = pytest.mark.concurrent


def kruskal(edges):
    """Run Kruskal's algorithm in input order and return the forest edges and components."""
    components, forest_edges = {}, []
    for edge in edges:
        left, right = (
            components.setdefault(node, frozenset([node])) for node in edge[:2]
        )
        if left != right:
            components |= dict.fromkeys(left | right, left | right)
            forest_edges.append(edge)
    return sorted(forest_edges), set(components.values())


def sort_by_weight_desc(edges):
    return sorted(edges, key=lambda edge: (-edge[2], *edge[:2]))


@pytest.fixture(scope="module")
def edges():
    """A long path with increasing weights, a star, a random graph with ties, an isolated edge."""
    rng = random.Random(3)
    chain = [(f"c{n:03}", f"c{n + 1:03}", n / 100) for n in range(70)]
    star = [("hub", f"t{n}", rng.choice([0.1, 0.5])) for n in range(20)]
    pairs = rng.sample(list(combinations(sorted(f"t{n}" for n in range(60)), 2)), 90)
    return [
        *chain,
        *star,
        *((a, b, rng.choice([-0.3, 0.0, 0.5, 0.9])) for a, b in pairs),
        ("y", "é", 0.0),
    ]


def test_spanning_forest(spark, edges):
    edges_df = make_df(spark, "x STRING, y STRING, weight DOUBLE", edges)
    forest = graph.spanning_forest(edges_df, ["x", "y"], "-weight")
    assert collect_rows(forest) == kruskal(sort_by_weight_desc(edges))[0]


def test_connected_components(spark, edges):
    edges_df = make_df(spark, "x STRING, y STRING, weight DOUBLE", edges + edges[:9])
    components = kruskal(edges)[1]
    expected = sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )
    assert (
        collect_rows(graph.connected_components(edges_df, ["x", "y"]), "node", "root")
        == expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_correlation_spanning_forest(spark, folders, tables):
    data_dir = folders[tables]
    expected, _ = kruskal(
        sort_by_weight_desc(
            collect_rows(run_statement(data_dir, "current_correlations"))
        )
    )
    assert (
        collect_rows(comovement.correlation_spanning_forest(spark, data_dir))
        == expected
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vector_df(spark, matrix, id_col="id"):
    rows = [(f"v{i:04}", row.tolist(), 1.0 + i) for i, row in enumerate(matrix)]
    return make_df(spark, f"{id_col} STRING, vector ARRAY<DOUBLE>, length DOUBLE", rows)


@pytest.fixture(scope="module")
def crowd():
    """Loosely clustered unit vectors, a third of which are duplicates of a single vector."""
    rng = np.random.default_rng(5)
    clusters = np.repeat(
        rng.standard_normal((100, 30)), 4, axis=0
    ) + 0.22 * rng.standard_normal((400, 30))
    return rng.permutation(
        normalize_rows(np.vstack([clusters, np.repeat(clusters[:1], 200, axis=0)]))
    )


@pytest.mark.parametrize(
    ("size", "block_rows"), [(1, 5), (2, 1), (4, 1), (7, 3), (600, 64), (600, 10_000)]
)
def test_nearest_neighbours_match_brute_force(spark, crowd, size, block_rows):
    expected = []
    for i, similarities in enumerate((crowd[:size] @ crowd[:size].T).tolist()):
        rounded = [
            float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for value in similarities
        ]
        ranked_indices = sorted(set(range(size)) - {i}, key=lambda j: (-rounded[j], j))
        expected += [
            (f"v{i:04}", rank, f"v{j:04}", rounded[j])
            for rank, j in enumerate(ranked_indices[:5], 1)
        ]
    actual = neighbours.find_nearest_neighbours(
        make_vector_df(spark, crowd[:size]), 5, places=2, block_rows=block_rows
    )
    assert collect_rows(actual) == expected


def test_similar_pairs_with_many_buckets_and_skew(spark, crowd):
    similarities = crowd @ crowd.T
    expected = {
        (f"v{a:04}", f"v{b:04}"): similarities[a, b]
        for a, b in np.argwhere(np.triu(similarities, 1) >= 0.95)
    }
    actual = collect_rows(
        neighbours.find_similar_pairs(
            make_vector_df(spark, crowd), 0.95, bucket_rows=16, block_rows=80
        )
    )
    assert len(actual) == len({row[:2] for row in actual})
    assert all(abs(expected[a, b] - value) < 1e-12 for a, b, value in actual)
    missed_pairs = set(expected) - {row[:2] for row in actual}
    assert len(missed_pairs) <= 0.01 * sum(value < 0.999 for value in expected.values())


def reference_vectors(data_dir):
    tickers, vectors = zip(*collect_rows(run_statement(data_dir, "return_vectors")))
    return tickers, np.array(vectors)


def test_correlated_pairs_approx(spark, large_dir):
    tickers, vectors = reference_vectors(large_dir)
    corr = np.corrcoef(vectors)
    expected = {
        (tickers[a], tickers[b]): corr[a, b]
        for a, b in np.argwhere(np.triu(corr, 1) >= 0.95)
    }
    actual = collect_rows(comovement.correlated_pairs_approx(spark, large_dir))
    assert all(expected[a, b] == pytest.approx(value) for a, b, value in actual)
    assert len(expected) >= len(actual) >= 0.97 * len(expected) > 0


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_return_factors(spark, folders, tables):
    data_dir = folders[tables]
    tickers, vectors = reference_vectors(data_dir)
    loadings = normalize_rows(vectors) @ np.linalg.svd(normalize_rows(vectors)).Vh[:3].T
    loadings *= np.sign(loadings.sum(axis=0))
    actual = collect_rows(comovement.return_factors(spark, data_dir))
    assert tuple(row[0] for row in actual) == tickers
    expected = np.column_stack([loadings, (loadings**2).sum(axis=1)])
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-9)


def test_factor_loadings_beyond_matrix_rank_are_zero(spark, crowd):
    ((_, *values),) = collect_rows(
        similarity.factor_loadings(make_vector_df(spark, crowd[:1], "ticker"))
    )
    assert values == [pytest.approx(1), 0, 0, pytest.approx(1)]


def assert_equal_risk(weight_rows, vectors):
    for watchlist_id in {row[0] for row in weight_rows}:
        tickers, weights = zip(
            *(row[1:] for row in weight_rows if row[0] == watchlist_id)
        )
        matrix = np.array([vectors[ticker] for ticker in tickers])
        covariance = matrix @ matrix.T * (0.9 + 0.1 * np.eye(len(matrix)))
        contributions = weights * (covariance @ weights)
        assert min(weights) > 0 and sum(weights) == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_risk_parity_weights(spark, folders, tables):
    data_dir = folders[tables]
    vectors = dict(zip(*reference_vectors(data_dir)))
    members = [
        row
        for row in collect_rows(run_sql(data_dir, "SELECT DISTINCT * FROM watchlists"))
        if row[1] in vectors
    ]
    weights = collect_rows(risk.risk_parity_weights(spark, data_dir))
    assert [row[:2] for row in weights] == members
    assert_equal_risk(weights, vectors)


def test_risk_parity_with_watchlist_split_across_tasks(spark, crowd):
    matrix = np.vstack([crowd, -crowd[:1]])
    members = [(1, f"v{i:04}") for i in range(601)] + [(2, "v0000"), (2, "v0600")]
    members += [(3, f"unpriced{i}") for i in range(200)]
    weights = collect_rows(
        portfolios.risk_parity(
            make_vector_df(spark, matrix, "ticker"),
            make_df(spark, "watchlists", members),
            part_members=20,
        )
    )
    assert len(weights) == 603
    assert_equal_risk(
        weights, {f"v{i:04}": row * (1 + i) for i, row in enumerate(matrix)}
    )

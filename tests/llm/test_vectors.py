"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from rostra.llm.embedding_dedup import EmbeddingDedup
from rostra.llm.hilbert import compute_hilbert_keys
from rostra.llm.neighbours import HilbertSearch
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    index_by_id,
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def cosine_similarity_matrix(vectors):
    matrix = np.array(vectors, np.float32).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def embeddings(spark, vectors, labels=None):
    rows = list(zip(range(len(vectors)), vectors, labels or [0] * len(vectors)))
    invalid_rows = [
        (-5 * i - 5, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)
    ]
    duplicate_rows = [*rows[:2], (None, vectors[0], 0)]
    return with_conflicting_columns(
        create_df(spark, EMBEDDING_SCHEMA, rows + invalid_rows + duplicate_rows)
    )


def test_dedup_counts_each_edge_exactly_once_across_cells(spark):
    rng = np.random.default_rng(5)
    scattered = rng.normal(size=(900, 4))
    dense_cluster = 1 + 0.12 * rng.normal(size=(400, 4))
    vectors = [
        *scattered.tolist(),
        *dense_cluster.tolist(),
        *scattered[:60].tolist(),
        *[[1.0, 2, 3, 4]] * 40,
    ]
    labels = [(1, 1, 2, 1, 2, None)[i % 6] for i in range(len(vectors))]
    actual = index_by_id(
        EmbeddingDedup(cell_rows=30).groups(embeddings(spark, vectors, labels))
    )

    label_codes = np.array([label or np.nan for label in labels])
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        label_codes[:, None] == label_codes
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert len(actual) == len(vectors) + 2 * len(INVALID_VECTORS)
    for vec_id, row in actual.items():
        degree = adjacency[vec_id].sum() if vec_id >= 0 else 0
        component_id = components.get(vec_id, vec_id)
        assert tuple(row) == (vec_id, degree, component_id, component_id == vec_id)


def compute_recall(spark, searcher, vectors):
    similarities = cosine_similarity_matrix(vectors)
    neighbours_by_query = defaultdict(list)
    result_df = searcher.search(embeddings(spark, vectors), col("vec_id") % 5 == 0)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            similarities[row.query_id, row.vec_id], abs=1e-12
        )
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append(row.vec_id)
    np.fill_diagonal(similarities, -2)
    ground_truth = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    assert list(neighbours_by_query) == list(range(0, len(vectors), 5))
    assert all(
        len(set(neighbour_ids) - {query_id}) == 5
        for query_id, neighbour_ids in neighbours_by_query.items()
    )
    return np.mean(
        [
            np.isin(ground_truth[query_id], neighbour_ids)
            for query_id, neighbour_ids in neighbours_by_query.items()
        ]
    )


def test_adaptive_window_achieves_high_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(9).normal(size=(3000, 48)).tolist()
    assert compute_recall(spark, HilbertSearch(probe_queries=100), vectors) >= 0.93


def test_narrow_window_achieves_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = np.tile(rng.normal(size=(300, 48)), (10, 1)) + 0.2 * rng.normal(
        size=(3000, 48)
    )
    searcher = HilbertSearch(curves=6, window=12, page_rows=(16, 16))
    assert compute_recall(spark, searcher, vectors.tolist()) >= 0.93


def test_search_breaks_ties_by_lowest_id_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [0.0, -1.0], [2.0], [1.0, 0.0]]
    result_df = HilbertSearch(k=7).search(
        embeddings(spark, vectors), col("vec_id") % 5 == 0
    )
    ranked_ids = [row.vec_id for row in sorted(result_df.collect())]
    assert ranked_ids == [2, 4, 5, 1, 3] + [0, 2, 4, 1, 3]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()

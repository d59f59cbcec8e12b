from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from tapemill.llm.hilbert import compute_hilbert_keys
from tapemill.llm.neighbours import find_nearest_neighbours
from tapemill.llm.queries import embedding_neighbours
from tests.llm.corpus import read_stored_rows
from tests.support import assert_rows, create_df, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return create_df(
        spark,
        "vec_id long, embedding array<float>, score string",
        [(*row, "mine") for row in rows],
    )


def compute_recall(result_df, matrix: np.ndarray, query_stride: int, k: int) -> float:
    """Return recall@k against the true neighbours, asserting that the scores are exact and correctly ranked."""
    rows, hits = collect_sorted_rows(result_df), 0
    assert [row[:2] for row in rows] == list(
        product(range(0, len(matrix), query_stride), range(1, k + 1))
    )
    for offset in range(0, len(rows), k):
        (query_id, *_), _, ids, scores = zip(*rows[offset : offset + k])
        exact_scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_clusters_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24))[rng.integers(0, 30, 4_500)] + rng.normal(
        0, 0.5, (4_500, 24)
    )
    matrix = (matrix * rng.uniform(0.7, 1.3, (4_500, 1))).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        10,
        probe_queries=100,
        block_rows=256,
    )
    assert compute_recall(result_df, matrix, 10, 10) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (1, [-1, 0]),
        (4, [0, 1]),
        (4, [0.5, 1]),
    ]
    invalid_rows = enumerate(
        [None, [], [0, 0], [None, 9], [math.nan, 9], [math.inf, 9], [9, 9, 9]], 10
    )
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, *invalid_rows, (None, [9, 9])]
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert_rows(
        result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 0.5), (0, 4, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    assert find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0")
    ).isEmpty()


def test_query_meets_recall_target(spark, sample_data):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_stored_rows(sample_data, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(embedding_neighbours(spark, sample_data), matrix, 20, 20) >= 0.9
    )

"""Shuffle volume tests for spectral embeddings and nearest neighbour search."""

import numpy as np

from tallymark.operators import vectors
from tallymark.operators.neighbours import nearest_neighbours
from tests.helpers import make_df, collect_sorted


def test_matrix_is_shuffled_once_across_multiplications(spark, shuffled, monkeypatch):
    random_matrix = np.random.default_rng(0).normal(size=(150, 150))
    rows = [
        (*index, value)
        for index, value in np.ndenumerate(random_matrix + random_matrix.T)
    ]
    matrix_df = make_df(spark, rows, "id bigint, other bigint, value double")

    def compute_gram_matrix():
        embeddings = np.array(
            [
                vector
                for _, vector in collect_sorted(
                    vectors.compute_spectral_embeddings(matrix_df, 4)
                )
            ]
        )
        return embeddings @ embeddings.T

    with shuffled() as metrics:
        expected = compute_gram_matrix()
    assert metrics.rows < 1.5 * len(rows)

    monkeypatch.setattr(vectors, "BROADCAST_COORDINATES", 4 * 50)
    assert np.allclose(compute_gram_matrix(), expected)


def test_vectors_are_shuffled_per_region_and_block_size_does_not_affect_results(
    spark, shuffled
):
    points = np.random.default_rng(0).normal(size=(3000, 12))
    vectors_df = make_df(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    with shuffled() as metrics:
        expected = collect_sorted(nearest_neighbours(vectors_df, k=5))
    assert metrics.rows < 20 * len(points)
    assert (
        collect_sorted(nearest_neighbours(vectors_df, k=5, block_rows=12)) == expected
    )

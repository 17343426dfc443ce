"""Shuffle volume tests for the hash-based approximate cosine search."""

import numpy as np

from reelmart.operators.cosine import nearest_by_cosine
from tests.support import assert_rows_equal
from tests.usage import measured


def test_pairs_in_skewed_bucket_are_scored_without_being_shuffled(spark, tmp_path):
    n = 500
    weights = np.random.default_rng(4).uniform(1, 2, (n, 3))
    entries = [
        (i, term, float(weight), n) for (i, term), weight in np.ndenumerate(weights)
    ]
    df = spark.createDataFrame(
        entries, "vector_id int, term_id int, weight double, n_vectors int"
    )
    with measured(spark, tmp_path) as usage:
        actual = nearest_by_cosine(
            df, 2, 0.99, shard_vectors=200, heavy_terms=3
        ).collect()

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - np.eye(n)
    top_k_indices = np.argsort(-similarities.round(9), kind="stable")[:, :2]
    assert_rows_equal(
        actual,
        [
            (i, int(j), float(similarities[i, j]))
            for i in range(n)
            for j in top_k_indices[i]
        ],
    )
    assert usage.shuffled_rows < n * (n - 1) / 4

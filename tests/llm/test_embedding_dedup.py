import numpy as np
import pytest

from reelmart.llm.embedding_dedup import embedding_groups
from reelmart.llm.support.buckets import find_component_roots
from reelmart.llm.support.multi_index import MultiIndex
from tests.llm.samples import with_clashing_columns
from tests.support import NAN, assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clusters(sizes, noise):
    """Generate clusters with pairwise cosine similarities near the threshold, including some exact duplicates."""
    rng = np.random.default_rng(0)
    cluster_ids = np.repeat(np.arange(len(sizes)), sizes)
    vectors = l2_normalize(rng.normal(size=(len(sizes), 64)))[
        cluster_ids
    ] + noise * rng.normal(size=(len(cluster_ids), 64))
    vectors[1:6] = vectors[0]
    return vectors.astype(np.float32).astype(float), cluster_ids % 3 + (
        np.arange(len(cluster_ids)) % 50 == 49
    )


def brute_force_groups(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    return adjacency.sum(axis=1) - 1, find_component_roots(
        len(labels), *np.nonzero(adjacency)
    )


def run_embedding_groups(spark, vectors, labels, **options):
    embeddings_df = spark.createDataFrame(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    return np.array(sorted(embedding_groups(embeddings_df, **options).collect()))[
        :, 1:
    ].T


def test_nearest_cells_are_ordered_by_distance():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2), axis=1)
    assert np.array_equal(index.nearest_cells(vectors, 36), expected)
    assert np.array_equal(index.nearest_cells(vectors, 4), expected[:, :4])


def test_meets_target_recall_without_false_positives(spark):
    vectors, labels = generate_clusters([6] + [2] * 1_500, noise=0.017)
    n_links, _ = run_embedding_groups(spark, vectors, labels, cell_rows=4)
    n_true_links, _ = brute_force_groups(vectors, labels)
    assert n_true_links.sum() > 1_500 and (n_links <= n_true_links).all()
    assert n_links.sum() >= 0.96 * n_true_links.sum()


def test_tiling_skewed_clusters_preserves_link_counts_and_components(spark):
    vectors, labels = generate_clusters([150, 40, *[3] * 30], noise=0.018)
    actual = run_embedding_groups(
        spark, vectors, labels, target_recall=1.0, cell_rows=32, tile_rows=20
    )
    assert np.array_equal(actual, brute_force_groups(vectors, labels))


def test_links_only_valid_vectors_with_matching_label_and_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    unlinked = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    unlinked += [
        (120, [1.0, 2.0], None),
        (121, [1.0, 2.0], None),
        (122, [1.0, 2.0], 2),
        (123, [1.0, 2.0, 0.0], 1),
    ]
    linked = [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    groups_df = embedding_groups(
        with_clashing_columns(spark.createDataFrame(unlinked + linked, SCHEMA))
    )
    assert_rows_equal(
        groups_df,
        [(row[0], 0, row[0]) for row in unlinked] + [(row[0], 3, 2) for row in linked],
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0], 1)]])
def test_handles_tables_too_small_to_index(spark, rows):
    assert_rows_equal(
        embedding_groups(spark.createDataFrame(rows, SCHEMA)), [(1, 0, 1)] * len(rows)
    )

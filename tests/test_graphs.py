"""Tests for connected components and k-cores against pure Python reference results."""

import random
from collections import Counter
from itertools import pairwise, product

from reelmart.operators import graphs
from reelmart.operators.graphs import connected_components, core_degrees
from reelmart.operators.joins import lookup
from reelmart.recommend.network import dense_rating_core
from reelmart.scratch import materialize
from reelmart.sql import IS_VALID_RATING
from tests.support import NAN, assert_rows_equal, query, write_dataset


def test_path_star_and_isolated_node_form_three_components(spark):
    path_nodes = random.Random(4).sample(range(1, 201), 200)
    star_edges = [(2**63 - 1, leaf) for leaf in range(-50, 0)]
    df = spark.createDataFrame(
        [*pairwise(path_nodes), *star_edges, *star_edges, (0, 0)],
        "node bigint, other bigint",
    )
    expected = [(node, 1, 200) for node in path_nodes] + [
        (node, -50, 51) for node in [*range(-50, 0), 2**63 - 1]
    ]
    assert_rows_equal(connected_components(df), [*expected, (0, 0, 1)])


def reference_k_core(
    edges: list[tuple], min_movies: int, min_users: int
) -> list[tuple]:
    user_degrees = Counter(user for user, _ in edges)
    movie_degrees = Counter(movie for _, movie in edges)
    retained = [
        edge
        for edge in edges
        if user_degrees[edge[0]] >= min_movies and movie_degrees[edge[1]] >= min_users
    ]
    if len(retained) < len(edges):
        return reference_k_core(retained, min_movies, min_users)
    return [("user", *entry) for entry in user_degrees.items()] + [
        ("movie", *entry) for entry in movie_degrees.items()
    ]


def test_dense_rating_core_matches_reference_k_core(spark, sample_dir):
    edges = query(
        sample_dir,
        f"SELECT DISTINCT user_id, movie_id FROM stored_ratings WHERE {IS_VALID_RATING}",
    )
    assert_rows_equal(
        dense_rating_core(spark, sample_dir), reference_k_core(edges, 5, 10)
    )


def test_k_core_prunes_iteratively_and_ignores_duplicate_edges(spark, tmp_path):
    core_edges = list(product([1, 2], [1, 2]))
    path_edges = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4), (5, 5), (6, 5), (6, 5)]
    rows = [(i, *edge, 3.0) for i, edge in enumerate(core_edges + path_edges)] + [
        (90, 6, 1, NAN),
        (91, 6, 2, 7.0),
    ]
    core_df = dense_rating_core(
        spark, write_dataset(tmp_path, stored_ratings=rows), min_movies=2, min_users=2
    )
    assert_rows_equal(core_df, reference_k_core(core_edges, 2, 2))


def test_k_core_iteration_reads_only_partitions_with_low_degree_nodes(
    spark, monkeypatch
):
    edges = [
        *product(range(40), range(40)),
        (100, 0),
        (100, 100),
        (101, 100),
        (101, 101),
    ]
    scanned_row_counts = []

    def spy_lookup(df, lookup_df, keys, how):
        if how == "left_semi":
            scanned_row_counts.append(df.count())
        return lookup(df, lookup_df, keys, how)

    monkeypatch.setattr(graphs, "lookup", spy_lookup)
    edges_df = materialize(spark.createDataFrame(edges, "user int, movie int"))
    for degrees_df in core_degrees(edges_df, {"user": 2, "movie": 2}, folder_edges=100):
        assert_rows_equal(degrees_df, [(node, 40) for node in range(40)])
    assert len(scanned_row_counts) == 4 and max(scanned_row_counts) < len(edges) / 4

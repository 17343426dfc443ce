"""Tests for the overlap and cosine similarity searches against brute-force results."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from reelmart.operators import overlap
from reelmart.operators.cosine import nearest_by_cosine
from reelmart.operators.minhash import find_similar_sets
from reelmart.operators.overlap import (
    PartitioningConfig,
    collect_chunked_lists,
    count_shared_members,
)
from reelmart.recommend.neighbours import similar_users
from reelmart.recommend.plots import similar_overviews
from reelmart.recommend.sql import SIMILAR_OVERVIEWS, SIMILAR_USERS
from reelmart.scratch import materialize
from tests.awkward import movie
from tests.support import assert_matches_sql, assert_rows_equal, query, write_dataset

TINY_WORK_SIZES = PartitioningConfig(chunk_items=4, shard_members=5, task_products=500)
SKEWED_WORK_SIZES = replace(TINY_WORK_SIZES, giant_items=10)


def generate_random_vectors(
    n_vectors: int, n_terms: int, longest: int
) -> dict[int, dict[int, float]]:
    """Generate sparse vectors with Zipf-distributed terms, so low term IDs are the most frequent."""
    rng = random.Random(2)
    sampling_weights = [1 / (term + 1) for term in range(n_terms)]
    vectors = {}
    for vector_id in range(n_vectors):
        terms = rng.choices(range(n_terms), sampling_weights, k=rng.randint(1, longest))
        vectors[vector_id] = {term: rng.uniform(0.2, 5) for term in terms}
    return vectors


def dot(a: dict, b: dict) -> float:
    return sum(a[term] * b[term] for term in a.keys() & b.keys())


@pytest.mark.parametrize(
    "min_shared, sizes",
    [
        (3, PartitioningConfig()),
        (3, TINY_WORK_SIZES),
        (3, SKEWED_WORK_SIZES),
        (1, SKEWED_WORK_SIZES),
    ],
)
def test_shared_member_counts_are_exact_for_any_partitioning(spark, min_shared, sizes):
    items = generate_random_vectors(40, 60, longest=25)
    entries = [
        (item < 15, item, *entry)
        for item, members in items.items()
        for entry in members.items()
    ]
    df = materialize(
        spark.createDataFrame(
            entries, "side boolean, movie int, user int, stars double"
        )
    )
    pairs_df = count_shared_members(
        df, "movie", "user", min_shared, "stars", within=["side"], sizes=sizes
    )
    expected = [
        (a, b, len(items[a].keys() & items[b].keys()), dot(items[a], items[b]))
        for a, b in combinations(items, 2)
        if (a < 15) == (b < 15)
    ]
    assert_rows_equal(
        pairs_df.select(
            F.least("item_a", "item_b"),
            F.greatest("item_a", "item_b"),
            "n_shared",
            "dot",
        ),
        [pair for pair in expected if pair[2] >= min_shared],
    )


def test_members_shared_by_all_items_are_counted_without_pair_explosion(spark):
    dense_df = spark.range(100_000).select("id", F.explode(F.lit([1, 2])).alias("user"))
    entries_df = materialize(
        dense_df.union(spark.createDataFrame([(5, 3), (99_999, 3)], dense_df.schema))
    )
    assert_rows_equal(
        count_shared_members(entries_df, "id", "user", min_shared=3),
        [(5, 99_999, 3, 3.0)],
    )


@pytest.mark.parametrize("giant_items", [500, 20_000])
def test_pairs_are_not_materialized_for_skewed_members(spark, monkeypatch, giant_items):
    rng, materialized_dfs = random.Random(1), []
    entries = [
        (item, user) for user in range(6) for item in rng.sample(range(2_000), 600)
    ]

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(overlap, "materialize", spy_materialize)
    entries_df = materialize(spark.createDataFrame(entries, "movie int, user int"))
    pairs_df = count_shared_members(
        entries_df,
        "movie",
        "user",
        3,
        sizes=PartitioningConfig(giant_items=giant_items),
    )
    baskets = (
        [item for item, user in sorted(entries) if user == basket_user]
        for basket_user in range(6)
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert pairs_df.count() == sum(n >= 3 for n in pair_counts.values())
    assert sum(df.count() for df in materialized_dfs) < len(entries)


def test_long_lists_are_chunked_without_losing_values(spark):
    chunks = collect_chunked_lists(
        spark.range(1_003).selectExpr("id DIV 1000 AS key", "id"), "key", "id", 100
    ).collect()
    assert sorted(value for row in chunks for value in row.id) == list(range(1_003))
    assert (
        max(len(row.id) for row in chunks) < 150
        and sum(row.key == 1 for row in chunks) == 1
    )


def test_minhash_has_high_recall_and_reports_exact_overlap(spark):
    rng = random.Random(3)
    pools = [rng.sample(range(5_000), 30) for _ in range(100)]
    sets = [set(rng.sample(pool, 20)) for pool in pools for _ in range(4)] + [
        set(pools[0])
    ] * 12
    entries = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    overlaps = (
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    expected = {pair for pair in overlaps if pair[3] >= 0.5}
    df = materialize(spark.createDataFrame(entries, "set_id int, member int"))
    actual = set(map(tuple, find_similar_sets(df, 0.5, shard_sets=4).collect()))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 250


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_cosine_search_finds_all_pairs_meeting_threshold(spark, threshold):
    vectors = generate_random_vectors(150, 200, longest=12)
    doc_freq = Counter(term for vector in vectors.values() for term in vector)
    entries = [
        (i, term, w, doc_freq[term])
        for i, vector in vectors.items()
        for term, w in vector.items()
    ]
    df = spark.createDataFrame(
        entries, "vector_id int, term_id int, weight double, n_vectors int"
    )
    similarities = [
        (i, j, dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)))
        for (i, a), (j, b) in permutations(vectors.items(), 2)
    ]
    neighbours_df = nearest_by_cosine(df, len(vectors), threshold, shard_vectors=10)
    assert_rows_equal(
        neighbours_df, [pair for pair in similarities if pair[2] >= threshold]
    )


def test_cosine_search_avoids_all_pairs_comparison_for_templated_vectors(spark):
    n = 100_000
    terms_expr = f"stack(2, -1L, 3D, {n}, id, 4D, 1) AS (term_id, weight, n_vectors)"
    neighbours_df = nearest_by_cosine(
        spark.range(n).selectExpr("id AS vector_id", terms_expr), k=2, threshold=0.3
    )
    assert_rows_equal(neighbours_df.groupBy("similarity").count(), [(9 / 25, 2 * n)])


@pytest.mark.parametrize("with_others", [False, True])
def test_duplicate_overviews_are_neighbours_unless_shared_by_all_movies(
    spark, tmp_path, with_others
):
    overviews = ["Storm at sea sinks a ship", "a ship sinks, at sea: STORM"] * 4
    if with_others:
        overviews += [
            "storm at sea sinks a liner",
            *(f"{letter} b c d e" for letter in "fghijklmnopq"),
        ]
    movies = [movie(id=i, overview=text) for i, text in enumerate(overviews)]
    data_dir = write_dataset(tmp_path, raw_movies=movies)
    neighbours = similar_overviews(spark, data_dir).toArrow()
    assert bool(neighbours.num_rows) == with_others
    assert_matches_sql(neighbours, SIMILAR_OVERVIEWS, data_dir)


DATASETS = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_similar_users_has_high_recall_and_no_false_positives(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    actual = similar_users(spark, data_dir).collect()
    expected = query(data_dir, SIMILAR_USERS)
    assert_rows_equal(
        actual, [pair for pair in expected if pair[:2] in {row[:2] for row in actual}]
    )
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_overview_search_has_high_recall(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        similar_overviews(spark, data_dir, exact=True).toArrow(),
        SIMILAR_OVERVIEWS,
        data_dir,
    )
    actual, expected = (
        similar_overviews(spark, data_dir, k=999, exact=exact).collect()
        for exact in (False, True)
    )
    assert_rows_equal(
        actual, [pair for pair in expected if pair[:2] in {row[:2] for row in actual}]
    )
    top_k_pairs = {pair[:2] for pair in query(data_dir, SIMILAR_OVERVIEWS)}
    assert len(top_k_pairs & {row[:2] for row in actual}) >= 0.95 * len(top_k_pairs)

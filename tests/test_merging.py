"""Tests for the merge operators."""

import random

from reelmart.model import RATED_PAIR, RATINGS
from reelmart.operators.merging import (
    ACTION,
    plan_distinct_upsert,
    insert_missing,
    plan_sequenced_upsert,
    upsert,
)
from reelmart.operators.ranking import with_sort_position
from reelmart.scratch import materialize
from tests.support import assert_rows_equal

ID = "user_movie_id"
DELIVERED_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def test_upsert_overwrites_with_null_and_never_matches_null_keys(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 8)], "k string, v int"
    )
    source_df = spark.createDataFrame(
        [(None, "b"), (3, "c"), (9, None)], "v int, k string"
    )
    assert_rows_equal(
        upsert(target_df, source_df, ["k"]),
        [
            ("a", 1, "kept"),
            ("b", None, "updated"),
            ("c", 3, "inserted"),
            (None, 8, "kept"),
            (None, 9, "inserted"),
        ],
    )


def test_insert_missing_leaves_existing_rows_unchanged(spark):
    target_df = spark.createDataFrame([(1, 16, "old"), (1, 18, "old")], ["a", "b", "v"])
    source_df = spark.createDataFrame([(1, 16, "new"), (1, 35, "new")], ["a", "b", "v"])
    assert_rows_equal(
        insert_missing(target_df, source_df, ["a", "b"]),
        [(1, 16, "old", "kept"), (1, 18, "old", "kept"), (1, 35, "new", "inserted")],
    )


def test_sequenced_upsert_updates_from_latest_row_and_inserts_all_unmatched_rows(
    spark, many_partitions
):
    target_df = spark.createDataFrame(
        [(3, 1, 1, 3.0), (7, 1, 1, 2.0), (5, 9, 9, 1.0)], RATINGS.schema
    )
    rows = [(2, 1, 2.0, 1), (2, 1, 2.5, 2), (1, 1, 4.5, 3), (1, 1, None, 4)]
    source_df = materialize(
        with_sort_position(
            spark.createDataFrame(rows, f"{DELIVERED_SCHEMA}, at int"), ["at"], ID
        )
    )
    assert_rows_equal(
        plan_sequenced_upsert(target_df, source_df, RATED_PAIR, ID, ["at"]).applied_to(
            target_df, RATED_PAIR
        ),
        [
            (3, 1, 1, None, "updated"),
            (7, 1, 1, None, "updated"),
            (5, 9, 9, 1.0, "kept"),
            (8, 2, 1, 2.0, "inserted"),
            (9, 2, 1, 2.5, "inserted"),
        ],
    )


def test_ids_follow_key_order_regardless_of_partitioning_or_reruns(
    spark, many_partitions
):
    keys = random.Random(5).sample(
        [(user, movie) for user in range(20) for movie in range(20)], 200
    )
    target_keys, source_keys = keys[:100], keys[50:]
    expected = [
        (10 * i, *key, 2.0 if key in source_keys else 1.0)
        for i, key in enumerate(target_keys)
    ]
    expected += [(991 + i, *key, 2.0) for i, key in enumerate(sorted(keys[100:]))]

    target_df = spark.createDataFrame(
        [(10 * i, *key, 1.0) for i, key in enumerate(target_keys)], RATINGS.schema
    )
    source_df = spark.createDataFrame(
        [(*key, 2.0) for key in source_keys], DELIVERED_SCHEMA
    )
    for n_partitions in (7, 1):
        changes = plan_distinct_upsert(
            target_df, source_df.repartition(n_partitions), RATED_PAIR, ID
        )
        target_df = materialize(changes.applied_to(target_df, RATED_PAIR).drop(ACTION))
        assert_rows_equal(target_df, expected)

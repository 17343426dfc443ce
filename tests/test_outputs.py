"""Tests for job side outputs. All malformed records are synthetic."""

import logging

import pytest

from reelmart.analytics.audience import approx_genre_audience, audiences_from_sketches
from tests.support import assert_rows_equal, write_dataset

JANUARY, FEBRUARY = 1_704_067_200, 1_706_745_600


def test_sketches_from_separate_runs_merge_into_combined_audience_counts(
    spark, tmp_path
):
    sketch_dirs = []
    for rated_at, users in ((JANUARY, [1, 2]), (FEBRUARY, [2, 3])):
        ratings = [(user, 9, None, rated_at, 1) for user in users]
        data_dir = write_dataset(
            tmp_path / str(rated_at), raw_ratings=ratings, stored_movie_genre=[(9, 7)]
        )
        sketch_dirs.append(f"{data_dir}/sketches")
        approx_genre_audience(spark, data_dir, output=sketch_dirs[-1])
    assert_rows_equal(
        audiences_from_sketches(spark.read.parquet(*sketch_dirs)),
        [
            (7, "2024-01", 2, 2),
            (7, "2024-02", 2, 2),
            (7, "2024", 4, 3),
            (7, "all", 4, 3),
        ],
    )

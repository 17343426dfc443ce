"""Tests that jobs using row numbering, caching or iteration are deterministic under repeated executor data loss."""

import pytest

from reelmart.plans.sql import MERGED_LATEST_RATINGS, MERGED_RATINGS
from reelmart.plans.upserts import upsert_latest_ratings, upsert_ratings
from reelmart.recommend.network import movie_walk_rank
from reelmart.recommend.sql import MOVIE_WALK_RANK
from tests.support import assert_matches_sql, assert_merged_ratings


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            upsert_latest_ratings, MERGED_LATEST_RATINGS, id="upsert_latest_ratings"
        ),
        pytest.param(movie_walk_rank, MOVIE_WALK_RANK, id="movie_walk_rank"),
    ],
)
def test_lost_data_is_recomputed(spark, sample_dir, losing_data, job, sql):
    assert_matches_sql(job(spark, sample_dir).toArrow(), sql, sample_dir)


def test_ids_stay_unique_and_stable_after_data_loss(spark, sample_dir, losing_data):
    assert_merged_ratings(
        upsert_ratings(spark, sample_dir).toArrow(), MERGED_RATINGS, sample_dir
    )

"""Tests for raw-to-staging transformations, using hand-written cases."""

from datetime import date

import pytest

from reelmart.model import MOVIE_LISTS, RAW_CPI, RAW_MOVIES, RAW_RATINGS
from reelmart.operators.unnesting import count_unparsable
from reelmart.plans import shaping
from tests.awkward import movie
from tests.support import NAN, assert_rows_equal

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


@pytest.fixture
def movies(spark):
    return lambda *rows: spark.createDataFrame(list(rows), RAW_MOVIES.schema)


def test_ratings_with_user_and_movie_ids_are_staged_with_unique_surrogate_keys(spark):
    expected = [(5.0, None), (None, 10), (2.0, 10), (2.0, 10), (NAN, 10), (1.0, 20)]
    raw_rows = [(1, 1, *row, 1) for row in expected] + [(None, None, 3.0, 5, 1)]
    valid_df, rejected_df = shaping.ratings(
        spark.createDataFrame(raw_rows, RAW_RATINGS.schema)
    )
    assert_rows_equal(valid_df.select("rating", "rated_at"), expected)
    assert valid_df.select("user_movie_id").distinct().count() == len(expected)
    assert_rows_equal(
        rejected_df.select("reason"), [("required user_id; required movie_id",)]
    )


def test_incomplete_and_overlength_rows_are_filtered_before_deduplication(movies):
    valid_df, rejected_df = shaping.movies(
        movies(
            movie(vote_count=9, title=None),
            movie(vote_count=8, popularity=NAN),
            movie(vote_count=7, original_language="eng"),
            movie(vote_count=5, budget=0, title="b", homepage=None),
            movie(vote_count=5, budget=1, title="a"),
        )
    )
    assert_rows_equal(valid_df.select("vote_count", "budget", "title"), [(5, 0, "b")])
    assert_rows_equal(
        rejected_df.select("vote_count", "reason"), [(7, "length original_language")]
    )


def test_movie_genres_require_ids_and_genres_require_names(movies):
    raw_df = movies(
        movie(
            id=1,
            title=None,
            genres="[{'id': 16, 'name': 'b'}, {'id': 7}, {'name': 'No id'}]",
        ),
        movie(
            id=None, genres="[{'id': 16, 'name': 'B'}, {'id': 35, 'name': 'Comedy'}]"
        ),
        movie(id=2, genres="[{'id': 2, 'name': None}]"),
    )
    assert_rows_equal(shaping.movie_genres(raw_df).rows, [(1, 16), (1, 7)])
    assert_rows_equal(shaping.genres(raw_df).rows, [(16, "B"), (35, "Comedy")])
    assert count_unparsable(raw_df, {"genres": MOVIE_LISTS["genres"]}) == {"genres": 1}


def test_date_dimension_excludes_rows_without_homepage_only_with_require_complete(
    movies,
):
    raw_df = movies(
        movie(homepage=None), movie(homepage=None), movie(release_date=None)
    )
    assert_rows_equal(
        shaping.build_date_dimension(raw_df).rows, [(JANUARY, 1, 1, 1, 1, 2020)]
    )
    assert shaping.build_date_dimension(raw_df, require_complete=True).rows.isEmpty()


def test_duplicate_cpi_date_rejects_affected_rows_or_entire_snapshot(spark):
    rows = [(None, 1.0, 1), (JANUARY, None, 1), (FEBRUARY, 2.0, 1), (FEBRUARY, 2.0, 1)]
    raw_df = spark.createDataFrame(rows, RAW_CPI.schema)
    by_date = shaping.price_index(raw_df)
    by_snapshot = shaping.validate_price_index(raw_df)
    assert_rows_equal(by_date.rows, [(JANUARY, None)])
    assert (
        by_date.rejected.count(),
        by_snapshot.rows.count(),
        by_snapshot.rejected.count(),
    ) == (2, 0, 3)

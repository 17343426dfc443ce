"""Shuffle volume tests for the ratings cube."""

from datetime import date

from reelmart.analytics.movie_ratings import ratings_cube
from reelmart.analytics.sql import RATINGS_CUBE
from tests.support import assert_matches_sql, write_dataset
from tests.usage import measured


def test_user_rows_are_expanded_to_grouping_sets_only_within_their_partition(
    spark, tmp_path
):
    ratings = [(n, n // 2, n % 3, 1.0 + n % 4) for n in range(30_000)]
    movies = [
        (n, "False", 1, "en", "title", 1.0, date(1990 + 10 * n, 1, 1), 1, 1, 5.0)
        for n in range(2)
    ]
    data_dir = write_dataset(
        tmp_path / "data", stored_ratings=ratings, stored_movies=movies
    )
    with measured(spark, tmp_path) as usage:
        cube = ratings_cube(spark, data_dir).toArrow()
    assert_matches_sql(cube, RATINGS_CUBE, data_dir)
    assert usage.shuffled_rows < 3.5 * len(ratings)

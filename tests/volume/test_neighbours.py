"""Shuffle volume tests for item-based recommendations."""

from reelmart.recommend.neighbours import item_based_recommendations
from reelmart.recommend.sql import ITEM_BASED_RECOMMENDATIONS
from tests.support import assert_matches_sql, write_dataset
from tests.usage import measured


def test_candidates_per_liked_movie_are_not_shuffled_as_separate_rows(spark, tmp_path):
    pairs = [(-user, movie) for user in (1, 2, 3) for movie in range(12)] + [
        (user, user % 12) for user in range(3_000)
    ]
    ratings = [(n, *pair, 4.0 + n % 2) for n, pair in enumerate(pairs)] + [
        (-1, 0, 2, None)
    ]
    data_dir = write_dataset(tmp_path / "data", stored_ratings=ratings)
    with measured(spark, tmp_path) as usage:
        recommendations = item_based_recommendations(spark, data_dir).toArrow()
    assert_matches_sql(recommendations, ITEM_BASED_RECOMMENDATIONS, data_dir)
    assert usage.shuffled_rows < 10 * len(ratings)

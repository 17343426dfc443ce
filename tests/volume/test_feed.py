"""Shuffle volume tests for the ratings change feed."""

from reelmart.plans.history import ratings_change_feed_totals
from reelmart.plans.sql import RATING_TOTALS_BY_DELIVERY
from tests.support import assert_matches_sql, write_dataset
from tests.usage import measured


def test_batch_shuffles_existing_ratings_only_for_join_and_rewrite(spark, tmp_path):
    existing_ratings = [(n, n, n % 3, 3.0) for n in range(10_000)]
    incoming_ratings = [(4, 1, 5.0, 1, 1), (5, 2, 3.0, 1, 1), (5, 0, 1.0, 1, 1)]
    data_dir = write_dataset(
        tmp_path / "data", stored_ratings=existing_ratings, raw_ratings=incoming_ratings
    )
    with measured(spark, tmp_path) as usage:
        totals = ratings_change_feed_totals(spark, data_dir).toArrow()
    assert_matches_sql(totals, RATING_TOTALS_BY_DELIVERY, data_dir)
    assert usage.shuffled_rows < 2.5 * len(existing_ratings)

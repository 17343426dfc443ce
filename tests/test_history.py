"""Tests for movie history, the ratings change feed and file reconciliation. All malformed lines are synthetic."""

import json

import pytest

from reelmart.model import RATINGS, RAW_RATINGS
from reelmart.plans.history import (
    RatingsChangeFeed,
    extend_movie_history,
    movie_dimension_history,
)
from reelmart.plans.reconciliation import reconcile_files
from reelmart.sources.dataset import batch, batch_numbers, read_table
from reelmart.sources.warehouse import Warehouse
from tests.delivery import write_delivery
from tests.support import assert_rows_equal


def test_incremental_history_matches_full_rebuild(spark, warehouse, awkward_dir):
    target_df, source_df = (
        read_table(spark, awkward_dir, name) for name in ("stored_movies", "raw_movies")
    )
    for batch_no in batch_numbers(source_df):
        extend_movie_history(warehouse, target_df, batch(source_df, batch_no))
    version = warehouse.live_version("movie_history")
    expected = movie_dimension_history(spark, awkward_dir).collect()
    assert_rows_equal(extend_movie_history(warehouse, target_df, source_df), expected)
    assert warehouse.live_version("movie_history") == version


@pytest.mark.parametrize("step", ["publish", "drop_staging"])
def test_change_feed_applies_each_batch_exactly_once_after_crash(
    spark, warehouse, monkeypatch, step
):
    warehouse.create_table(RATINGS)
    rows = [(1, 7, 2.0, 1, 1), (1, 7, 3.0, 2, 1), (1, 7, None, 0, 2), (2, 7, 4.1, 0, 2)]
    source_df = spark.createDataFrame(rows, RAW_RATINGS.schema)
    original_step = getattr(Warehouse, step)

    def simulate_crash(self, *args):
        if step == "publish" or self.read(RATINGS).count():
            raise OSError("process is killed")
        original_step(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, step, simulate_crash)
        RatingsChangeFeed(warehouse).catch_up(source_df)
    feed = RatingsChangeFeed(warehouse)
    feed.catch_up(source_df)
    totals_df = feed.totals().selectExpr(
        "batch_no", "n_inserted", "n_altered", "n_ratings", "double(stars)"
    )
    assert_rows_equal(totals_df, [(1, 2, 0, 2, 5.0), (2, 1, 2, 1, 4.1)])
    assert_rows_equal(
        feed.changes().filter("kind = 'altered'"),
        [(1, 7, "altered", old, None, 2) for old in (2.0, 3.0)],
    )


def test_reconciliation_accounts_for_every_line_of_malformed_file(warehouse, tmp_path):
    lines = ["1,1,4.0,20", '"2,1,3.0,20', "", "3,1,NaN,20", "x,1,1.0,20", "1,1,2.0,10"]
    base_path = write_delivery(tmp_path / "damaged", ratings=lines)
    unmerged = [
        ("ratings", outcome, 1, None) for outcome in ("broken", "blank", "no_key")
    ]
    for merge_outcome in ("inserted", "matched"):
        report = reconcile_files(warehouse, base_path, "monday")
        assert_rows_equal(
            report,
            [
                *unmerged,
                ("ratings", merge_outcome, 3, 6.0),
                ("cpi", merge_outcome, 1, 100.5),
            ],
        )
        assert warehouse.read(RATINGS).count() == 3
    quarantined = {
        row.reason: json.loads(row.record)["line_text"]
        for row in warehouse.quarantined(RATINGS).collect()
    }
    assert quarantined == {"broken": lines[1], "no_key": lines[4]}

"""End-to-end load tests covering reruns, interruptions, crashes and retries."""

from datetime import date

import pytest

from reelmart.model import CPI, DATE, GENRE, MOVIE_GENRE, MOVIES, RATINGS, RATINGS_FILE
from reelmart.plans import shaping
from reelmart.plans.backfill import warehouse_backfill
from reelmart.plans.maintenance import repair_ratings
from reelmart.plans.upserts import (
    merge_delivery,
    merge_or_quarantine_ratings,
    prepare_merge,
)
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import ddl
from tests.delivery import write_delivery
from tests.support import NAN, assert_rows_equal

JANUARY = date(2020, 1, 1)

# A new (user, movie) pair has two ratings, so merging the batch again would overwrite the earlier one.
EXPECTED_LOADED_ROWS = {
    RATINGS: [(1, 1, 1, 4.0), (2, 1, 1, 2.0)],
    MOVIES: [(1, "False", 100, "en", "text", 1.5, JANUARY, 300, 5, 5.5)],
    MOVIE_GENRE: [(1, 16)],
    GENRE: [(16, "Animation")],
    DATE: [(JANUARY, 1, 1, 1, 1, 2020)],
    CPI: [(JANUARY, 100.5)],
}


@pytest.fixture
def delivery(tmp_path):
    return write_delivery(tmp_path / "delivery")


class SpyWarehouse(Warehouse):
    """Test spy that reopens a warehouse as a new process would, records staged tables and injects failures."""

    def __init__(self, warehouse, failed_stagings=0, crash_after_publishing=None):
        super().__init__(warehouse.spark, warehouse.location, warehouse.namespace)
        self.staged = []
        self._failed_stagings = failed_stagings
        self._crash_after_publishing = crash_after_publishing

    def stage(self, table, df):
        self.staged.append(table)
        if table is RATINGS and self.staged.count(table) <= self._failed_stagings:
            raise OSError("storage is away")
        return super().stage(table, df)

    def publish(self, *versions):
        super().publish(*versions)
        if versions[0].table is self._crash_after_publishing:
            raise OSError("process is killed")


def assert_loaded(warehouse):
    for table, expected in EXPECTED_LOADED_ROWS.items():
        assert_rows_equal(warehouse.read(table), expected)
    assert not [name for name in warehouse.table_names() if name.startswith("stage_")]


def test_one_invalid_row_quarantines_entire_batch(spark, warehouse):
    warehouse.create_table(RATINGS)
    source_df = spark.createDataFrame(
        [(1, 1, 2.0, 1), (1, None, 2.0, 1)], ddl(RATINGS_FILE.columns)
    )
    outcome = merge_or_quarantine_ratings(warehouse, source_df, "monday")
    assert (outcome["accepted"], outcome["bad_rows"], outcome["rows_after"]) == (
        False,
        1,
        0,
    )
    assert warehouse.quarantined(RATINGS).count() == 2


def test_repair_quarantines_removed_rows_and_is_idempotent(spark, warehouse):
    warehouse.create_table(RATINGS)
    existing_rows = [(1, 1, 1, 2.0), (2, 1, 1, 9.0), (3, 1, 1, NAN), (4, 2, 1, None)]
    warehouse.publish(
        warehouse.prepare(RATINGS, spark.createDataFrame(existing_rows, RATINGS.schema))
    )
    for _ in range(2):
        repair_ratings(warehouse)
        assert_rows_equal(warehouse.read(RATINGS), [(1, 1, 1, 9.0), (4, 2, 1, None)])
        assert warehouse.quarantined(RATINGS).count() == 2


def shaped_ratings(spark, *rows):
    return shaping.ratings(
        spark.createDataFrame(list(rows), ddl(RATINGS_FILE.columns)).coalesce(1)
    )


def test_small_batch_rewrites_only_affected_file(spark, warehouse):
    warehouse.create_table(RATINGS)
    target_df = spark.range(0, 4_000, 1, 4).selectExpr(
        "id user_movie_id", "id user_id", "1L movie_id", "1D rating"
    )
    warehouse.publish(warehouse.prepare(RATINGS, target_df))
    files_before = set(warehouse.read(RATINGS).inputFiles())

    warehouse.stage(
        RATINGS,
        shaped_ratings(spark, (7, 1, 5.0, 9), (7, 1, 3.0, 8), (7, 2, 4.0, 9)).rows,
    )
    version = prepare_merge(warehouse, RATINGS)
    assert (version.rows.count(), version.row_count) == (1_001, 4_001)
    assert_rows_equal(warehouse.read(RATINGS), target_df.collect())
    warehouse.publish(version)
    assert files_before < set(warehouse.read(RATINGS).inputFiles())

    reopened = Warehouse(spark, warehouse.location, warehouse.namespace)
    assert (
        merge_delivery(
            reopened, RATINGS, shaped_ratings(spark, (8, 2, 2.0, 9)), "new"
        ).rows.count()
        == 1
    )
    for rating in (2.5, 3.5, 4.5):
        merge_delivery(
            reopened, RATINGS, shaped_ratings(spark, (3_999, 1, rating, 9)), "changed"
        )
    upserted_rows = [
        (7, 7, 1, 5.0),
        (3_999, 3_999, 1, 4.5),
        (4_002, 7, 2, 4.0),
        (4_003, 8, 2, 2.0),
    ]
    assert_rows_equal(
        reopened.read(RATINGS),
        target_df.filter("user_id NOT IN (7, 3999)").collect() + upserted_rows,
    )

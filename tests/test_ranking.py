"""Tests for ranks, running totals and as-of joins against pure Python, including a group that spans partitions."""

import random
import statistics
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelmart.operators.ranking import (
    histogram_median,
    number_rows,
    ranked_histogram,
    top_k,
)
from reelmart.operators.timeseries import join_as_of
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(1)
ROWS = [
    (i, _rng.choice(["hot"] * 9 + ["a", "z", None]), _rng.randrange(60))
    for i in range(400)
]
ROWS += [(400, "single", 5), (401, "pair", 1), (402, "pair", 4)]
GROUPS = {group: [row for row in ROWS if row[1] == group] for _, group, _ in ROWS}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id int, team string, value int")


def expected_numbered_rows(group_rows: list[tuple]) -> list[tuple]:
    group_rows = sorted(group_rows, key=lambda row: (-row[2], row[0]))
    running_totals = list(accumulate(row[2] for row in group_rows))
    return [
        (*row, i + 1, len(group_rows), running_totals[i], running_totals[-1])
        for i, row in enumerate(group_rows)
    ]


def test_global_row_numbers_and_running_totals(rows):
    assert_rows_equal(
        number_rows(rows, [F.desc("value"), "id"], weight="value"),
        expected_numbered_rows(ROWS),
    )


def test_row_numbers_and_running_totals_per_group(rows):
    expected = [
        row
        for group_rows in GROUPS.values()
        for row in expected_numbered_rows(group_rows)
    ]
    assert_rows_equal(
        number_rows(rows, [F.desc("value"), "id"], ["team"], weight="value"), expected
    )


def test_top_k_returns_first_k_rows_per_group(rows):
    expected = [
        row[:4]
        for group_rows in GROUPS.values()
        for row in expected_numbered_rows(group_rows)[:3]
    ]
    assert_rows_equal(top_k(rows, 3, [F.desc("value"), "id"], ["team"]), expected)


def test_medians_are_exact(rows):
    expected = [
        (team, statistics.median(float(row[2]) for row in GROUPS[team]))
        for team in GROUPS
    ]
    histogram_df = ranked_histogram(rows, "value", ["team"])
    assert_rows_equal(
        histogram_df.groupBy("team").agg(histogram_median("value")), expected
    )


def test_tied_values_share_their_mean_rank(rows):
    expected = []
    for team, group_rows in GROUPS.items():
        values = sorted(row[2] for row in group_rows)
        expected += [
            (team, v, values.index(v) + (values.count(v) + 1) / 2) for v in set(values)
        ]
    assert_rows_equal(
        ranked_histogram(rows, "value", ["team"]).select("team", "value", "mean_rank"),
        expected,
    )


def test_as_of_join_matches_latest_date_on_or_before_query_date(spark):
    series_dates = [
        date(2001, 12, 31),
        date(2002, 1, 1),
        date(2002, 1, 20),
        date(2005, 3, 1),
    ]
    query_dates = [
        None,
        date(2099, 1, 1),
        *(d + timedelta(offset) for d in series_dates for offset in (-1, 0, 1, 400)),
    ]
    series_df = spark.createDataFrame([(day,) for day in series_dates], "known date")
    query_df = spark.createDataFrame([(day,) for day in query_dates], "asked date")
    expected = [
        (day, max((d for d in series_dates if day and d <= day), default=None))
        for day in query_dates
    ]
    assert_rows_equal(join_as_of(query_df, series_df, "asked", "known"), expected)

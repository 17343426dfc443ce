"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from reelmart.analytics.audience import approx_genre_audience
from reelmart.analytics.box_office import PERCENTILES, approx_box_office_quantiles
from reelmart.model import MOVIES_FILE
from reelmart.operators.profiling import estimated_distinct_counts, most_frequent
from reelmart.plans.deliveries import approx_most_rated_movies, approx_movie_profile
from reelmart.sql import HAS_BOTH_IDS, HAS_VALID_TIMESTAMP, RATING_DATE, is_number
from tests.support import assert_rows_equal, query


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_per_column(spark, data_dir):
    estimates = {
        name: counts
        for name, *counts in approx_movie_profile(spark, data_dir).collect()
    }
    assert sorted(estimates) == sorted(MOVIES_FILE.columns)
    for name, sql_type in MOVIES_FILE.columns.items():
        has_value = (
            is_number(name)
            if sql_type in ("float", "double")
            else f"{name} IS NOT NULL"
        )
        counts_sql = (
            f"SELECT count(*), count(DISTINCT {name}) FROM raw_movies WHERE {has_value}"
        )
        ((n_values, n_distinct),) = query(data_dir, counts_sql)
        assert estimates[name] == [n_values, pytest.approx(n_distinct, rel=0.03)]


def test_approx_distinct_count_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    estimate = estimated_distinct_counts(spark.range(10**6)).first()
    assert estimate.approx_distinct == pytest.approx(10**6, rel=0.03)


def test_genre_audience_counts_distinct_users(spark, data_dir):
    exact_counts = query(
        data_dir,
        f"""SELECT genre_id, period, count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest([strftime({RATING_DATE}, '%Y-%m'), strftime({RATING_DATE}, '%Y'), 'all'])
                      AS period FROM raw_ratings WHERE {HAS_BOTH_IDS} AND {HAS_VALID_TIMESTAMP})
            JOIN stored_movie_genre USING (movie_id) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(approx_genre_audience(spark, data_dir).collect())
    assert estimates == [
        (*fields, pytest.approx(n_users, rel=0.03)) for *fields, n_users in exact_counts
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = query(
        data_dir,
        """SELECT year(release_date) // 10 * 10, metric, list(amount ORDER BY amount)
           FROM stored_movies UNPIVOT (amount FOR metric IN (budget, revenue))
           WHERE amount > 0 AND release_date IS NOT NULL GROUP BY ALL""",
    )
    amounts = {(decade, metric): values for decade, metric, values in groups}
    estimates = approx_box_office_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in estimates} == {
        (*group, pct) for group in amounts for pct in PERCENTILES
    }
    for decade, metric, pct, n_values, amount in estimates:
        values = amounts[decade, metric]
        ranks = range(bisect_left(values, amount) + 1, bisect_right(values, amount) + 1)
        assert n_values == len(values)
        assert any(
            abs(rank - n_values * pct / 100) <= 0.005 * n_values + 1 for rank in ranks
        )


def test_most_rated_movies_are_exact_within_sketch_capacity(spark, data_dir):
    count_rows = query(
        data_dir, "SELECT batch_no, movie_id, count(*) FROM raw_ratings GROUP BY ALL"
    )
    exact_counts = {
        (batch_no, movie_id): n
        for batch_no, movie_id, n in count_rows
        if movie_id is not None
    }
    estimates = sorted(approx_most_rated_movies(spark, data_dir).collect())
    assert all(
        row.approx_rows == exact_counts[row.batch_no, row.movie_id] for row in estimates
    )
    for batch in {batch_no for batch_no, _ in exact_counts}:
        counts = sorted(
            (n for (batch_no, _), n in exact_counts.items() if batch_no == batch),
            reverse=True,
        )
        actual = [
            (row.rank_no, row.approx_rows, row.batch_rows)
            for row in estimates
            if row.batch_no == batch
        ]
        assert actual == [
            (rank, n, sum(counts)) for rank, n in enumerate(counts[:20], start=1)
        ]


def test_most_frequent_finds_heavy_hitters_and_counts_uniform_groups_beyond_sketch_capacity(
    spark,
):
    unique_items_df = spark.range(100, 400_100).select(
        F.explode(F.lit(["peaked", "flat"])).alias("shape"), "id"
    )
    heavy_hitters_df = spark.range(0, 6_000).select(
        F.lit("peaked"), F.floor(F.sqrt(F.col("id") / 1_000))
    )
    result_df = most_frequent(
        unique_items_df.union(heavy_hitters_df), "id", 3, by="shape"
    )
    assert_rows_equal(
        result_df.filter("shape = 'flat'").select("id", "approx_rows"),
        [(100, 1), (101, 1), (102, 1)],
    )
    assert sorted(
        result_df.filter("shape = 'peaked'")
        .select("rank_no", "id", "approx_rows")
        .collect()
    ) == [
        (rank, item, pytest.approx(n, abs=40))
        for rank, item, n in ((1, 1, 3000), (2, 2, 2000), (3, 0, 1000))
    ]

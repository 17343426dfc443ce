"""Movie rating trends over time.

Ratings are pre-aggregated by movie and period before any window function. This limits skew: even
the most popular movie has at most one row per period in its window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_index
from reelmart.operators.ranking import top_k
from reelmart.ratings import rating_date, read_rating_events, read_valid_ratings


def _aggregate_by_period(events: DataFrame, period: Column) -> DataFrame:
    totals = events.groupBy("movie_id", period).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("stars")
    )
    return totals.withColumn("mean_rating", F.col("stars") / F.col("n_ratings"))


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's ratings by month, with running and trailing three-calendar-month means.

    Months without ratings are omitted. All means are over individual ratings, not monthly means.
    """
    month = F.trunc(rating_date(), "month").alias("month_start")
    by_month = Window.partitionBy("movie_id").orderBy("month_no")
    running = by_month.rangeBetween(Window.unboundedPreceding, 0)
    trailing = by_month.rangeBetween(-2, 0)
    return (
        _aggregate_by_period(read_rating_events(spark, data_dir), month)
        .withColumn("month_no", month_index("month_start"))
        .withColumns(
            {
                "running_ratings": F.sum("n_ratings").over(running),
                "running_mean": F.sum("stars").over(running)
                / F.sum("n_ratings").over(running),
                "trailing_mean": F.sum("stars").over(trailing)
                / F.sum("n_ratings").over(trailing),
            }
        )
        .drop("stars", "month_no")
    )


def weekly_trending_movies(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top `k` movies per week by week-over-week growth in distinct users.

    Weeks start on Monday. Ratings are assigned to weeks by event time, regardless of how late they
    arrive.
    """
    previous_week = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth = F.col("n_users") - F.col("previous_users")
    trending_movies = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id", F.trunc(rating_date(), "week").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("n_users"))
        .withColumn(
            "previous_users", F.coalesce(F.sum("n_users").over(previous_week), F.lit(0))
        )
        .filter(growth > 0)
    )
    return top_k(
        trending_movies, k, [growth.desc(), "movie_id"], ["week_start"]
    ).select("week_start", "rank_no", "movie_id", "n_users", "previous_users")


def rating_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 28,
    spike_factor: int = 10,
    min_ratings: int = 20
) -> DataFrame:
    """Detect spikes in a movie's daily rating count, such as those caused by a coordinated campaign.

    A spike has at least `min_ratings` ratings and exceeds `spike_factor` times the movie's daily
    average over the preceding `lookback_days`.
    """
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    return (
        _aggregate_by_period(
            read_rating_events(spark, data_dir), rating_date().alias("rating_date")
        )
        .withColumn("day_no", F.unix_date("rating_date"))
        .withColumns(
            {
                "prior_ratings": F.coalesce(
                    F.sum("n_ratings").over(lookback_window), F.lit(0)
                ),
                "prior_mean": F.sum("stars").over(lookback_window)
                / F.sum("n_ratings").over(lookback_window),
            }
        )
        .filter(F.col("n_ratings") >= min_ratings)
        .filter(
            lookback_days * F.col("n_ratings") > spike_factor * F.col("prior_ratings")
        )
        .drop("stars", "day_no")
    )

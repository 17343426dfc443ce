"""Audience reports: user activity, genre affinity, retention and reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_index
from reelmart.operators.joins import lookup
from reelmart.operators.profiling import SKETCH_PRECISION
from reelmart.ratings import (
    has_both_ids,
    has_valid_timestamp,
    rating_date,
    read_current_ratings,
    read_rating_events,
    read_valid_ratings,
)
from reelmart.scratch import output_folder, write_and_read
from reelmart.sources.dataset import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the month of each user's first rating.

    Each user is aggregated to a set of active months, whose size is bounded by the date range.
    Cohort size is the maximum of `active_users`, since every member is active in the first month.
    """
    cohort_month = F.array_min("months").alias("cohort_month")
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    return (
        read_valid_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc(rating_date(), "month")).alias("months"))
        .select(cohort_month, F.explode("months").alias("month"))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's rating counts, rating statistics, active period and peak daily activity.

    Re-rating a movie increases `n_ratings` but not `n_movies`. Dates are in UTC.
    """
    events = read_rating_events(spark, data_dir)
    rating_stats = events.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.timestamp_seconds(F.min("rated_at")).alias("first_at"),
        F.timestamp_seconds(F.max("rated_at")).alias("last_at"),
    )
    activity_stats = (
        events.groupBy("user_id", rating_date())
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.max("count").alias("busiest_day_ratings"),
        )
    )
    return rating_stats.join(activity_stats, "user_id")


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean per genre, relative to their overall baseline.

    `rating_share` is the fraction of the user's ratings in the genre. An `affinity` above 1 means
    the user rates the genre higher than their overall mean.
    """
    ratings = read_current_ratings(spark, data_dir)
    baselines = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_all"), F.avg("rating").alias("mean_all")
    )
    by_genre = (
        lookup(ratings, read_table(spark, data_dir, "stored_movie_genre"), ["movie_id"])
        .groupBy("user_id", "genre_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    return by_genre.join(baselines, "user_id").select(
        *by_genre.columns,
        (F.col("n_ratings") / F.col("n_all")).alias("rating_share"),
        (F.col("mean_rating") / F.col("mean_all")).alias("affinity"),
    )


def monthly_audience_sketches(
    raw_ratings: DataFrame, movie_genres: DataFrame
) -> DataFrame:
    """Compute `n_rows` and a HyperLogLog sketch of `users` (at most 16 KB) per genre and month."""
    valid_events = raw_ratings.filter(has_both_ids() & has_valid_timestamp())
    return (
        lookup(valid_events, movie_genres, ["movie_id"])
        .groupBy("genre_id", F.trunc(rating_date(), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )


def audiences_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, yearly and all-time audience estimates. Returning users count once."""
    periods = [F.date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy")] + [
        F.lit("all")
    ]
    return (
        sketches.withColumn("period_name", F.explode(F.array(*periods)))
        .groupBy("genre_id", "period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_genre_audience(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per genre by month, year and overall, from saved monthly sketches.

    `period_name` is a month, a year or 'all'. `n_rows` is exact, and `approx_users` is typically
    within 1% of the true count.
    """
    sketches = monthly_audience_sketches(
        read_table(spark, data_dir, "raw_ratings"),
        read_table(spark, data_dir, "stored_movie_genre"),
    )
    saved_sketches = write_and_read(
        sketches, output_folder(spark, "audience-sketches", output)
    )
    return audiences_from_sketches(saved_sketches)

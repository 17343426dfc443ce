"""Streaming aggregates of rating activity that stay correct for arbitrarily late data.

With unbounded lateness, Spark could never evict aggregation state. The running totals are therefore
stored only in the result table, and each micro-batch's partial aggregates are merged into it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.joins import lookup
from reelmart.ratings import (
    has_valid_timestamp,
    is_like,
    is_valid_rating,
    rating_date,
    filter_valid_ratings,
)
from reelmart.scratch import output_folder
from reelmart.sources.dataset import read_table
from reelmart.streaming.ingest import LIVE_PERIOD, REPLAY_PERIOD, distinct_ratings
from reelmart.streaming.runner import for_each_arrival, replay_in_order
from reelmart.streaming.sinks import LiveTable, add_up

# Mean rating for a table that stores the sum of its ratings in `stars`; null if there are no ratings.
MEAN_RATING = "try_divide(stars, n_ratings) AS mean_rating"

# Merge intervals into sessions. An interval starts a new session unless it overlaps an earlier
# interval or follows one by at most `gap` seconds.
_JOIN_UP_SPANS = """
    SELECT user_id, opened_at AS first_at, max(last_at) AS last_at,
           sum(n_rows) AS n_rows, sum(n_ratings) AS n_ratings, sum(stars) AS stars
    FROM (SELECT *, max(if(first_at - reached <= {gap}, NULL, first_at))
                    OVER (PARTITION BY user_id ORDER BY first_at) AS opened_at
          FROM (SELECT *, max(last_at) OVER (PARTITION BY user_id ORDER BY first_at
                                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM merging))
    GROUP BY user_id, opened_at
"""


class DailyMovieRatings:
    """Aggregates deduplicated ratings per movie and UTC day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: timedelta = LIVE_PERIOD,
        **options,
    ) -> None:
        self._folder = folder
        self._table = LiveTable(
            spark,
            folder,
            "movie_id bigint, rating_date date, n_ratings bigint, stars double, n_likes bigint",
            key=["movie_id", "rating_date"],
            combine=add_up(
                ["movie_id", "rating_date"], ["n_ratings", "stars", "n_likes"]
            ),
            shown=f"movie_id, rating_date, n_ratings, {MEAN_RATING}, n_likes",
            **options,
        )
        self._counted = distinct_ratings(spark, f"{folder}/counted", period)

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return for_each_arrival(filter_valid_ratings(ratings), self._folder, self._add)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, ratings: DataFrame, epoch: int) -> None:
        new_ratings = self._counted.add(ratings, epoch)
        totals = new_ratings.groupBy(
            "movie_id", rating_date().alias("rating_date")
        ).agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("stars"),
            F.count_if(is_like()).alias("n_likes"),
        )
        self._table.update(totals, epoch)


class GenreTraffic:
    """Aggregates ratings per genre over sliding windows of `days` days, starting at each UTC midnight."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movie_genres: DataFrame,
        days: int = 7,
        **options,
    ) -> None:
        self._folder = folder
        self._links = movie_genres
        self._days = days
        self._table = LiveTable(
            spark,
            folder,
            "genre_id bigint, window_start date, n_ratings bigint, stars double",
            key=["genre_id", "window_start"],
            combine=add_up(["genre_id", "window_start"], ["n_ratings", "stars"]),
            shown=f"genre_id, window_start, n_ratings, {MEAN_RATING}",
            **options,
        )

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return for_each_arrival(
            ratings.filter(is_valid_rating() & has_valid_timestamp()),
            self._folder,
            self._add,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, ratings: DataFrame, epoch: int) -> None:
        """Update the totals, pre-aggregating by day to limit fan-out from the join and the windows."""
        daily_movie_totals = ratings.groupBy(
            "movie_id", rating_date().alias("day")
        ).agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
        daily_genre_totals = (
            lookup(daily_movie_totals, self._links, ["movie_id"])
            .groupBy("genre_id", "day")
            .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars"))
        )
        window_starts = F.sequence(F.date_sub("day", self._days - 1), "day")
        self._table.update(
            daily_genre_totals.withColumn(
                "window_start", F.explode(window_starts)
            ).drop("day"),
            epoch,
        )


class RatingSessions:
    """Groups each user's ratings into sessions of consecutive rows at most `gap` seconds apart.

    A late row can merge two sessions. Rows in the same `gap`-second time bucket always share a
    session, so they are pre-aggregated. Even the most active user therefore contributes only one
    row per bucket to the window function that merges sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: int = 1800, **options
    ) -> None:
        self._folder = folder
        self._gap = gap
        self._table = LiveTable(
            spark,
            folder,
            "user_id bigint, first_at bigint, last_at bigint, n_rows bigint, n_ratings bigint, stars double",
            key=["user_id"],
            combine=_JOIN_UP_SPANS.format(gap=int(gap)),
            shown="user_id, timestamp_seconds(first_at) AS first_at, "
            f"timestamp_seconds(last_at) AS last_at, n_rows, {MEAN_RATING}",
            **options,
        )

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        valid_events = ratings.filter(
            F.col("user_id").isNotNull() & has_valid_timestamp()
        )
        return for_each_arrival(valid_events, self._folder, self._add)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, ratings: DataFrame, epoch: int) -> None:
        valid_rating = F.when(is_valid_rating(), F.col("rating"))
        bucket_totals = ratings.groupBy(
            "user_id", F.floor(F.col("rated_at") / self._gap).alias("slot")
        ).agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            F.count("*").alias("n_rows"),
            F.count(valid_rating).alias("n_ratings"),
            F.sum(valid_rating).alias("stars"),
        )
        self._table.update(bucket_totals.drop("slot"), epoch)


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts and means per movie from the ratings stream, including late data."""
    job = DailyMovieRatings(
        spark, output_folder(spark, "daily-movie-ratings"), REPLAY_PERIOD
    )
    replay_in_order(job.writer, read_table(spark, data_dir, "raw_ratings"))
    return job.read()


def stream_genre_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each genre's rating traffic over a seven-day sliding window of the ratings stream.

    This measures load rather than user preference, so duplicate and anonymous rows are included.
    """
    movie_genres = read_table(spark, data_dir, "stored_movie_genre")
    job = GenreTraffic(spark, output_folder(spark, "genre-traffic"), movie_genres)
    replay_in_order(job.writer, read_table(spark, data_dir, "raw_ratings"))
    return job.read()


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ratings stream per user with a 30-minute inactivity gap.

    Open sessions are included. The mean covers only ratings within the valid range.
    """
    job = RatingSessions(spark, output_folder(spark, "rating-sessions"))
    replay_in_order(job.writer, read_table(spark, data_dir, "raw_ratings"))
    return job.read()

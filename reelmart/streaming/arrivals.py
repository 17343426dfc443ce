"""Streaming jobs that handle late-arriving data. Deliveries must arrive in `batch_no` order.

Results depend on `batch_no`, not on how Spark splits the stream into micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.dates import SECONDS_PER_DAY
from reelmart.model import RAW_RATINGS
from reelmart.operators.joins import lookup
from reelmart.ratings import (
    has_both_ids,
    has_valid_timestamp,
    is_valid_rating,
    rating_date,
)
from reelmart.scratch import cached, output_folder
from reelmart.sources.dataset import read_table
from reelmart.sources.filesystem import OwnFolder
from reelmart.sources.journal import Journal
from reelmart.sources.reports import create_report_df
from reelmart.streaming.activity import MEAN_RATING
from reelmart.streaming.runner import for_each_arrival, replay_in_order
from reelmart.streaming.sinks import AppendLog, LiveTable, add_up


class LateRatings:
    """Aggregates on-time ratings per day and routes late rows to the side table `late_rows`.

    A row is late if it is more than `allowed_days` behind the maximum event time of earlier
    deliveries. A watermark would apply the same rule but drop those rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_days: int = 7, **options
    ) -> None:
        self._folder = folder
        self._allowed_seconds = allowed_days * SECONDS_PER_DAY
        self._newest_times = Journal(spark, f"{folder}/newest-times")
        self._totals = LiveTable(
            spark,
            f"{folder}/totals",
            "rating_date date, n_on_time bigint, n_late bigint, n_ratings bigint, stars double",
            key=["rating_date"],
            combine=add_up(
                ["rating_date"], ["n_on_time", "n_late", "n_ratings", "stars"]
            ),
            shown=f"rating_date, n_on_time, n_late, {MEAN_RATING}",
            **options,
        )
        self.late_rows = AppendLog(spark, f"{folder}/late", RAW_RATINGS.schema)

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return for_each_arrival(
            ratings.filter(has_valid_timestamp()), self._folder, self._add
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _add(self, ratings: DataFrame, epoch: int) -> None:
        is_late = self._is_late(ratings, epoch)
        on_time_rating = F.when(~is_late & is_valid_rating(), F.col("rating"))
        totals = ratings.groupBy(rating_date().alias("rating_date")).agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.count(on_time_rating).alias("n_ratings"),
            F.sum(on_time_rating).alias("stars"),
        )
        self.late_rows.append(ratings.filter(is_late), epoch)
        self._totals.update(totals, epoch)

    def _is_late(self, ratings: DataFrame, epoch: int) -> Column:
        """Build this epoch's lateness predicate and save each delivery's max event time for the next."""
        previous_state = self._newest_times.get(str(epoch - 1)) or {}
        max_event_times = {int(batch_no): ts for batch_no, ts in previous_state.items()}
        epoch_max_times = dict(
            ratings.groupBy("batch_no").agg(F.max("rated_at")).collect()
        )
        for batch_no, ts in epoch_max_times.items():
            max_event_times[batch_no] = max(ts, max_event_times.get(batch_no, ts))
        if self._newest_times.get(str(epoch)) is None:
            self._newest_times.put(str(epoch), max_event_times)

        cutoffs = []
        for batch_no in epoch_max_times:
            prior_max_time = max(
                (ts for prior_no, ts in max_event_times.items() if prior_no < batch_no),
                default=0,
            )
            cutoffs += [F.lit(batch_no), F.lit(prior_max_time - self._allowed_seconds)]
        return (
            F.col("rated_at")
            < F.create_map(*cutoffs).cast("map<int, bigint>")[F.col("batch_no")]
        )


class RatingsAwaitingMovies:
    """Buffers each rating until its movie is stored or delivered, then appends it to `released`.

    An unbounded stream-stream join would keep every rating in state indefinitely, with all of a
    popular movie's ratings in one partition. This job buffers only pending ratings, in a table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored_movies: DataFrame
    ) -> None:
        self._spark, self._folder = spark, folder
        self._stored = stored_movies.select(
            "movie_id", F.lit(None).cast("int").alias("known_from")
        )
        self._announced = AppendLog(
            spark, f"{folder}/movies", "movie_id bigint, known_from int"
        )
        self._waiting_after = Journal(spark, f"{folder}/journal")
        self._own_folders: list[OwnFolder] = []
        self.released = AppendLog(
            spark, f"{folder}/released", f"{RAW_RATINGS.schema}, known_from int"
        )

    def writer(self, ratings: DataFrame, movies: DataFrame) -> DataStreamWriter:
        """Return a writer for the union of both streams, where a null `user_id` marks a movie event."""
        movie_events = movies.select(F.col("id").alias("movie_id"), "batch_no").dropna()
        events = ratings.filter(has_both_ids()).unionByName(
            movie_events, allowMissingColumns=True
        )
        return for_each_arrival(events, self._folder, self._add)

    def pending(self) -> DataFrame:
        """Return the ratings whose movie has not arrived yet."""
        return self._waiting(self._waiting_after.last_number("epoch_"))

    def read(self) -> DataFrame:
        """Count the immediately released, delayed and pending ratings for each rated movie."""
        status = F.when(F.col("known_from") > F.col("batch_no"), "delayed").otherwise(
            "direct"
        )
        released = self.released.read().select("movie_id", status.alias("fate"))
        pending = self.pending().select("movie_id", F.lit("pending"))
        counts = (
            F.count_if(F.col("fate") == name).alias(f"n_{name}")
            for name in ("direct", "delayed", "pending")
        )
        return released.union(pending).groupBy("movie_id").agg(*counts)

    def _waiting(self, epoch: int | None) -> DataFrame:
        entry = self._waiting_after.get(f"epoch_{epoch}")
        if entry is None:
            return create_report_df(self._spark, [], RAW_RATINGS.schema)
        return self._spark.read.schema(RAW_RATINGS.schema).parquet(entry["folder"])

    def _add(self, batch_df: DataFrame, epoch: int) -> None:
        if self._waiting_after.get(f"epoch_{epoch}") is not None:
            return
        ratings = batch_df.filter(has_both_ids())
        movie_events = batch_df.filter(~has_both_ids())

        existing_movies = self._stored.union(self._announced.read(last=epoch - 1))
        incoming_movies = movie_events.groupBy("movie_id").agg(
            F.min("batch_no").alias("known_from")
        )
        self._announced.append(
            incoming_movies.join(existing_movies, "movie_id", "left_anti"), epoch
        )
        known_movies = self._stored.union(self._announced.read(last=epoch)).withColumn(
            "is_known", F.lit(True)
        )

        joined = lookup(
            self._waiting(epoch - 1).unionByName(ratings),
            known_movies,
            ["movie_id"],
            "left",
        )
        is_known = F.col("is_known").isNotNull()
        pending_folder = OwnFolder(self._spark, self._folder, "waiting")
        with cached(joined):
            self.released.append(joined.filter(is_known).drop("is_known"), epoch)
            joined.filter(~is_known).select(*RAW_RATINGS.columns).write.parquet(
                pending_folder.location
            )
        self._waiting_after.put(f"epoch_{epoch}", {"folder": pending_folder.location})
        self._own_folders.append(pending_folder)
        if len(self._own_folders) > 2:
            self._own_folders.pop(0).remove()


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals of the ratings stream, routing rows over a week late to a side table."""
    job = LateRatings(spark, output_folder(spark, "late-ratings"))
    replay_in_order(job.writer, read_table(spark, data_dir, "raw_ratings"))
    return job.read()


def stream_ratings_await_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each streamed rating until its movie's metadata arrives, and report counts by status."""
    ratings, movies, stored_movies = (
        read_table(spark, data_dir, name)
        for name in ("raw_ratings", "raw_movies", "stored_movies")
    )
    job = RatingsAwaitingMovies(
        spark, output_folder(spark, "awaiting-ratings"), stored_movies
    )
    replay_in_order(job.writer, ratings, movies)
    return job.read()

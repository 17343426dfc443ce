"""Interpretable audience segments for marketing: clusters of users with similar genre distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.models.clustering import sparse_vector, with_segment
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import number_rows
from reelmart.ratings import read_seen_pairs
from reelmart.scratch import frees_scratch, materialize, output_folder
from reelmart.sources.dataset import read_table


def _compute_genre_shares(
    user_movies: DataFrame, movie_genres: DataFrame, min_movies: int
) -> DataFrame:
    """Compute `n_movies` and each genre's `share` per active user. A user's shares sum to 1."""
    movie_counts = user_movies.groupBy("user_id").agg(F.count("*").alias("n_movies"))
    return (
        lookup(user_movies, movie_genres, ["movie_id"])
        .groupBy("user_id", "genre_id")
        .count()
        .join(movie_counts.filter(F.col("n_movies") >= min_movies), "user_id")
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("user_id"))
        )
    )


def _vectorize_genre_shares(genre_shares: DataFrame) -> DataFrame:
    """Convert each user's genre shares to a sparse `vector` with one dimension per genre."""
    genre_indices = number_rows(
        genre_shares.select("genre_id").distinct(), ["genre_id"]
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("row_no") - 1).alias("axis"), "share"))
    )
    vector = sparse_vector(
        F.col("group_rows"), F.col("entries.axis"), F.col("entries.share")
    )
    return (
        lookup(genre_shares, genre_indices, ["genre_id"])
        .groupBy("user_id", "n_movies", "group_rows")
        .agg(entries.alias("entries"))
        .select("user_id", "n_movies", vector.alias("vector"))
    )


def _profile_segments(user_segments: DataFrame, genre_shares: DataFrame) -> DataFrame:
    """Compute `n_users` and each genre's `mean_share` per segment."""
    segment_sizes = user_segments.groupBy("segment_no").agg(
        F.count("*").alias("n_users")
    )
    return (
        genre_shares.join(user_segments, "user_id")
        .groupBy("segment_no", "genre_id")
        .agg(F.sum("share").alias("share"))
        .join(segment_sizes, "segment_no")
        .select(
            "segment_no",
            "n_users",
            "genre_id",
            (F.col("share") / F.col("n_users")).alias("mean_share"),
        )
    )


@frees_scratch
def audience_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 8,
    min_movies: int = 10,
    output: str | None = None
) -> DataFrame:
    """Cluster active users by the genre distribution of the movies they rate.

    Returns each user's `segment_no`. Also writes a profile of each segment (size and mean genre
    shares) to show how the segments differ.
    """
    movie_genres = read_table(spark, data_dir, "stored_movie_genre")
    genre_shares = materialize(
        _compute_genre_shares(
            read_seen_pairs(spark, data_dir), movie_genres, min_movies
        )
    )
    user_segments = materialize(
        with_segment(
            materialize(_vectorize_genre_shares(genre_shares)), "user_id", k, starts=3
        )
    )
    _profile_segments(user_segments, genre_shares).write.parquet(
        output_folder(spark, "segment-profiles", output)
    )
    return user_segments

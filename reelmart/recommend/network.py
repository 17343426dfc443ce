"""Graph algorithms on the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import RATED_PAIR
from reelmart.operators.graphs import EdgesByEnd, core_degrees
from reelmart.ratings import union_entities, read_current_ratings, read_likes
from reelmart.scratch import frees_scratch, materialize


@frees_scratch
def movie_walk_rank(
    spark: SparkSession, data_dir: str, *, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank using a movie-user-movie random walk over likes.

    Each step continues with probability `damping`, and otherwise restarts at a uniformly random movie.
    """
    likes_df = materialize(read_likes(spark, data_dir))
    n_likes = F.count("*").alias("n_likes")
    movies_df = materialize(likes_df.groupBy("movie_id").agg(n_likes))
    uniform_score = 1 / max(movies_df.count(), 1)
    movies_df = movies_df.withColumn("score", F.lit(uniform_score))
    contribution = F.avg(F.col("score") / F.col("n_likes")).alias("per_movie")
    score = ((1 - damping) * uniform_score + damping * F.sum("per_movie")).alias(
        "score"
    )
    with EdgesByEnd(likes_df, "user_id") as edges_by_user, EdgesByEnd(
        likes_df, "movie_id"
    ) as edges_by_movie:
        for _ in range(steps):
            users_df = (
                edges_by_movie.join(movies_df, "n_likes")
                .groupBy("user_id")
                .agg(n_likes, contribution)
            )
            updated_df = (
                edges_by_user.join(users_df, "n_likes")
                .groupBy("movie_id")
                .agg(n_likes, score)
            )
            movies_df = materialize(updated_df, replacing=movies_df)
    return movies_df


@frees_scratch
def dense_rating_core(
    spark: SparkSession, data_dir: str, *, min_movies: int = 5, min_users: int = 10
) -> DataFrame:
    """Find the bipartite k-core: the largest subgraph where every node has enough ratings for training.

    Returns one row per user and per movie in the core, with its degree within the core as `n_pairs`.
    """
    edges_df = materialize(read_current_ratings(spark, data_dir).select(*RATED_PAIR))
    users_df, movies_df = core_degrees(
        edges_df, {"user_id": min_movies, "movie_id": min_users}
    )
    return union_entities(users_df, movies_df).withColumnRenamed("degree", "n_pairs")

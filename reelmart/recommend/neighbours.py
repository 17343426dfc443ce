"""Neighbourhood-based collaborative filtering: item-item and user-user similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.statistics import rounded_desc
from reelmart.model import RATED_PAIR
from reelmart.operators.joins import symmetrize_pairs, lookup
from reelmart.operators.minhash import find_similar_sets
from reelmart.operators.overlap import count_shared_members
from reelmart.operators.ranking import top_k
from reelmart.ratings import is_like, read_current_ratings, read_seen_pairs
from reelmart.scratch import frees_scratch, materialize, output_folder, write_and_read
from reelmart.session import task_count

# Likes per partition: enough to justify the task overhead, but few enough for their candidates to fit in memory.
_FEWEST_LIKES, _MOST_LIKES = 10_000, 250_000


def movie_neighbours(
    ratings_df: DataFrame, k: int = 10, min_common_users: int = 3
) -> DataFrame:
    """Return each movie's `k` nearest neighbours by cosine similarity. `ratings_df` must be materialized."""
    norms_df = ratings_df.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating")))
    )
    pairs_df = count_shared_members(
        ratings_df, "movie_id", "user_id", min_common_users, weight="rating"
    )
    for side in ("a", "b"):
        pairs_df = lookup(
            pairs_df, norms_df.toDF(f"item_{side}", f"norm_{side}"), [f"item_{side}"]
        )
    scored_df = pairs_df.select(
        F.col("item_a").alias("movie_id"),
        F.col("item_b").alias("similar_id"),
        F.col("n_shared").alias("common_users"),
        (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"),
    )
    order_by = [rounded_desc("similarity"), "similar_id"]
    return top_k(
        symmetrize_pairs(scored_df, "movie_id", "similar_id"), k, order_by, ["movie_id"]
    ).select("movie_id", "rank_no", "similar_id", "common_users", "similarity")


@frees_scratch
def similar_movies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each movie's ten nearest neighbours based on user ratings.

    `similarity` is the cosine similarity of two movies' rating vectors over all users. Pairs with
    fewer than three `common_users` are excluded, since their similarity could be due to chance.
    """
    neighbours_df = movie_neighbours(materialize(read_current_ratings(spark, data_dir)))
    return write_and_read(neighbours_df, output_folder(spark, "similar-movies", output))


@frees_scratch
def item_based_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Recommend to each user the top `k` unrated movies most similar to the movies they liked.

    A candidate's `score` sums its similarity to each liked movie that has it as a top-ten neighbour.
    Users with no candidates are omitted; `popular_unseen_movies` covers all users.
    """
    ratings_df = materialize(read_current_ratings(spark, data_dir))
    neighbour_list = F.collect_list(F.struct("similar_id", "similarity")).alias(
        "nearest"
    )
    neighbours_df = materialize(
        movie_neighbours(ratings_df).groupBy("movie_id").agg(neighbour_list)
    )
    likes_df = ratings_df.filter(is_like())
    similar_df = lookup(likes_df, neighbours_df, ["movie_id"]).select(
        "user_id", "nearest.similar_id", "nearest.similarity"
    )
    # Union in seen movies with a null similarity, so aggregation, exclusion and ranking share one shuffle.
    seen_df = read_seen_pairs(spark, data_dir).select(
        "user_id", F.array("movie_id"), F.lit(None)
    )
    candidates_df = (
        similar_df.union(seen_df)
        .repartition(
            task_count(spark, likes_df.count(), _FEWEST_LIKES, _MOST_LIKES), "user_id"
        )
        .select(
            "user_id",
            "similarity",
            F.posexplode("similar_id").alias("place", "movie_id"),
        )
        .withColumn("similarity", F.get("similarity", "place"))
        .groupBy(*RATED_PAIR)
        .agg(
            F.sum("similarity").alias("score"),
            F.bool_or(F.isnull("similarity")).alias("is_seen"),
        )
        .filter("NOT is_seen")
    )
    ranked_df = top_k(
        candidates_df, k, [rounded_desc("score"), "movie_id"], ["user_id"]
    )
    return ranked_df.select("user_id", "rank_no", "movie_id", "score")


@frees_scratch
def similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_movies: int = 20,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Find pairs of active users whose sets of rated movies have high Jaccard similarity.

    Matches suggest similar taste or one household with two accounts. Rating values are ignored.
    MinHash misses about 1% of pairs at the `min_jaccard` threshold, but all reported values are exact.
    """
    seen_df = read_seen_pairs(spark, data_dir)
    active_users_df = (
        seen_df.groupBy("user_id").count().filter(F.col("count") >= min_movies)
    )
    members_df = materialize(
        lookup(seen_df, active_users_df, ["user_id"], "left_semi").toDF(
            "set_id", "member"
        )
    )
    return find_similar_sets(members_df, min_jaccard).toDF(
        "user_a", "user_b", "common_movies", "jaccard"
    )

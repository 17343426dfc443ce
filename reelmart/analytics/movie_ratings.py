"""Movie-level reports on the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import decade
from reelmart.functions.statistics import rounded_desc, histogram_stddev
from reelmart.model import RATED_PAIR, RATINGS
from reelmart.operators.joins import lookup
from reelmart.operators.quality import count_equals, require_passed, run_checks
from reelmart.operators.ranking import (
    histogram_median,
    number_rows,
    ranked_histogram,
    top_k,
)
from reelmart.ratings import is_like, read_current_ratings, read_seen_pairs
from reelmart.scratch import materialize, output_folder, write_and_read
from reelmart.session import task_count
from reelmart.sources.dataset import read_table

# The catalogue head is the most-rated movies that together make up this percentage of the total audience.
HEAD_PERCENT = 80

# Ratings per task: enough to amortise task overhead, few enough to fit their users at every grain in memory.
_FEWEST_RATINGS, _MOST_RATINGS = 25_000, 250_000


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each movie's current ratings: count, mean, standard deviation, exact median and like share.

    A like is four stars or more. Rated movies missing from the movie dimension have a null title.
    """
    rating, count = F.col("rating"), F.col("count")
    summary = (
        ranked_histogram(read_current_ratings(spark, data_dir), "rating", ["movie_id"])
        .groupBy("movie_id")
        .agg(
            F.sum(count).alias("n_ratings"),
            (F.sum(count * rating) / F.sum(count)).alias("mean_rating"),
            histogram_stddev(rating, count).alias("stddev_rating"),
            histogram_median("rating").alias("median_rating"),
            (F.sum(F.when(is_like(), count).otherwise(0)) / F.sum(count)).alias(
                "like_share"
            ),
        )
    )
    with_titles = summary.join(
        read_table(spark, data_dir, "stored_movies"), "movie_id", "left"
    )
    return with_titles.select("movie_id", "title", *summary.drop("movie_id").columns)


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, *, k: int = 10, prior_ratings: int = 25
) -> DataFrame:
    """Return the top `k` movies per genre by Bayesian average rating.

    Each score is smoothed with `prior_ratings` pseudo-ratings at the global mean, so that a few very
    high ratings do not outrank many good ones.
    """
    totals = materialize(
        read_current_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("n_ratings")).scalar()
    score = (F.col("stars") + prior_ratings * global_mean) / (
        F.col("n_ratings") + prior_ratings
    )
    scored = totals.withColumn("score", score).join(
        read_table(spark, data_dir, "stored_movies"), "movie_id"
    )
    candidates = scored.join(
        read_table(spark, data_dir, "stored_movie_genre"), "movie_id"
    )
    return top_k(
        candidates, k, [rounded_desc("score"), "movie_id"], ["genre_id"]
    ).select("genre_id", "rank_no", "movie_id", "title", "n_ratings", "score")


def ratings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, distinct users and distinct movies by language and decade, with subtotals.

    `grain` distinguishes subtotal nulls from those of unknown or undated movies. Each movie belongs
    to one cube cell, so its totals are additive. Users are repartitioned into bounded-size tasks
    first, then exploded to the four grains and deduplicated within each task.
    """
    language, release_decade = dims = ("original_language", "release_decade")
    grouping_sets = {
        "language_decade": dims,
        "language": [language],
        "decade": [release_decade],
        "all": [],
    }
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(F.when(F.lit(name in keys), F.col(name)).alias(name) for name in dims),
        )
        for grain, keys in grouping_sets.items()
    ]

    def explode_grains(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*grain_structs)), *df.drop(*dims).columns)

    movies = read_table(spark, data_dir, "stored_movies").withColumn(
        release_decade, decade("release_date")
    )
    ratings = lookup(
        read_current_ratings(spark, data_dir), movies, ["movie_id"], "left"
    )
    ratings = materialize(ratings.select(*dims, *RATED_PAIR, "rating"))
    num_partitions = task_count(spark, ratings.count(), _FEWEST_RATINGS, _MOST_RATINGS)
    users = explode_grains(
        ratings.select(*dims, "user_id").repartition(num_partitions, "user_id")
    ).distinct()
    totals = ratings.groupBy(*dims, "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    totals_and_users = explode_grains(totals).unionByName(
        users, allowMissingColumns=True
    )
    return totals_and_users.groupBy("grain", *dims).agg(
        F.sum("n").alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        F.count("movie_id").alias("n_movies"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    )


def ratings_wide_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a denormalised ratings table with movie title, release date, genres and ticket-price index.

    Analysts can query it without joins. The dimensions are joined to each other first, so the fact
    table is joined only once. The job fails if the output and fact table row counts differ.
    """
    ratings, movies, movie_genres, genres, cpi = (
        read_table(spark, data_dir, f"stored_{name}")
        for name in ("ratings", "movies", "movie_genre", "genre", "cpi")
    )
    sorted_genres = F.sort_array(F.collect_list(F.struct("genre_id", "genre_name")))
    genre_names = (
        lookup(movie_genres, genres, ["genre_id"])
        .groupBy("movie_id")
        .agg(F.concat_ws("|", sorted_genres["genre_name"]).alias("genre_names"))
    )
    movie_attributes = materialize(
        lookup(
            movies.withColumn("date_cd", F.trunc("release_date", "month")),
            cpi,
            ["date_cd"],
            "left",
        )
        .select(
            "movie_id",
            "title",
            "release_date",
            F.col("consumer_price_index").alias("release_index"),
        )
        .join(genre_names, "movie_id", "full_outer")
    )
    wide_df = (
        lookup(ratings, movie_attributes, ["movie_id"], "left")
        .fillna({"genre_names": ""})
        .select(
            *RATINGS.columns, "title", "release_date", "genre_names", "release_index"
        )
    )
    output_df = write_and_read(wide_df, output_folder(spark, "ratings-wide", output))
    row_count_check = count_equals(
        "ratings_wide", "rows_match_fact", "true", ratings.count()
    )
    require_passed(run_checks({"ratings_wide": output_df}, [row_count_check]))
    return output_df


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by audience size and split them into head and long tail by cumulative share.

    Audience size is the number of distinct users who rated the movie, and may be zero. A movie is
    `in_head` if the movies ranked above it account for less than `HEAD_PERCENT` of the total.
    """
    views = read_seen_pairs(spark, data_dir).select(
        "movie_id", F.lit(1).alias("n_users")
    )
    catalogue = read_table(spark, data_dir, "stored_movies").select(
        "movie_id", F.lit(0)
    )
    audiences = (
        views.union(catalogue)
        .groupBy("movie_id")
        .agg(F.sum("n_users").alias("n_users"))
    )
    preceding_total = F.col("running_weight") - F.col("n_users")
    return number_rows(
        audiences, [F.desc("n_users"), "movie_id"], weight="n_users"
    ).select(
        "movie_id",
        "n_users",
        F.col("row_no").alias("rank_no"),
        F.try_divide("running_weight", "group_weight").alias("cumulative_share"),
        (preceding_total * 100 < F.col("group_weight") * HEAD_PERCENT).alias("in_head"),
    )

"""Reports on production companies and franchises, which are only available in the raw movie metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.values import exact_sum
from reelmart.movies import read_movie_rows
from reelmart.operators.cleaning import drop_incomplete, first_per_key
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import number_rows
from reelmart.operators.unnesting import explode_elements_with_id
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.dataset import read_for_parsing


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (movie, studio) pair found in any of the raw movie records."""
    raw_movies = read_for_parsing(spark, data_dir, "raw_movies").filter(
        F.col("id").isNotNull()
    )
    credits = explode_elements_with_id(
        raw_movies, "production_companies", "studio", F.col("id").alias("movie_id")
    )
    return credits.groupBy("movie_id", "studio_id").agg(
        F.min("studio_name").alias("studio_name")
    )


@frees_scratch
def studio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each studio's movie count and revenue. A co-production counts fully for every studio.

    A movie's revenue is the maximum across its raw records. `top_movie_id` is the studio's
    highest-grossing movie.
    """
    raw_movies = read_movie_rows(spark, data_dir)
    revenues = (
        raw_movies.filter(F.col("revenue") > 0)
        .groupBy("movie_id")
        .agg(F.max("revenue").alias("revenue"))
    )
    # Highest revenue first, with ties broken by lowest movie id.
    top_movie_sort_key = F.when(
        F.col("revenue").isNotNull(), F.struct("revenue", F.bitwise_not("movie_id"))
    )
    return (
        lookup(_read_credits(spark, data_dir), revenues, ["movie_id"], "left")
        .groupBy("studio_id")
        .agg(
            F.min("studio_name").alias("studio_name"),
            F.count("*").alias("n_movies"),
            F.count("revenue").alias("n_with_revenue"),
            exact_sum("revenue").alias("total_revenue"),
            F.max_by("movie_id", top_movie_sort_key).alias("top_movie_id"),
        )
    )


@frees_scratch
def coproduction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group studios into connected components of the co-production graph.

    Linking each of a movie's studios to the one with the lowest id yields the same components as
    linking every pair.
    """
    credits = materialize(_read_credits(spark, data_dir).drop("studio_name"))
    min_studio_ids = credits.groupBy("movie_id").agg(F.min("studio_id").alias("other"))
    edges = lookup(credits, min_studio_ids, ["movie_id"]).withColumnRenamed(
        "studio_id", "node"
    )
    return connected_components(edges).toDF("studio_id", "group_id", "group_size")


@frees_scratch
def franchise_sequels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's revenue with that of the previous and first movies in its franchise.

    A franchise is a collection of two or more movies, after deduplicating each movie to its latest
    batch. A ratio is null if either revenue is unknown.
    """
    raw_movies = read_movie_rows(spark, data_dir).withColumnRenamed(
        "belongs_to_collection", "collection_id"
    )
    dedup_order = [
        F.desc("batch_no"),
        F.desc("revenue"),
        "collection_id",
        "release_date",
    ]
    movies = first_per_key(
        drop_incomplete(raw_movies, ["collection_id", "release_date"]),
        ["movie_id"],
        dedup_order,
    )
    known_revenue = F.when(F.col("revenue") > 0, F.col("revenue")).alias("revenue")
    movies = number_rows(
        movies.select("movie_id", "collection_id", "release_date", known_revenue),
        ["release_date", "movie_id"],
        within=["collection_id"],
    ).filter(F.col("group_rows") > 1)
    previous = movies.select(
        "collection_id",
        (F.col("row_no") + 1).alias("row_no"),
        F.col("release_date").alias("previous_date"),
        F.col("revenue").alias("previous_revenue"),
    )
    first = movies.filter(F.col("row_no") == 1).select(
        "collection_id", F.col("revenue").alias("first_revenue")
    )
    return lookup(
        movies.join(previous, ["collection_id", "row_no"], "left"),
        first,
        ["collection_id"],
    ).select(
        "movie_id",
        "collection_id",
        F.col("row_no").cast("int").alias("film_no"),
        F.datediff("release_date", "previous_date").alias("days_since_previous"),
        (F.col("revenue") / F.col("previous_revenue")).alias("ratio_to_previous"),
        (F.col("revenue") / F.col("first_revenue")).alias("ratio_to_first"),
    )

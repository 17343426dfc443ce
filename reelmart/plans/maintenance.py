"""Detect and repair integrity issues caused by merging without deletes or foreign key constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.record_lists import parse_list
from reelmart.functions.text import normalize_name
from reelmart.functions.values import is_filled
from reelmart.model import DATE, GENRE, MOVIE_GENRE, MOVIES, RATED_PAIR, RATINGS
from reelmart.operators.joins import lookup
from reelmart.plans.workspace import warehouse_from_snapshot
from reelmart.sources.dataset import read_for_parsing, read_table
from reelmart.sources.warehouse import Version, Warehouse

# Maps each relation to its (referencing table, referenced table).
FOREIGN_KEYS = {
    "rating_movie": (RATINGS, MOVIES),
    "link_movie": (MOVIE_GENRE, MOVIES),
    "link_genre": (MOVIE_GENRE, GENRE),
    "movie_date": (MOVIES, DATE),
}


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign key value missing from its dimension, with its referencing row count.

    The warehouse does not enforce foreign keys, so this audits those in `FOREIGN_KEYS`. Null keys
    are ignored.
    """
    orphan_dfs = []
    for relation, (source, target) in FOREIGN_KEYS.items():
        (key,) = target.key
        referencing_df = read_table(spark, data_dir, f"stored_{source.name}").filter(
            F.col(key).isNotNull()
        )
        orphan_dfs.append(
            referencing_df.groupBy(key)
            .agg(F.count("*").alias("n_rows"))
            .join(
                read_table(spark, data_dir, f"stored_{target.name}"), key, "left_anti"
            )
            .select(
                F.lit(relation).alias("relation"),
                F.col(key).cast("string").alias("missing_key"),
                "n_rows",
            )
        )
    return reduce(DataFrame.union, orphan_dfs)


def stale_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored genre links that are missing from the movie's latest parsable genre list.

    An empty list makes all of a movie's links stale. Null or unparsable lists are ignored.
    """
    genre_last_seen_df = (
        read_for_parsing(spark, data_dir, "raw_movies")
        .select(
            F.col("id").alias("movie_id"),
            "batch_no",
            parse_list("genres").alias("genres"),
        )
        .filter(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
        .select("movie_id", "batch_no", F.inline_outer("genres"))
        .groupBy("movie_id", F.col("id").alias("genre_id"))
        .agg(F.max("batch_no").alias("listed_in"))
    )
    latest_batch_df = genre_last_seen_df.groupBy("movie_id").agg(
        F.max("listed_in").alias("last_batch")
    )
    links_df = read_table(spark, data_dir, "stored_movie_genre").join(
        genre_last_seen_df, ["movie_id", "genre_id"], "left"
    )
    return (
        lookup(links_df, latest_batch_df, ["movie_id"])
        .filter(~F.col("listed_in").eqNullSafe(F.col("last_batch")))
        .select("movie_id", "genre_id", "last_batch")
    )


def duplicate_movie_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that share a title and release year but have different ids.

    Titles are compared after normalizing case and whitespace. Every movie in a duplicate group is
    returned, with `kept_id` set to the id that has the most votes.
    """
    match_keys = ["match_title", "release_year"]
    movies_df = (
        read_table(spark, data_dir, "stored_movies")
        .filter(F.col("release_date").isNotNull())
        .withColumns(
            {
                "match_title": normalize_name("title"),
                "release_year": F.year("release_date"),
            }
        )
        .filter(F.col("match_title") != "")
    )
    most_votes_then_smallest_id = F.struct("vote_count", F.bitwise_not("movie_id"))
    duplicate_groups_df = (
        movies_df.groupBy(*match_keys)
        .agg(
            F.max_by("movie_id", most_votes_then_smallest_id).alias("kept_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(movies_df, duplicate_groups_df, match_keys).select(
        "movie_id", *match_keys, "kept_id", "group_size"
    )


def repair_ratings(warehouse: Warehouse) -> Version:
    """Deduplicate the ratings by user and movie, and publish the result.

    Each pair keeps its earliest id and its latest non-missing rating. Removed rows are written to
    the ratings quarantine under the new version's name.
    """
    stored_df = warehouse.read(RATINGS)
    id_if_rated = F.when(is_filled(F.col("rating"), "double"), F.col("user_movie_id"))
    deduplicated_df = stored_df.groupBy(*RATED_PAIR).agg(
        F.min("user_movie_id").alias("user_movie_id"),
        F.max_by("rating", id_if_rated).alias("rating"),
        (F.count("*") - 1).alias("rows_removed"),
    )
    version = warehouse.prepare(RATINGS, deduplicated_df)
    retained_ids_df = version.rows.filter(F.col("rows_removed") > 0).select(
        *RATED_PAIR, F.col("user_movie_id").alias("kept_id")
    )
    duplicates_df = lookup(stored_df, retained_ids_df, RATED_PAIR).filter(
        F.col("user_movie_id") != F.col("kept_id")
    )
    warehouse.quarantine(
        RATINGS,
        duplicates_df.withColumn("reason", F.lit("repeated pair")),
        version.name,
    )
    warehouse.publish(version)
    return version


def repair_repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ratings fact table to remove duplicates left by retried loads.

    Each user-movie pair keeps its earliest id and its latest non-missing rating. `rows_removed`
    counts the duplicates dropped for that pair.
    """
    return repair_ratings(warehouse_from_snapshot(spark, data_dir, [RATINGS])).rows

"""Profile and validate raw historical batches."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import MOVIE_LISTS, RATINGS_FILE, RAW_TABLES
from reelmart.operators.constraints import constraint_report
from reelmart.operators.joins import lookup
from reelmart.operators.profiling import (
    estimated_distinct_counts,
    most_frequent,
    numeric_profile,
)
from reelmart.operators.unnesting import count_unparsable, flatten_lists
from reelmart.scratch import output_folder, write_and_read
from reelmart.sources.dataset import read_for_parsing, read_table

log = logging.getLogger(__name__)

COMPARED_COLUMNS = (
    "budget",
    "original_language",
    "release_date",
    "revenue",
    "title",
    "vote_count",
)


def flatten_record_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the genre, studio, country and language lists of all movie rows into one table.

    Returns one row per list element, including duplicates, with its position, key and name. Unparsable
    lists are skipped, and their count is logged.
    """
    movies = read_for_parsing(spark, data_dir, "raw_movies")
    log.info("unparsable lists: %s", count_unparsable(movies, MOVIE_LISTS))
    return flatten_lists(movies, MOVIE_LISTS, F.col("id").alias("movie_id"))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw ratings, per batch and overall.

    `batch_scope` is a batch number or 'all'. Null and NaN count as missing, and are excluded from
    the exact distinct count and the value range.
    """
    ratings = read_table(spark, data_dir, "raw_ratings")
    profile = numeric_profile(ratings, list(RATINGS_FILE.columns), by="batch_no")
    return profile.withColumnRenamed("scope", "batch_scope")


def approx_movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every metadata column in one pass, without shuffling raw values.

    `n_filled` is exact, and `approx_distinct` is typically within 1%.
    """
    return estimated_distinct_counts(
        read_table(spark, data_dir, "raw_movies").drop("batch_no")
    )


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Find each batch's most-rated movies in bounded memory, to detect hot keys before a load.

    The error in `approx_rows` is below 0.006% of the batch's exact `batch_rows`.
    """
    ratings = read_table(spark, data_dir, "raw_ratings")
    return most_frequent(ratings, "movie_id", k, by="batch_no").withColumnRenamed(
        "group_rows", "batch_rows"
    )


def delivery_constraint_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count violations of the warehouse's required-column, key and length constraints per batch.

    Every rule is reported for every batch, pass or fail, and the report is written to `output`.
    """
    reports = (
        constraint_report(
            read_table(spark, data_dir, f"raw_{table.name}"), table, by=["batch_no"]
        )
        .select(F.lit(table.name).alias("table_name"), "*")
        .drop("n_rows")
        for table in RAW_TABLES
    )
    report = reduce(DataFrame.union, reports)
    return write_and_read(report, output_folder(spark, "constraint-report", output))


def movie_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in which each batch differs from a stored movie, before it is overwritten.

    Returns one row per batch and movie. `change_type` is 'new' if the movie is not stored, 'changed'
    if any of its rows differs in one of `COMPARED_COLUMNS`, and 'same' otherwise.
    """
    incoming = read_table(spark, data_dir, "raw_movies").withColumnRenamed(
        "id", "movie_id"
    )
    stored = read_table(spark, data_dir, "stored_movies").select(
        "movie_id", F.struct(*COMPARED_COLUMNS).alias("stored")
    )
    is_stored = F.col("stored").isNotNull()
    changed_cols = (
        F.when(
            F.bool_or(is_stored & ~F.col(name).eqNullSafe(F.col("stored")[name])), name
        )
        for name in COMPARED_COLUMNS
    )
    change_type = (
        F.when(~F.col("is_stored"), "new")
        .when(F.col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    return (
        lookup(
            incoming.filter(F.col("movie_id").isNotNull()), stored, ["movie_id"], "left"
        )
        .groupBy("batch_no", "movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(is_stored).alias("is_stored"),
            F.concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .select(
            "batch_no",
            "movie_id",
            "n_rows",
            change_type.alias("change_type"),
            "changed_columns",
        )
    )

"""Transform source rows into the rows of each staging table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_fields
from reelmart.model import GENRE, MOVIES, RAW_RATINGS
from reelmart.operators.cleaning import (
    conform_to_schema,
    drop_incomplete,
    first_per_key,
)
from reelmart.operators.constraints import violated_rules
from reelmart.operators.joins import lookup
from reelmart.operators.unnesting import explode_elements_with_id
from reelmart.ratings import has_both_ids
from reelmart.tables import Table

MOVIE_TIE_BREAKERS = tuple(
    name for name in MOVIES.columns if name not in ("movie_id", "vote_count")
)


class StagingResult(NamedTuple):
    """Rows to stage, and rejected rows to quarantine with their `reason`."""

    rows: DataFrame
    rejected: DataFrame | None = None


def validate_constraints(df: DataFrame, table: Table) -> StagingResult:
    """Reject rows that violate the table's not-null or maximum length constraints."""
    validated_df = df.withColumn("reason", violated_rules(table))
    return StagingResult(
        validated_df.filter("reason IS NULL").drop("reason"),
        validated_df.filter("reason IS NOT NULL"),
    )


def ratings(source_df: DataFrame) -> StagingResult:
    """Accept every row with a user id and a movie id, including duplicates and invalid ratings.

    No shuffle is required. `user_movie_id` is provisional, and `rated_at` is retained so the merge
    can order by it.
    """
    valid_df = source_df.filter(has_both_ids()).withColumn(
        "user_movie_id", F.monotonically_increasing_id()
    )
    rejected_df = source_df.filter(~has_both_ids()).withColumn(
        "reason", violated_rules(RAW_RATINGS)
    )
    return StagingResult(valid_df, rejected_df)


def movie_candidates(source_df: DataFrame, *extra_cols: Column | str) -> StagingResult:
    """Select the ten dimension columns from rows where all are populated and within length limits."""
    renamed_df = source_df.withColumnsRenamed({"id": "movie_id", "adult": "is_adult"})
    complete_df = conform_to_schema(
        drop_incomplete(renamed_df, list(MOVIES.columns)), MOVIES, *extra_cols
    )
    return validate_constraints(complete_df, MOVIES.staging)


def movie_dedup_order() -> list[Column]:
    """Return the deduplication sort order: vote count descending, then each tie-breaker ascending."""
    return [F.desc("vote_count"), *map(F.asc, MOVIE_TIE_BREAKERS)]


def movies(source_df: DataFrame) -> StagingResult:
    """Validate and deduplicate the source rows to one complete row per movie."""
    candidates_df, rejected_df = movie_candidates(source_df)
    return StagingResult(
        first_per_key(candidates_df, MOVIES.key, movie_dedup_order()), rejected_df
    )


def explode_genres(source_df: DataFrame) -> DataFrame:
    """Explode genre lists into `movie_id`, `genre_id` and `genre_name`, skipping genres without an id."""
    return explode_elements_with_id(
        source_df, "genres", "genre", F.col("id").alias("movie_id")
    )


def genre_names(exploded_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `explode_genres` to one row per named genre, using the minimum name."""
    named_df = exploded_df.filter(F.col("genre_name").isNotNull())
    return named_df.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))


def genres(source_df: DataFrame, *, strict: bool = False) -> StagingResult:
    """Build the genre dimension. With `strict`, names over the length limit are rejected first."""
    exploded_df = explode_genres(source_df)
    valid_df, rejected_df = (
        validate_constraints(exploded_df, GENRE.staging)
        if strict
        else StagingResult(exploded_df)
    )
    return StagingResult(genre_names(valid_df), rejected_df)


def movie_genres(source_df: DataFrame) -> StagingResult:
    """Return distinct movie-genre links, even for movies too incomplete for the movie dimension."""
    links_df = explode_genres(source_df.filter(F.col("id").isNotNull()))
    return StagingResult(links_df.select("movie_id", "genre_id").distinct())


def build_date_dimension(
    source_df: DataFrame, *, require_complete: bool = False
) -> StagingResult:
    """Build one row per release date. With `require_complete`, use only fully populated source rows."""
    filtered_df = drop_incomplete(
        source_df, None if require_complete else ["release_date"]
    )
    return StagingResult(
        filtered_df.select("release_date")
        .distinct()
        .withColumns(calendar_fields("release_date"))
    )


def price_index_rows(source_df: DataFrame) -> DataFrame:
    """Drop rows without a date and apply the warehouse column names. Null index values are kept."""
    return source_df.filter(F.col("obs_date").isNotNull()).select(
        F.col("obs_date").alias("date_cd"),
        F.col("index_value").alias("consumer_price_index"),
    )


def price_index(source_df: DataFrame) -> StagingResult:
    """Accept rows with a unique date. Reject all rows that share a date, even if they are identical."""
    cpi_df = price_index_rows(source_df)
    duplicate_dates_df = _find_duplicate_dates(cpi_df)
    return StagingResult(
        lookup(cpi_df, duplicate_dates_df, ["date_cd"], "left_anti"),
        lookup(cpi_df, duplicate_dates_df, ["date_cd"], "left_semi").withColumn(
            "reason", F.lit("unique date_cd")
        ),
    )


def validate_price_index(source_df: DataFrame) -> StagingResult:
    """Validate a price index delivery, rejecting all of its rows if any date is duplicated."""
    cpi_df = price_index_rows(source_df)
    has_duplicate_dates = _find_duplicate_dates(cpi_df).agg(F.count("*")).scalar() > 0
    rejected_df = cpi_df.filter(has_duplicate_dates).withColumn(
        "reason", F.lit("delivery repeats a date_cd")
    )
    return StagingResult(cpi_df.filter(~has_duplicate_dates), rejected_df)


def _find_duplicate_dates(df: DataFrame) -> DataFrame:
    return df.groupBy("date_cd").count().filter(F.col("count") > 1).select("date_cd")

"""Rating validation rules and the base views used by every report and model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import is_epoch_seconds, utc_date
from reelmart.model import RATED_PAIR, RATINGS_FILE
from reelmart.operators.cleaning import first_per_key
from reelmart.sources.dataset import read_table

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
MIN_LIKE_RATING = 4.0

# Minimum number of ratings a user needs to receive predictions or recommendations.
MIN_ESTABLISHED_RATINGS = 5


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that the rating is within the valid range. Null and NaN do not pass."""
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_like() -> Column:
    return F.col("rating") >= MIN_LIKE_RATING


def has_valid_timestamp() -> Column:
    return is_epoch_seconds(F.col("rated_at"))


def rating_date() -> Column:
    """Return the rating's UTC date. The row must satisfy `has_valid_timestamp`."""
    return utc_date(F.col("rated_at"))


def filter_valid_ratings(raw_df: DataFrame) -> DataFrame:
    """Keep rows with both ids, a valid rating and a valid timestamp. Duplicates are not removed."""
    return raw_df.filter(
        has_both_ids() & is_valid_rating() & has_valid_timestamp()
    ).select(*RATINGS_FILE.columns)


def get_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest row per user and movie, breaking timestamp ties by highest rating."""
    return first_per_key(ratings_df, RATED_PAIR, [F.desc("rated_at"), F.desc("rating")])


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "raw_ratings"))


def read_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated rating events. A user may have several events for the same movie."""
    return read_valid_ratings(spark, data_dir).distinct()


def read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `user_id`, `movie_id` and `rating` from the latest valid stored row per user and movie."""
    return (
        read_table(spark, data_dir, "stored_ratings")
        .filter(has_both_ids() & is_valid_rating())
        .groupBy(*RATED_PAIR)
        .agg(F.max_by("rating", "user_movie_id").alias("rating"))
    )


def read_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-movie pairs whose current rating is at least `MIN_LIKE_RATING`."""
    return read_current_ratings(spark, data_dir).filter(is_like()).select(*RATED_PAIR)


def read_seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct stored user-movie pairs, including those with invalid ratings."""
    stored_df = read_table(spark, data_dir, "stored_ratings")
    return stored_df.filter(has_both_ids()).select(*RATED_PAIR).distinct()


def union_entities(users_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Union user and movie rows into one DataFrame keyed by `entity_type` and `entity_id`."""
    user_entities_df, movie_entities_df = (
        df.select(F.lit(entity_type).alias("entity_type"), "*").withColumnRenamed(
            f"{entity_type}_id", "entity_id"
        )
        for entity_type, df in (("user", users_df), ("movie", movies_df))
    )
    return user_entities_df.unionByName(movie_entities_df)

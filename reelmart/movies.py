"""Movie and ticket price views shared by reports and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import words
from reelmart.functions.values import is_finite
from reelmart.operators.cleaning import first_per_key
from reelmart.operators.timeseries import join_as_of
from reelmart.sources.dataset import read_table


def read_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows with a non-null `movie_id`. A movie may have multiple rows with conflicting values."""
    raw_movies = read_table(spark, data_dir, "raw_movies").withColumnRenamed(
        "id", "movie_id"
    )
    return raw_movies.filter(F.col("movie_id").isNotNull())


def read_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `movie_id` with its latest non-null overview tokenized into `words`."""
    with_overview = read_movie_rows(spark, data_dir).filter(
        F.col("overview").isNotNull()
    )
    latest_records = first_per_key(
        with_overview, ["movie_id"], [F.desc("batch_no"), "overview"]
    )
    return latest_records.select("movie_id", words("overview").alias("words"))


def read_financed_movies(
    spark: SparkSession, data_dir: str, *, dated: bool = True
) -> DataFrame:
    """Read stored movies with a positive budget and revenue. If `dated`, also require a release date."""
    movies = read_table(spark, data_dir, "stored_movies").filter(
        "budget > 0 AND revenue > 0"
    )
    return movies.filter(F.col("release_date").isNotNull()) if dated else movies


def read_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite, positive stored CPI values as `index_date` and `price_index`."""
    cpi = F.col("consumer_price_index")
    return (
        read_table(spark, data_dir, "stored_cpi")
        .filter((cpi > 0) & is_finite(cpi))
        .select(
            F.col("date_cd").alias("index_date"),
            cpi.cast("double").alias("price_index"),
        )
    )


def with_real_amounts(movies: DataFrame, price_index: DataFrame) -> DataFrame:
    """Add `index_date`, plus `real_budget` and `real_revenue` inflation-adjusted to the latest CPI.

    All three are null if there is no index value as of the release date. A non-positive amount
    means unknown, so its adjusted value is also null.
    """
    latest_cpi = price_index.agg(F.max_by("price_index", "index_date")).scalar()
    return join_as_of(movies, price_index, "release_date", "index_date").withColumns(
        {
            f"real_{amount}": F.when(
                F.col(amount) > 0, F.col(amount) * latest_cpi / F.col("price_index")
            )
            for amount in ("budget", "revenue")
        }
    )

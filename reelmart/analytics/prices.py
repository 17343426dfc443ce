"""Ticket-price index and inflation-adjusted box office reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.movies import read_price_index, with_real_amounts
from reelmart.operators.timeseries import forward_fill_daily
from reelmart.sources.dataset import read_table


def cpi_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled monthly price index with its year-over-year ratio.

    `is_filled` flags months that had no valid observation.
    """
    monthly_index = (
        forward_fill_daily(read_price_index(spark, data_dir), "index_date", "day")
        .groupBy(F.trunc("day", "month").alias("month_start"))
        .agg(
            F.max_by("price_index", "day").alias("price_index"),
            F.max("index_date").alias("dated"),
        )
    )
    previous_year = monthly_index.select(
        F.add_months("month_start", 12).alias("month_start"),
        F.col("price_index").alias("before"),
    )
    return monthly_index.join(previous_year, "month_start", "left").select(
        "month_start",
        "price_index",
        (F.col("dated") < F.col("month_start")).alias("is_filled"),
        (F.col("price_index") / F.col("before")).alias("yearly_ratio"),
    )


def inflation_adjusted_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's budget and revenue to the latest ticket prices, for comparison over time.

    Amounts are converted using the index value as of the release date, identified by `index_date`.
    They are null if unknown, or if the release date is missing or predates the index.
    """
    movies = read_table(spark, data_dir, "stored_movies")
    adjusted = with_real_amounts(movies, read_price_index(spark, data_dir))
    return adjusted.select("movie_id", "index_date", "real_budget", "real_revenue")

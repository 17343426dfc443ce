"""Budget and revenue reports. Amounts are nominal, and non-positive values are treated as unknown."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import decade
from reelmart.functions.statistics import correlation, ntile_bucket
from reelmart.functions.values import exact_sum, is_finite
from reelmart.movies import read_financed_movies
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import histogram_median, number_rows, ranked_histogram
from reelmart.ratings import read_current_ratings
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.dataset import read_table
from reelmart.sources.reports import create_report_df

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _revenue_to_budget_ratio() -> Column:
    return (exact_sum("revenue") / exact_sum("budget")).alias("return_multiple")


def _profitable_share() -> Column:
    return (F.count_if(F.col("revenue") > F.col("budget")) / F.count("*")).alias(
        "profitable_share"
    )


def genre_year_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget and revenue by genre and year.

    A movie counts fully in each of its genres, but only once in the yearly and overall totals.
    """
    movies = read_financed_movies(spark, data_dir).withColumn(
        "release_year", F.year("release_date")
    )
    movie_genres = read_table(spark, data_dir, "stored_movie_genre")

    def build_agg_exprs(yearly_grain: str, rollup_grain: str) -> list[Column]:
        return [
            F.when(F.grouping("release_year") == 0, yearly_grain)
            .otherwise(rollup_grain)
            .alias("grain"),
            F.count("*").alias("n_movies"),
            exact_sum("budget").alias("total_budget"),
            exact_sum("revenue").alias("total_revenue"),
            _revenue_to_budget_ratio(),
        ]

    by_genre = (
        movies.join(movie_genres, "movie_id", "left")
        .groupingSets(
            [["genre_id", "release_year"], ["genre_id"]], "genre_id", "release_year"
        )
        .agg(*build_agg_exprs("genre_year", "genre"))
    )
    overall = movies.rollup("release_year").agg(*build_agg_exprs("year", "all"))
    report = by_genre.unionByName(overall, allowMissingColumns=True)
    return report.select("grain", *report.drop("grain").columns)


def release_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and revenue share for each release month within each decade.

    `median_multiple` is the exact median of the revenue-to-budget ratio, so it is robust to
    outliers.
    """
    group_cols = ["release_decade", "release_month"]
    movies = read_financed_movies(spark, data_dir).withColumns(
        {
            "release_decade": decade("release_date"),
            "release_month": F.month("release_date"),
            "multiple": F.try_divide("revenue", "budget"),
        }
    )
    histogram = ranked_histogram(movies, "multiple", group_cols)
    medians = histogram.groupBy(*group_cols).agg(
        histogram_median("multiple").alias("median_multiple")
    )
    decade_revenue = F.sum("revenue").over(Window.partitionBy("release_decade"))
    return (
        movies.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_movies"),
            _profitable_share(),
            exact_sum("revenue").alias("revenue"),
        )
        .join(medians, group_cols)
        .withColumn("revenue_share", F.col("revenue") / decade_revenue)
        .select(
            *group_cols,
            "n_movies",
            "median_multiple",
            "profitable_share",
            "revenue_share",
        )
    )


def budget_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per budget decile, with the lowest budgets in the first decile.

    Deciles are exact, with ties broken by movie id. `return_multiple` is a decile's total revenue
    divided by its total budget.
    """
    movies = read_financed_movies(spark, data_dir, dated=False).select(
        "movie_id", "budget", "revenue"
    )
    return (
        number_rows(movies, ["budget", "movie_id"])
        .groupBy(ntile_bucket(F.col("row_no"), F.col("group_rows"), 10).alias("decile"))
        .agg(
            F.count("*").alias("n_movies"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            _revenue_to_budget_ratio(),
            _profitable_share(),
        )
    )


def approx_box_office_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate budget and revenue percentiles per release decade using bounded-size sketches.

    Each `amount` is an actual value from the data, with a rank error of at most 0.05% of the group
    size.
    """
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        read_table(spark, data_dir, "stored_movies")
        .filter(F.col("release_date").isNotNull())
        .unpivot(
            [decade("release_date").alias("release_decade")],
            ["budget", "revenue"],
            "metric",
            "amount",
        )
        .filter(F.col("amount") > 0)
        .groupBy("release_decade", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("amount", quantiles, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(PERCENTILES)), "amounts")).alias(
                "pct", "amount"
            ),
        )
        .select("release_decade", "metric", "pct", "n_values", "amount")
    )


@frees_scratch
def success_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate revenue with budget, popularity, votes, year and user ratings (Pearson and Spearman).

    Each factor uses the movies with positive revenue and a known value. Revenue is heavily skewed, so
    `spearman` is often more informative than `pearson`. Both are null if either variable is constant.
    """
    factors = {
        "budget": F.when(F.col("budget") > 0, F.col("budget")),
        "popularity": F.col("popularity"),
        "vote_count": F.col("vote_count"),
        "vote_average": F.col("vote_average"),
        "release_year": F.year("release_date"),
        "mean_rating": F.col("mean_rating"),
    }
    ratings = read_current_ratings(spark, data_dir)
    mean_ratings = ratings.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    points = materialize(
        read_table(spark, data_dir, "stored_movies")
        .filter(F.col("revenue") > 0)
        .join(mean_ratings, "movie_id", "left")
        .select(
            F.col("revenue").cast("double").alias("y"),
            *(expr.cast("double").alias(name) for name, expr in factors.items()),
        )
        .unpivot("y", list(factors), "factor", "x")
        .filter(is_finite(F.col("x")))
    )
    axis_values = points.unpivot("factor", ["x", "y"], "axis", "value")
    ranks = materialize(ranked_histogram(axis_values, "value", ["factor", "axis"]))
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis).select(
            "factor", "value", "mean_rank"
        )
        points = lookup(
            points, axis_ranks.toDF("factor", axis, f"{axis}_rank"), ["factor", axis]
        )
    correlations = points.groupBy("factor").agg(
        F.count("*").alias("n_movies"),
        correlation("x", "y").alias("pearson"),
        correlation("x_rank", "y_rank").alias("spearman"),
    )
    all_factors = create_report_df(
        spark, ({"factor": name} for name in factors), "factor string"
    )
    return all_factors.join(correlations, "factor", "left").fillna({"n_movies": 0})


@frees_scratch
def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) and mean revenue of each genre pair.

    Movies are pre-aggregated by their full genre combination, so pairs are generated once per
    combination rather than once per movie. Combination size is bounded by the number of genres.
    """
    movie_genres = read_table(spark, data_dir, "stored_movie_genre")
    known_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    combinations = materialize(
        movie_genres.groupBy("movie_id")
        .agg(F.sort_array(F.collect_list("genre_id")).alias("genres"))
        .join(read_table(spark, data_dir, "stored_movies"), "movie_id")
        .groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            F.count(known_revenue).alias("n_earning"),
            exact_sum(known_revenue).alias("earned"),
        )
    )
    genre_counts = (
        combinations.select(F.explode("genres").alias("genre"), "n")
        .groupBy("genre")
        .sum("n")
    )
    pairs = (
        combinations.withColumn("genre_a", F.explode("genres"))
        .withColumn(
            "genre_b",
            F.explode(F.filter("genres", lambda genre: genre > F.col("genre_a"))),
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("n").alias("n_movies"),
            F.try_divide(F.sum("earned"), F.sum("n_earning")).alias("mean_revenue"),
        )
    )
    expected_count = F.col("n_a") / combinations.agg(F.sum("n")).scalar() * F.col("n_b")
    return (
        pairs.join(genre_counts.toDF("genre_a", "n_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .withColumn("lift", F.col("n_movies") / expected_count)
        .select("genre_a", "genre_b", "n_movies", "lift", "mean_revenue")
    )

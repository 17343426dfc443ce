"""Feature importance of movie attributes for explaining revenue."""

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.record_lists import parse_list
from reelmart.movies import read_movie_rows, read_price_index, with_real_amounts
from reelmart.operators.cleaning import first_per_key
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.reports import create_report_df

FACTORS = ("budget", "genre", "season", "language", "franchise", "studio")

_FOLDS = 5

# Smoothing pseudo-count for target encoding, which shrinks rare levels toward the global mean.
_PRIOR_MOVIES = 3

# Bins per unit of natural-log budget, so each bin is about 65% wider than the previous one.
_BUDGET_LEVELS = 2


def _factor_levels() -> dict[str, Column]:
    """Map each factor to an array column of the movie's categorical levels, defaulting to ['none']."""
    collection = F.col("belongs_to_collection")
    raw_levels = {
        "budget": F.array(F.floor(F.log("real_budget") * _BUDGET_LEVELS)),
        "genre": parse_list("genres")["id"],
        "season": F.array(F.month("release_date")),
        "language": F.array(F.trim("original_language")),
        "franchise": F.array(
            collection.cast("string"), F.when(collection.isNotNull(), "any")
        ),
        "studio": parse_list("production_companies")["id"],
    }
    return {name: _levels_or_default(levels) for name, levels in raw_levels.items()}


def _levels_or_default(levels: Column) -> Column:
    non_null_levels = F.array_distinct(F.array_compact(levels.cast("array<string>")))
    return F.when(F.size(non_null_levels) > 0, non_null_levels).otherwise(
        F.array(F.lit("none"))
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's `fold`, log real revenue (`outcome`) and factor levels from its latest valid row."""
    with_revenue = read_movie_rows(spark, data_dir).filter(
        "revenue > 0 AND release_date IS NOT NULL"
    )
    order_columns = (
        "batch_no",
        "revenue",
        "budget",
        "release_date",
        "original_language",
        "belongs_to_collection",
        "genres",
        "production_companies",
    )
    latest_records = first_per_key(
        with_revenue, ["movie_id"], [F.desc(name) for name in order_columns]
    )
    return (
        with_real_amounts(latest_records, read_price_index(spark, data_dir))
        .filter(F.col("real_revenue").isNotNull())
        .select(
            "movie_id",
            F.pmod(F.xxhash64("movie_id"), _FOLDS).alias("fold"),
            F.log("real_revenue").alias("outcome"),
            *(levels.alias(name) for name, levels in _factor_levels().items()),
        )
    )


def _factor_scores(movies: DataFrame) -> DataFrame:
    """Return each movie's `outcome` and an out-of-fold target encoding of each factor.

    Excluding the movie's own fold prevents target leakage, which would inflate the importance
    of high-cardinality factors such as the studio.
    """
    unpivoted = movies.unpivot(
        ["movie_id", "fold", "outcome"], list(FACTORS), "factor", "levels"
    )
    exploded = unpivoted.withColumn("level", F.explode("levels"))
    level_window = Window.partitionBy("factor", "level")
    out_of_fold_sum = F.sum("excess").over(level_window) - F.col("excess")
    out_of_fold_count = F.sum("n").over(level_window) - F.col("n")
    effects = (
        exploded.withColumn(
            "excess", F.col("outcome") - movies.agg(F.avg("outcome")).scalar()
        )
        .groupBy("factor", "level", "fold")
        .agg(F.sum("excess").alias("excess"), F.count("*").alias("n"))
        .select(
            "factor",
            "level",
            "fold",
            (out_of_fold_sum / (out_of_fold_count + _PRIOR_MOVIES)).alias("effect"),
        )
    )
    return (
        lookup(exploded, effects, ["factor", "level", "fold"])
        .groupBy("movie_id", "fold", "outcome")
        .agg(
            *(
                F.avg(F.when(F.col("factor") == name, F.col("effect"))).alias(name)
                for name in FACTORS
            )
        )
    )


def _covariances(scores: DataFrame) -> tuple[int, np.ndarray]:
    """Return the movie count and the pooled within-fold covariance matrix (factors first, outcome last)."""
    columns = (*FACTORS, "outcome")
    triangle_rows = (
        F.array(*(F.covar_pop(a, b) for b in columns[: i + 1]))
        for i, a in enumerate(columns)
    )
    folds = (
        scores.groupBy("fold")
        .agg(F.count("*").alias("n"), F.concat(*triangle_rows).alias("triangle"))
        .collect()
    )
    n_movies = sum(fold.n for fold in folds)
    lower_triangle = np.zeros((len(columns), len(columns)))
    for fold in folds:
        lower_triangle[np.tril_indices(len(columns))] += (
            np.array(fold.triangle) * fold.n / n_movies
        )
    return n_movies, lower_triangle + np.tril(lower_triangle, -1).T


def _explained_variance(covariances: np.ndarray, factors: tuple[int, ...]) -> float:
    """Return the R-squared of a linear regression of the outcome on the given factors' scores.

    Scores that are not positively correlated with the outcome are treated as noise and excluded.
    """
    predictors = [i for i in factors if covariances[i, -1] > 1e-12]
    if not predictors:
        return 0.0
    outcome_covariances = covariances[predictors, -1]
    coefficients = (
        np.linalg.pinv(covariances[np.ix_(predictors, predictors)])
        @ outcome_covariances
    )
    return float(coefficients @ outcome_covariances / covariances[-1, -1])


def _shapley_value(
    covariances: np.ndarray, factor: int, others: tuple[int, ...]
) -> float:
    """Return a factor's marginal contribution to explained variance, averaged over all factor orderings."""
    return sum(
        (
            _explained_variance(covariances, (*subset, factor))
            - _explained_variance(covariances, subset)
        )
        / (comb(len(others), size) * (len(others) + 1))
        for size in range(len(others) + 1)
        for subset in combinations(others, size)
    )


@frees_scratch
def success_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the variance of log real revenue across `FACTORS`.

    `explained_alone` is the fraction of variance that a factor explains by itself, and
    `explained_uniquely` is its gain over all other factors combined. Factors are correlated (large
    studios have large budgets), so `importance` uses Shapley values to attribute the jointly
    explained variance. The importances sum to the full model's R-squared.
    """
    movies = materialize(_read_outcomes(spark, data_dir))
    n_movies, covariances = _covariances(_factor_scores(movies))

    report_rows = []
    for i, name in enumerate(FACTORS):
        others = tuple(j for j in range(len(FACTORS)) if j != i)
        report_rows.append(
            {
                "factor": name,
                "n_movies": n_movies,
                "importance": _shapley_value(covariances, i, others),
                "explained_alone": _explained_variance(covariances, (i,)),
                "explained_uniquely": _explained_variance(covariances, (*others, i))
                - _explained_variance(covariances, others),
            }
        )
    report_rows.sort(key=lambda row: -row["importance"])
    schema = (
        "rank_no int, factor string, n_movies bigint, "
        "importance double, explained_alone double, explained_uniquely double"
    )
    return create_report_df(
        spark,
        ({"rank_no": rank, **row} for rank, row in enumerate(report_rows, 1)),
        schema,
    )

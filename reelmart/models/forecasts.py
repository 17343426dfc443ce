"""Box office forecasting from pre-release features."""

from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.evaluation import log_area_under_curve, log_error
from reelmart.movies import read_financed_movies
from reelmart.scratch import frees_scratch, materialize
from reelmart.session import task_count
from reelmart.sources.dataset import read_table

# Train/test split date: models train on earlier releases and forecast the rest.
DEFAULT_CUTOFF = date(2015, 1, 1)

# A hit earns at least this many times its budget.
HIT_MULTIPLE = 2

# Smaller budgets are mostly data entry errors, so the models fit them with a separate slope and intercept.
_MIN_PLAUSIBLE_BUDGET = 1_000

# Movies per partition: enough to justify the task overhead of each solver iteration, but few enough to cache.
_FEWEST_MOVIES, _MOST_MOVIES = 100_000, 2_000_000

# The largest vocabulary MLlib can index. The default size would drop rare categorical features.
_MAX_TRAITS = 2**31 - 1


def _read_prerelease_features(
    spark: SparkSession, data_dir: str, label: Column
) -> DataFrame:
    """Return each movie's `label` with its numeric and categorical (`traits`) pre-release features."""
    genres = (
        read_table(spark, data_dir, "stored_movie_genre")
        .groupBy("movie_id")
        .agg(F.collect_list(F.concat(F.lit("genre "), "genre_id")).alias("genres"))
    )
    is_plausible = F.col("budget") >= _MIN_PLAUSIBLE_BUDGET
    categorical_features = F.array(
        F.concat(F.lit("language "), F.trim("original_language")),
        F.concat(F.lit("adult "), F.trim("is_adult")),
        F.concat(F.lit("month "), F.month("release_date")),
        F.concat(F.lit("plausible budget "), is_plausible.cast("string")),
    )
    return materialize(
        read_financed_movies(spark, data_dir)
        .join(genres, "movie_id", "left")
        .select(
            "movie_id",
            "release_date",
            label.cast("double").alias("label"),
            F.log("budget").alias("log_budget"),
            F.log(F.greatest("budget", F.lit(_MIN_PLAUSIBLE_BUDGET))).alias(
                "log_plausible_budget"
            ),
            (F.year("release_date") - 2000).alias("year"),
            F.concat(categorical_features, F.coalesce("genres", F.array())).alias(
                "traits"
            ),
        )
    )


def _forecast(
    movies: DataFrame, cutoff: date, estimator: Estimator, untrained: Column
) -> tuple[DataFrame, float | None]:
    """Train on movies released before `cutoff`; return predictions for the rest and the mean training label.

    Predict `untrained` if the training set is empty, or the training label if it is constant.
    """
    is_train = F.col("release_date") < F.lit(cutoff)
    train = movies.filter(is_train)
    test = movies.filter(~is_train)
    n_movies, mean, labels_vary = train.agg(
        F.count("*"), F.avg("label"), F.min("label") < F.max("label")
    ).first()
    if labels_vary:
        feature_cols = ["log_budget", "log_plausible_budget", "year", "trait_flags"]
        stages = [
            CountVectorizer(
                inputCol="traits", outputCol="trait_flags", vocabSize=_MAX_TRAITS
            ),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
        n_partitions = task_count(
            movies.sparkSession, n_movies, _FEWEST_MOVIES, _MOST_MOVIES
        )
        test = Pipeline(stages=stages).fit(train.coalesce(n_partitions)).transform(test)
        if "probability" in test.columns:
            test = test.withColumn("prediction", vector_to_array("probability")[1])
    else:
        test = test.withColumn("prediction", untrained if mean is None else F.lit(mean))
    return materialize(test.select("movie_id", "label", "prediction")), mean


@frees_scratch
def predict_revenue(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the log revenue of recent movies with ridge regression, and log the error.

    The model is trained on movies released before `cutoff`, using only budget, language, adult flag,
    release date and genres.
    """
    movies = _read_prerelease_features(spark, data_dir, F.log("revenue"))
    ridge = LinearRegression(regParam=0.01, solver="l-bfgs", tol=1e-5)
    forecasts, training_mean = _forecast(
        movies, cutoff, ridge, untrained=F.col("log_budget")
    )
    log_error("revenue", forecasts, "label", "prediction", training_mean)
    return forecasts.toDF("movie_id", "log_revenue", "predicted_log_revenue")


@frees_scratch
def predict_hits(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recent movie's probability of earning at least twice its budget.

    Uses logistic regression with the same features and split as `predict_revenue`, and logs the ROC AUC.
    """
    is_hit = F.col("revenue") >= F.col("budget").cast("decimal(20,0)") * HIT_MULTIPLE
    movies = _read_prerelease_features(spark, data_dir, is_hit)
    logistic = LogisticRegression(regParam=0.005, standardization=False, tol=1e-5)
    forecasts, _ = _forecast(movies, cutoff, logistic, untrained=F.lit(0.5))
    log_area_under_curve("hit", forecasts, "label", "prediction")
    return forecasts.select(
        "movie_id",
        (F.col("label") == 1).alias("is_hit"),
        F.col("prediction").alias("hit_probability"),
    )

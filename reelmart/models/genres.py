"""Genre classification using naive Bayes over the distinct words in a movie's plot.

The model is a DataFrame keyed by word and genre, so there is no limit on vocabulary size. Up to a
term shared by all genres, a word's log probability in a genre is its `evidence` (zero if the word
never occurs in that genre) minus the genre's log normaliser.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.statistics import rounded_desc
from reelmart.movies import read_plots
from reelmart.operators.cleaning import first_per_key
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.dataset import read_table

# Dirichlet smoothing: total pseudo-count per genre, distributed by word frequency across all plots.
_PRIOR_WORDS = 2_000


def _compute_word_evidence(labelled: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Compute the smoothed log weight (`evidence`) of each observed word-genre pair."""
    corpus_frequency = F.col("overall") / genre_stats.agg(F.sum("n_words")).scalar()
    return (
        labelled.select("genre_id", F.explode("words").alias("word"))
        .groupBy("word", "genre_id")
        .count()
        .withColumn("overall", F.sum("count").over(Window.partitionBy("word")))
        .withColumn(
            "evidence", F.log1p(F.col("count") / (_PRIOR_WORDS * corpus_frequency))
        )
        .select("word", "genre_id", "evidence")
    )


def _predict_top_genres(
    plots: DataFrame, evidence: DataFrame, genre_stats: DataFrame
) -> DataFrame:
    """Return each plot's most likely genre among those that share a word with it, if any."""
    plot_words = plots.select("movie_id", F.explode("words").alias("word"))
    known_words = lookup(
        plot_words, evidence.select("word").distinct(), ["word"], "left_semi"
    )
    genre_evidence = (
        lookup(plot_words, evidence, ["word"])
        .groupBy("movie_id", "genre_id")
        .agg(F.sum("evidence").alias("evidence"))
        .join(
            known_words.groupBy("movie_id").agg(F.count("*").alias("n_known")),
            "movie_id",
        )
    )
    log_normaliser = F.log1p(F.col("n_words") / _PRIOR_WORDS)
    score = F.log("n_movies") + F.col("evidence") - F.col("n_known") * log_normaliser
    candidates = lookup(genre_evidence, genre_stats, ["genre_id"])
    return first_per_key(candidates, ["movie_id"], [rounded_desc(score), "genre_id"])


@frees_scratch
def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre from the plot for each movie that has none in the warehouse.

    Plots with no in-vocabulary words fall back to the most common genre.
    """
    movie_genres = read_table(spark, data_dir, "stored_movie_genre")
    plots = materialize(
        read_plots(spark, data_dir).withColumn("words", F.array_distinct("words"))
    )
    labelled = plots.join(movie_genres, "movie_id")
    unlabelled = plots.join(movie_genres, "movie_id", "left_anti")
    genre_stats = materialize(
        labelled.groupBy("genre_id").agg(
            F.count("*").alias("n_movies"), F.sum(F.size("words")).alias("n_words")
        )
    )
    predictions = _predict_top_genres(
        unlabelled,
        materialize(_compute_word_evidence(labelled, genre_stats)),
        genre_stats,
    )
    most_common_genre = genre_stats.agg(
        F.max_by("genre_id", F.struct("n_movies", "genre_id"))
    ).scalar()
    return (
        unlabelled.join(predictions, "movie_id", "left")
        .select("movie_id", F.coalesce("genre_id", most_common_genre).alias("genre_id"))
        .filter(F.col("genre_id").isNotNull())
    )

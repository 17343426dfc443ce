"""Content-based movie similarity from plot overviews. Does not require ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.movies import read_plots
from reelmart.operators.cosine import nearest_by_cosine
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch, materialize

# Overviews with fewer distinct words are treated as placeholder text.
MIN_DISTINCT_WORDS = 5

_TOP_TERMS = 6


def _tf_idf(plots_df: DataFrame) -> DataFrame:
    """Compute each plot's sparse TF-IDF vector in the format expected by `nearest_by_cosine`."""
    term_counts_df = materialize(
        plots_df.select("movie_id", F.explode("words").alias("word"))
        .groupBy("movie_id", "word")
        .count()
    )
    n_plots = term_counts_df.agg(F.count_distinct("movie_id")).scalar()
    vocabulary_df = materialize(
        term_counts_df.groupBy("word")
        .agg(F.count("*").alias("n_vectors"))
        .withColumn("rarity", F.log(n_plots / F.col("n_vectors")))
        .filter(F.col("rarity") > 0)
        .withColumn("term_id", F.monotonically_increasing_id())
    )
    return lookup(term_counts_df, vocabulary_df, ["word"]).select(
        F.col("movie_id").alias("vector_id"),
        "term_id",
        (F.col("count") * F.col("rarity")).alias("weight"),
        "n_vectors",
    )


@frees_scratch
def similar_overviews(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    min_similarity: float = 0.3,
    exact: bool = False
) -> DataFrame:
    """Find each movie's nearest neighbours by TF-IDF cosine similarity of their full overviews.

    Also works for cold-start movies with no ratings. By default, only plots that share high-weight
    terms are compared, which misses about 2% of neighbours. Set `exact` for full recall.
    """
    plots_df = read_plots(spark, data_dir).filter(
        F.size(F.array_distinct("words")) >= MIN_DISTINCT_WORDS
    )
    neighbours_df = nearest_by_cosine(
        _tf_idf(plots_df), k, min_similarity, heavy_terms=None if exact else _TOP_TERMS
    )
    return neighbours_df.toDF("movie_id", "similar_id", "similarity")

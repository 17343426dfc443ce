"""Association rules over liked movies and transition probabilities between rated movies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import RATED_PAIR
from reelmart.operators.joins import symmetrize_pairs, lookup
from reelmart.operators.overlap import collect_chunked_lists, count_shared_members
from reelmart.operators.ranking import number_rows, top_k
from reelmart.ratings import read_likes, read_valid_ratings
from reelmart.scratch import frees_scratch, materialize


def _frequent_triples(
    likes_df: DataFrame, pairs_df: DataFrame, min_users: int
) -> DataFrame:
    """Return `anchor`, `item_a`, `item_b` and `n_shared` for triples liked by at least `min_users` users.

    A triple's anchor is its least-liked movie, and the other two each form a frequent pair with it.
    Among users who like an anchor, co-occurrences are therefore counted only for its frequent partners.
    """
    partners_df = pairs_df.select(
        F.col("item_a").alias("anchor"), F.col("item_b").alias("movie_id")
    )
    partner_likes_df = lookup(
        likes_df, partners_df.select("movie_id").distinct(), ["movie_id"], "left_semi"
    )
    baskets_df = collect_chunked_lists(partner_likes_df, "user_id", "movie_id").toDF(
        "user_id", "basket"
    )
    partner_lists_df = collect_chunked_lists(partners_df, "anchor", "movie_id").toDF(
        "anchor", "partners"
    )
    anchor_likes_df = lookup(
        likes_df.withColumnRenamed("movie_id", "anchor"), partner_lists_df, ["anchor"]
    )
    co_liked = F.explode(F.array_intersect("partners", "basket")).alias("movie_id")
    co_likes_df = materialize(
        lookup(anchor_likes_df, baskets_df, ["user_id"]).select(
            "anchor", "user_id", co_liked
        )
    )
    return count_shared_members(
        co_likes_df, "movie_id", "user_id", min_users, within=["anchor"]
    )


def _antecedent_columns(col_a: str, col_b: str) -> list[Column]:
    return [
        F.least(col_a, col_b).alias("if_movie_a"),
        F.greatest(col_a, col_b).alias("if_movie_b"),
    ]


def _rules_from_pairs(pairs_df: DataFrame, like_counts_df: DataFrame) -> DataFrame:
    """Generate two association rules per pair, with the antecedent's support count as `n_if`."""
    rules_df = symmetrize_pairs(pairs_df, "item_a", "item_b").toDF(
        "if_movie_a", "then_movie", "n_users"
    )
    return lookup(rules_df, like_counts_df.toDF("if_movie_a", "n_if"), ["if_movie_a"])


def _rules_from_triples(triples_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Generate three association rules per triple, with the antecedent's support count as `n_if`."""
    item_cols = ("anchor", "item_a", "item_b")
    rule_structs = (
        F.struct(
            *_antecedent_columns(*(c for c in item_cols if c != consequent)),
            F.col(consequent).alias("then_movie")
        )
        for consequent in item_cols
    )
    rules_df = triples_df.select(
        F.inline(F.array(*rule_structs)), F.col("n_shared").alias("n_users")
    )
    antecedents_df = pairs_df.select(
        *_antecedent_columns("item_a", "item_b"), F.col("n_shared").alias("n_if")
    )
    return lookup(rules_df, antecedents_df, ["if_movie_a", "if_movie_b"])


@frees_scratch
def liked_together_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_users: int = 5,
    min_confidence: float = 0.25
) -> DataFrame:
    """Mine association rules from likes, with one or two movies as the antecedent and one as the consequent.

    `confidence` is the fraction of users liking the antecedent who also like the consequent. `lift`
    divides it by the consequent's like rate among all users with at least one like.
    """
    likes_df = materialize(read_likes(spark, data_dir))
    like_counts_df = likes_df.groupBy("movie_id").count()
    pairs_df = materialize(
        count_shared_members(likes_df, "movie_id", "user_id", min_users).drop("dot")
    )
    rules_df = (
        _rules_from_triples(_frequent_triples(likes_df, pairs_df, min_users), pairs_df)
        .unionByName(
            _rules_from_pairs(pairs_df, like_counts_df), allowMissingColumns=True
        )
        .withColumn("confidence", F.col("n_users") / F.col("n_if"))
        .filter(F.col("confidence") >= min_confidence)
    )
    lift = (
        F.col("confidence")
        * likes_df.agg(F.count_distinct("user_id")).scalar()
        / F.col("n_then")
    )
    return lookup(
        rules_df, like_counts_df.toDF("then_movie", "n_then"), ["then_movie"]
    ).select(
        "if_movie_a",
        "if_movie_b",
        "then_movie",
        "n_users",
        "confidence",
        lift.alias("lift"),
    )


@frees_scratch
def next_movie_transitions(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find the `k` movies most often rated right after each movie, using only first-time ratings.

    `probability` is normalized over all of a movie's outgoing transitions, not just the top `k`.
    """
    first_ratings_df = (
        read_valid_ratings(spark, data_dir)
        .groupBy(*RATED_PAIR)
        .agg(F.min("rated_at").alias("rated_at"))
    )
    sequence_df = number_rows(first_ratings_df, ["user_id", "rated_at", "movie_id"])
    next_df = sequence_df.select(
        "user_id",
        (F.col("row_no") - 1).alias("row_no"),
        F.col("movie_id").alias("next_movie_id"),
    )
    transitions_df = materialize(
        sequence_df.join(next_df, ["row_no", "user_id"])
        .groupBy("movie_id", "next_movie_id")
        .agg(F.count("*").alias("n_users"))
    )
    outgoing_totals_df = transitions_df.groupBy("movie_id").agg(
        F.sum("n_users").alias("n_leaving")
    )
    return (
        top_k(transitions_df, k, [F.desc("n_users"), "next_movie_id"], ["movie_id"])
        .join(outgoing_totals_df, "movie_id")
        .withColumn("probability", F.col("n_users") / F.col("n_leaving"))
        .select("movie_id", "rank_no", "next_movie_id", "n_users", "probability")
    )

"""Nearest-neighbor search over sparse vectors with a cosine similarity threshold.

With terms ordered from rare to common, a unit vector's suffix norm (the `tail` column) is its L2
norm from a given term onward. If `w` is the rarest term that two vectors share, their cosine is at
most the product of their suffix norms at `w`. Only pairs whose product reaches the threshold need
to be compared (the L2 prefix bound of Anastasiu and Karypis, 2014). Suffix norms are small at common
terms, so the long posting lists of those terms are never joined.

That search is exact, but any shared rare term produces a candidate. The cheaper approximate search
buckets each vector by every pair of its top-weighted terms, which unrelated vectors rarely share,
and by any term that can contribute half the threshold alone. It may miss a few neighbors. Pairs are
scored in the task that generates them, and only each vector's top matches are shuffled.

Vectors that differ only in terms unique to them, such as copied or templated texts, are treated as
duplicates. Each duplicate group is searched once through a representative (the `leader` column),
and any `k + 1` members suffice as neighbor candidates, so duplicates add no comparisons.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.statistics import rounded_desc
from reelmart.operators.joins import symmetrize_pairs, lookup, pairs_in_buckets
from reelmart.operators.ranking import top_k
from reelmart.scratch import materialize

# Suffix norms are quantized into levels so that the bound becomes part of the join key.
_LEVELS = 8
_ROUNDING_TOLERANCE = 1e-9


def nearest_by_cosine(
    entries: DataFrame,
    k: int,
    threshold: float,
    shard_vectors: int = 4096,
    heavy_terms: int | None = None,
) -> DataFrame:
    """Find each vector's `k` nearest neighbors with a cosine similarity of at least `threshold`.

    Args:
        entries: Rows of `vector_id`, `term_id`, a positive `weight` and `n_vectors` (document frequency).
            Each vector, such as the words of one text, must fit in a single row.
        threshold: Minimum cosine similarity, in (0, 1].
        shard_vectors: Terms that occur in more vectors than this are sharded for the join.
        heavy_terms: If set, run the approximate search on this many top-weighted terms.
            The returned similarities are still exact.

    Returns:
        Rows of `vector_id`, `neighbour_id` and `similarity`. Ties are broken by the smaller id.
    """
    vectors = materialize(_normalize_vectors(entries))
    groups = vectors.groupBy("fingerprint").agg(
        F.min("vector_id").alias("leader"), F.count("*").alias("size")
    )
    members = materialize(
        lookup(vectors, groups, ["fingerprint"]).select("vector_id", "leader", "size")
    )
    features = {
        "shared_length": F.array_max("terms.tail"),
        "heaviest": _top_weighted_terms(heavy_terms or 0),
    }
    leaders = vectors.withColumns(features).join(
        members.filter(F.col("vector_id") == F.col("leader")), "vector_id"
    )
    arrays = vectors.select(
        "vector_id",
        F.col("terms.term_id").alias("terms"),
        F.col("terms.weight").alias("weights"),
    )

    if heavy_terms is None:
        candidates = _find_candidate_pairs(
            leaders, threshold - _ROUNDING_TOLERANCE, shard_vectors
        ).toDF("a", "b")
        for side in ("a", "b"):
            candidates = lookup(
                candidates,
                arrays.toDF(side, f"terms_{side}", f"weights_{side}"),
                [side],
                "left",
            )
    else:
        candidates = pairs_in_buckets(
            _signatures(leaders, threshold), "vector_id", shard_vectors, arrays
        )
    meets_threshold = F.col("similarity") >= threshold
    cross_group_pairs = symmetrize_pairs(
        _with_similarity(candidates).filter(meets_threshold), "vector_a", "vector_b"
    )
    within_group_pairs = leaders.filter(F.col("size") > 1).select(
        "leader",
        "leader",
        F.least(F.pow("shared_length", 2), F.lit(1.0)).alias("similarity"),
    )
    similar_groups = _top_k_neighbors(cross_group_pairs, k + 1).union(
        within_group_pairs.filter(meets_threshold)
    )

    neighbor_order = [rounded_desc("similarity"), "neighbour_id"]
    top_members = top_k(members, k + 1, ["vector_id"], ["leader"]).select(
        F.col("leader").alias("vector_b"), F.col("vector_id").alias("neighbour_id")
    )
    group_neighbors = lookup(
        similar_groups, top_members, ["vector_b"]
    ).withColumnRenamed("vector_a", "leader")
    member_neighbors = lookup(
        members, top_k(group_neighbors, k + 1, neighbor_order, ["leader"]), ["leader"]
    )
    non_self_pairs = member_neighbors.filter(
        F.col("vector_id") != F.col("neighbour_id")
    )
    return top_k(non_self_pairs, k, neighbor_order, ["vector_id"]).select(
        "vector_id", "neighbour_id", "similarity"
    )


def _normalize_vectors(entries: DataFrame) -> DataFrame:
    """Return each vector's shared `terms` (normalized weights, suffix norms) and their 128-bit `fingerprint`."""
    suffix_window = Window.partitionBy("vector_id").orderBy(
        F.desc("n_vectors"), F.desc("term_id")
    )
    vector_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_squares = F.sum(F.col("weight") * F.col("weight"))
    norm = F.sqrt(sum_squares.over(vector_window))
    normalized_columns = {
        "tail": F.sqrt(sum_squares.over(suffix_window)) / norm,
        "weight": F.col("weight") / norm,
    }
    term = F.struct("term_id", "n_vectors", "weight", "tail")
    return (
        entries.withColumns(normalized_columns)
        .filter(F.col("n_vectors") > 1)
        .groupBy("vector_id")
        .agg(F.sort_array(F.collect_list(term)).alias("terms"))
        .withColumn(
            "fingerprint",
            F.array(*(F.xxhash64(F.lit(seed), "terms") for seed in (0, 1))),
        )
    )


def _find_candidate_pairs(
    vectors: DataFrame, bound: float, shard_vectors: int
) -> DataFrame:
    """Return the pairs whose product of suffix norms at some shared term is at least `bound`.

    The vector with the larger suffix norm is the probe side, and only probes levels that can meet the bound.
    """
    n_shards = F.ceil(F.col("n_vectors") / shard_vectors)
    level = F.floor(F.log("tail") / math.log(bound) * _LEVELS)
    prefix_terms = vectors.select("vector_id", F.inline("terms")).filter(
        F.col("tail") >= bound
    )
    postings = prefix_terms.select(
        "term_id",
        level.alias("level"),
        F.pmod(F.xxhash64("vector_id"), n_shards).alias("shard"),
        F.col("vector_id").alias("other_id"),
        F.col("tail").alias("other_tail"),
    )
    probes = (
        prefix_terms.filter(F.col("tail") >= math.sqrt(bound))
        .withColumn("level", F.explode(F.sequence(level, _LEVELS - level)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
    )
    return (
        lookup(probes, postings, ["term_id", "level", "shard"])
        .filter(
            (F.col("tail") * F.col("other_tail") >= bound)
            & (F.col("vector_id") != F.col("other_id"))
        )
        .select(
            F.least("vector_id", "other_id").alias("vector_a"),
            F.greatest("vector_id", "other_id").alias("vector_b"),
        )
        .distinct()
    )


def _top_weighted_terms(n_terms: int) -> Column:
    sorted_terms = F.sort_array(
        F.transform("terms", lambda term: F.struct(term.weight, term.term_id)),
        asc=False,
    )
    return F.slice(sorted_terms, 1, n_terms)


def _signatures(vectors: DataFrame, threshold: float) -> DataFrame:
    """Emit a `bucket` per pair of top-weighted terms, and per single term with weight >= sqrt(threshold / 2)."""
    term_pairs = vectors.withColumn("a", F.explode("heaviest")).withColumn(
        "b", F.explode("heaviest")
    )
    a, b = F.col("a.term_id"), F.col("b.term_id")
    signature_pairs = term_pairs.filter(
        (a < b) | (a == b) & (F.col("a.weight") >= math.sqrt(threshold / 2))
    )
    return signature_pairs.select("vector_id", F.xxhash64(a, b).alias("bucket"))


def _with_similarity(pairs: DataFrame) -> DataFrame:
    """Compute each pair's exact cosine `similarity` from the term and weight arrays of both sides."""

    def get_weight(side: str, term: Column) -> Column:
        return F.element_at(
            f"weights_{side}", F.array_position(f"terms_{side}", term).cast("int")
        )

    shared_terms = F.array_intersect("terms_a", "terms_b")
    dot = F.aggregate(
        shared_terms,
        F.lit(0.0),
        lambda acc, term: acc + get_weight("a", term) * get_weight("b", term),
    )
    return pairs.select("a", "b", F.least(dot, F.lit(1.0))).toDF(
        "vector_a", "vector_b", "similarity"
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest distinct neighbors of each `vector_a`.

    Duplicate pairs share a dense rank, so each task can apply the limit before the shuffle.
    """
    rank_window = Window.partitionBy("vector_a").orderBy(
        rounded_desc("similarity"), "vector_b"
    )
    ranked = pairs.withColumn("rank_no", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank_no") <= k).drop("rank_no").distinct()

"""Jaccard similarity join using MinHash LSH for candidate generation, followed by exact verification.

The probability that two sets have the same MinHash value equals their Jaccard similarity. A band
combines several MinHash values, and sets that match on a whole band become candidates. Band size
grows logarithmically with the number of sets, which keeps false-positive candidates per set bounded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup, pairs_in_buckets
from reelmart.operators.overlap import collect_chunked_lists
from reelmart.scratch import materialize
from reelmart.session import task_count

# Baseline Jaccard similarity of unrelated sets, caused by members common to nearly all sets.
_BACKGROUND_SIMILARITY = 0.1

# Bands per task: enough to amortize task overhead, but few enough for the MinHash values to fit in memory.
_FEWEST_BANDS, _MOST_BANDS = 20_000, 500_000

# Sets with more members than this are hashed in their existing partitions rather than in a single task.
_LARGE_SET = 50_000


def choose_lsh_params(n_sets: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and band size needed to achieve `recall` for pairs exactly at the threshold."""
    band_size = max(1, math.ceil(math.log(max(1, n_sets), 1 / _BACKGROUND_SIMILARITY)))
    return (
        math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - threshold**band_size))),
        band_size,
    )


def find_candidate_pairs(
    entries: DataFrame,
    n_sets: int,
    threshold: float,
    recall: float,
    shard_sets: int = 1024,
) -> DataFrame:
    """Return the distinct pairs (`set_a` < `set_b`) that match on at least one band.

    Each set's members are co-located before hashing, so its MinHash values are not shuffled.
    Sets larger than `_LARGE_SET` are the exception.
    """
    n_bands, band_size = choose_lsh_params(n_sets, threshold, recall)
    minhashes = [
        F.min(F.xxhash64("member", "band", F.lit(seed))) for seed in range(band_size)
    ]

    def assign_buckets(members: DataFrame) -> DataFrame:
        return (
            members.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
            .groupBy("set_id", "band")
            .agg(F.xxhash64("band", *minhashes).alias("bucket"))
            .drop("band")
        )

    large_sets = materialize(
        entries.groupBy("set_id").count().filter(F.col("count") > _LARGE_SET)
    )
    n_partitions = task_count(
        entries.sparkSession, n_sets * n_bands, _FEWEST_BANDS, _MOST_BANDS
    )
    small_set_entries = lookup(
        entries, large_sets, ["set_id"], "left_anti"
    ).repartition(n_partitions, "set_id")
    large_set_entries = lookup(entries, large_sets, ["set_id"], "left_semi")
    buckets = assign_buckets(small_set_entries.sortWithinPartitions("set_id")).union(
        assign_buckets(large_set_entries)
    )
    return (
        pairs_in_buckets(buckets, "set_id", shard_sets)
        .distinct()
        .toDF("set_a", "set_b")
    )


def find_similar_sets(
    entries: DataFrame, threshold: float, recall: float = 0.99, shard_sets: int = 1024
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `threshold`, with no false positives.

    Args:
        entries: Distinct, materialized rows of `set_id` and `member`.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.

    Returns:
        Pairs (`set_a` < `set_b`) with their exact `n_common` and `jaccard`.
    """
    set_sizes = materialize(entries.groupBy("set_id").count())
    pairs = find_candidate_pairs(
        entries, set_sizes.count(), threshold, recall, shard_sets
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, set_sizes.toDF(f"set_{side}", f"size_{side}"), [f"set_{side}"]
        )
    pairs = pairs.filter(
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )

    member_chunks = materialize(collect_chunked_lists(entries, "set_id", "member"))
    for side in ("a", "b"):
        pairs = lookup(
            pairs, member_chunks.toDF(f"set_{side}", f"members_{side}"), [f"set_{side}"]
        )
    jaccard = F.col("n_common") / (
        F.col("size_a") + F.col("size_b") - F.col("n_common")
    )
    return (
        pairs.groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(
            F.sum(F.size(F.array_intersect("members_a", "members_b"))).alias("n_common")
        )
        .select("set_a", "set_b", "n_common", jaccard.alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )

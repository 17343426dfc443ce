"""Joins that handle heavily skewed keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.scratch import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if its runtime size allows, and otherwise
    splits the skewed partitions of `df` across tasks. It skips that optimization when an adjacent
    operator shares the join's partitioning, such as an aggregation on the same keys, which is common
    with hot keys. To keep it enabled, the partitioning is masked before and after the join.
    """
    return _mask_partitioning(
        df.join(_mask_partitioning(lookup_df, join_keys), list(join_keys), how),
        join_keys,
    )


def symmetrize_pairs(
    pairs: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Emit each row and a copy with the two columns swapped, evaluating `pairs` only once."""
    swapped = F.struct(
        F.col(right_column).alias(left_column), F.col(left_column).alias(right_column)
    )
    other_columns = pairs.drop(left_column, right_column).columns
    return pairs.select(
        F.inline(F.array(F.struct(left_column, right_column), swapped)), *other_columns
    )


def pairs_in_buckets(
    df: DataFrame, key: str, shard_rows: int, attributes: DataFrame | None = None
) -> DataFrame:
    """Self-join on `bucket`, returning pairs of `key` values with `a` < `b` once per shared bucket.

    Most rows are in singleton buckets and are dropped after one shuffle. Buckets with more than
    `shard_rows` rows are sharded, and each pair of shards is joined separately.

    Args:
        attributes: One row per `key` value. Its other columns are added to each pair with suffixes `_a`
            and `_b`. They are attached before the self-join, so pairs can be scored without a shuffle.
    """
    with_counts = df.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    candidates, payload = materialize(with_counts.filter("count > 1")), ["shard"]
    if attributes is not None:
        candidates, payload = candidates.join(attributes, key), [
            *payload,
            *attributes.drop(key).columns,
        ]
    n_shards = F.ceil(F.col("count") / shard_rows)
    row_shard = F.pmod(F.xxhash64(key), n_shards)
    all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
    shard_pair = {
        "low": F.least("shard", "other"),
        "high": F.greatest("shard", "other"),
    }
    replicated = candidates.select(
        "*", row_shard.alias("shard"), all_shards.alias("other")
    ).withColumns(shard_pair)
    join_keys = ["bucket", *shard_pair]
    left, right = (
        replicated.select(
            *join_keys,
            F.col(key).alias(side),
            *(F.col(name).alias(f"{name}_{side}") for name in payload),
        )
        for side in ("a", "b")
    )
    pairs = left.join(right, join_keys).filter(
        "a < b AND (shard_a != shard_b OR low = high)"
    )
    return pairs.drop(*join_keys, "shard_a", "shard_b")


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression to hide the current partitioning from the planner."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})

"""Skew-resistant ranks, running totals and medians.

A window function sorts each group in a single task, which becomes a straggler when one group holds
a third of the rows. Here rows are range-partitioned and sorted across the cluster instead, so a large
group spans many partitions. Each partition is counted locally, and only the partition totals are
accumulated in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the partition ID above the lowest 33 bits.
_PARTITION_ID_SHIFT = 33


def top_k(
    df: DataFrame, k: int, order_by: Order, within: Sequence[str], rank: str = "rank_no"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    For `k` below `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), each task keeps only
    its local top `k` rows per group before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def with_sort_position(df: DataFrame, order_by: Order, position_col: str) -> DataFrame:
    """Add unique, non-consecutive IDs that increase with `order_by`.

    The IDs are nondeterministic, so materialize the result before reading it more than once.
    """
    return df.sort(*order_by).withColumn(position_col, F.monotonically_increasing_id())


def number_rows_by_position(
    df: DataFrame,
    position_col: str,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Consecutively number a materialized `with_sort_position` result. Adds the same columns as `number_rows`."""
    # A segment is one group's rows in one partition; without `within`, all rows form the group `true`.
    # Wrapping the group key in a struct makes the join null-safe.
    group_key = F.struct(*within) if within else F.col(position_col).isNotNull()
    segment_key = F.struct(
        group_key.alias("group"),
        F.shiftright(position_col, _PARTITION_ID_SHIFT).alias("slice"),
    )
    segmented = df.withColumn("_part", segment_key)
    offsets = _partition_offsets(segmented, position_col, weight)
    if not within:
        # Safe to broadcast: one row per sort partition, regardless of data size.
        offsets = F.broadcast(offsets)

    added_cols = [
        (F.col(position_col) + F.col("_shift") + 1).alias("row_no"),
        "group_rows",
    ]
    if weight:
        running_window = (
            Window.partitionBy("_part")
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        added_cols += [
            (F.col("_carried") + F.sum(weight).over(running_window)).alias(
                "running_weight"
            ),
            "group_weight",
        ]
    return segmented.join(offsets, "_part", "left").select(*df.columns, *added_cols)


def _partition_offsets(
    segmented: DataFrame, position_col: str, weight: str | None
) -> DataFrame:
    """Compute each segment's offsets and group totals. A group has at most one segment per partition."""
    group_window = Window.partitionBy("_part.group")
    preceding_window = group_window.orderBy("_part.slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = segmented.groupBy("_part").agg(
        F.min(position_col).alias("first"),
        (F.max(position_col) - F.min(position_col) + 1).alias("size"),
        F.sum(weight or F.lit(0)).alias("weight"),
    )
    return totals.select(
        "_part",
        (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first")).alias(
            "_shift"
        ),
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("_carried"),
        F.sum("size").over(group_window).alias("group_rows"),
        F.sum("weight").over(group_window).alias("group_weight"),
    )


def number_rows(
    df: DataFrame,
    order_by: Order,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Number the rows of each group, or of the whole table, sorted by `order_by`.

    Adds `row_no` (1-based, consecutive) and `group_rows`. With `weight`, a non-null column, it also
    adds `running_weight` (the cumulative sum including the current row) and `group_weight`.
    Tied rows land in the same partition, so `order_by` should end with a unique tiebreaker.
    """
    sorted_df = materialize(with_sort_position(df, [*within, *order_by], "_position"))
    return number_rows_by_position(sorted_df, "_position", within, weight).drop(
        "_position"
    )


def ranked_histogram(df: DataFrame, value_col: str, within: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null values with their `count`.

    `mean_rank` is the average rank of the rows with that value. `is_middle` marks the one or two values
    whose mean is the group's median.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*within, value_col).count()
    last_rank = F.col("running_weight")
    first_rank = last_rank - F.col("count") + 1
    median_rank = (F.col("group_weight") + 1) / 2
    return number_rows(counts, [value_col], within, weight="count").select(
        *counts.columns,
        ((first_rank + last_rank) / 2).alias("mean_rank"),
        (
            (first_rank <= F.ceil(median_rank)) & (last_rank >= F.floor(median_rank))
        ).alias("is_middle"),
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of a `ranked_histogram` group."""
    return F.avg(F.when(F.col("is_middle"), F.col(value_col)))

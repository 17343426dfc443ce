"""Co-occurrence counts for items with shared members, such as movies rated by the same users.

This is a row-wise sparse matrix product using the stripes pattern. Each pair is assigned to its
less frequent item, the anchor, so the most popular items get very few pairs. Each member emits one
stripe per anchor: the array of its more popular items. The anchor's task aggregates its stripes and
emits only the pairs that meet the threshold, so individual co-occurrences are never shuffled as rows.

Skew is handled on both sides without approximation:

- An anchor with very many members is split into shards, whose partial sums are merged afterwards.
- A member with very many items is "heavy". Its stripes are split into chunks of bounded size.
- A member with a large fraction of all items is a "giant", whose stripes alone would be too costly.
  Prefix filtering avoids them: two items that share `t` members still share one after any `t - 1`
  are excluded. Each anchor therefore defers up to `t - 1` giants, which emit no stripes for it and
  are looked up only for candidate pairs generated by other members. A deferred member generates no
  candidates, even if it has every item.

Pairs are never materialized, so a caller can reduce the result further before it is stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup
from reelmart.operators.ranking import top_k
from reelmart.scratch import materialize
from reelmart.session import task_count

_MAX_TASKS = 100_000


@dataclass(frozen=True)
class PartitioningConfig:
    """Partition sizes and skew thresholds. These affect performance only, not the result.

    Attributes:
        chunk_items: Items per stripe; a member with more is heavy.
        giant_items: A heavy member with more items than this is a giant.
        shard_members: Members per shard of an anchor item.
        task_products: Products aggregated per task.
    """

    chunk_items: int = 512
    giant_items: int = 20_000
    shard_members: int = 50_000
    task_products: int = 1_000_000


def count_shared_members(
    entries: DataFrame,
    item_col: str,
    member_col: str,
    min_shared: int,
    weight: str | None = None,
    within: Sequence[str] = (),
    sizes: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return one row per pair of items with at least `min_shared` shared members.

    Args:
        entries: One row per item and member. It is read several times, so materialize it.
        weight: A column of entry weights, whose products are summed over the shared members.
        within: Grouping columns; pairs are computed independently in each group.

    Returns:
        `within`, `item_a` (the less frequent item), `item_b`, `n_shared` and the dot product, `dot`.
    """
    item_key = [*within, "item_a"]
    member_key = [*within, "member"]
    entries = entries.select(
        *within,
        F.col(item_col).alias("item_a"),
        F.col(member_col).alias("member"),
        (F.col(weight) if weight else F.lit(1.0)).alias("weight"),
    )
    members = entries.groupBy(*member_key).agg(F.count("*").alias("n_items"))
    items = (
        entries.groupBy(*item_key)
        .agg(F.count("*").alias("n_members"))
        .filter(F.col("n_members") >= min_shared)
    )

    def filter_frequent_items(rows: DataFrame) -> DataFrame:
        return lookup(rows, items, item_key).withColumn("needed", F.lit(min_shared))

    is_heavy = F.col("n_items") > sizes.chunk_items
    n_products = F.pow("n_items", 2) / 2
    is_giant = is_heavy & (F.col("n_items") > sizes.giant_items)
    totals = (
        F.count_if(is_heavy),
        F.count_if(is_giant),
        F.sum(F.when(~is_heavy, n_products)),
    )
    n_heavy, n_giants, cost = members.agg(*totals).first()
    if not n_heavy:
        return _aggregate_stripes(
            _build_unchunked_stripes(filter_frequent_items(entries), within),
            within,
            cost or 0,
            sizes,
        )

    heavy_members = materialize(members.filter(is_heavy))
    heavy_entries = heavy_anchors = materialize(
        filter_frequent_items(lookup(entries, heavy_members, member_key))
    )
    light_entries = filter_frequent_items(
        lookup(entries, heavy_members, member_key, "left_anti")
    )
    n_deferred = min(n_giants, min_shared - 1)
    if n_deferred:
        giant_entries = heavy_entries.filter(is_giant)
        deferred = materialize(
            top_k(giant_entries, n_deferred, [F.desc("n_items"), "member"], item_key)
        )
        heavy_anchors = heavy_entries.join(deferred, [*item_key, "member"], "left_anti")
        light_entries, heavy_anchors = (
            _lower_overlap_thresholds(df, deferred, item_key)
            for df in (light_entries, heavy_anchors)
        )

    cost = (cost or 0) + (heavy_anchors.agg(F.sum("n_items") / 2).first()[0] or 0)
    chunked = _build_chunked_stripes(heavy_anchors, heavy_entries, within, cost, sizes)
    pairs = _aggregate_stripes(
        _build_unchunked_stripes(light_entries, within).unionByName(chunked),
        within,
        cost,
        sizes,
    )
    for rank_no in range(1, n_deferred + 1):
        pairs = _add_deferred_members(
            pairs, deferred.filter(F.col("rank_no") == rank_no), giant_entries, within
        )
    return pairs.filter(F.col("n_shared") >= min_shared)


def collect_chunked_lists(
    rows: DataFrame, key: str, value_col: str, chunk_size: int = 4096
) -> DataFrame:
    """Collect each key's already-distinct values into `value_col` arrays, split at about `chunk_size`.

    Intersecting two such arrays avoids a join that would produce a row for every value.
    """
    large_keys = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / chunk_size).alias("n_chunks"))
        .filter("n_chunks > 1")
    )
    chunk_id = F.pmod(F.xxhash64(value_col), F.col("n_chunks")).alias("chunk")
    chunks = lookup(rows, large_keys, [key], "left").groupBy(key, chunk_id)
    return chunks.agg(F.collect_list(value_col).alias(value_col)).drop("chunk")


def _lower_overlap_thresholds(
    anchors: DataFrame, deferred: DataFrame, item_key: Sequence[str]
) -> DataFrame:
    """Lower each anchor's threshold by its number of deferred members, since all of them may be shared."""
    with_counts = lookup(anchors, deferred.groupBy(*item_key).count(), item_key, "left")
    return with_counts.withColumn("needed", F.col("needed") - F.zeroifnull("count"))


def _stripe_columns(
    within: Sequence[str], partners: Column, weights: Column
) -> list[Column | str]:
    anchor_cols = [*within, "item_a", "member", "weight", "n_members", "needed"]
    return [*anchor_cols, partners.alias("partners"), weights.alias("weights")]


def _build_unchunked_stripes(entries: DataFrame, within: Sequence[str]) -> DataFrame:
    """Build stripes for members whose items fit one array, pairing each item with the more popular ones."""
    basket = F.sort_array(
        F.collect_list(F.struct("n_members", "item_a", "weight", "needed"))
    )
    tail_slice = (F.col("place") + 2, F.size("items"))
    return (
        entries.groupBy(*within, "member")
        .agg(basket.alias("basket"))
        .withColumns(
            {"items": F.col("basket.item_a"), "weights": F.col("basket.weight")}
        )
        .select(
            *within,
            "member",
            "items",
            "weights",
            F.posexplode("basket").alias("place", "owner"),
        )
        .filter(F.col("place") + 1 < F.size("items"))
        .select("*", "owner.*")
        .select(
            *_stripe_columns(
                within, F.slice("items", *tail_slice), F.slice("weights", *tail_slice)
            )
        )
    )


def _build_chunked_stripes(
    anchors: DataFrame,
    entries: DataFrame,
    within: Sequence[str],
    cost: float,
    sizes: PartitioningConfig,
) -> DataFrame:
    """Build stripes for heavy members, with a separate join key per (anchor chunk, item chunk) block."""
    n_chunks = F.ceil(F.col("n_items") / sizes.chunk_items)
    chunk_id = F.pmod(F.xxhash64("item_a"), n_chunks)
    all_chunk_ids = F.explode(F.sequence(F.lit(0), n_chunks - 1))
    chunks = (
        entries.groupBy(*within, "member", "n_items", chunk_id.alias("chunk"))
        .agg(F.collect_list(F.struct("n_members", "item_a", "weight")).alias("basket"))
        .select(
            *within, "member", "chunk", "basket", all_chunk_ids.alias("owner_chunk")
        )
    )
    join_keys = [*within, "member", "chunk", "owner_chunk"]
    anchor_sort_key = F.struct("n_members", "item_a")
    more_popular_items = F.filter(
        "basket",
        lambda other: F.struct(other.n_members, other.item_a) > anchor_sort_key,
    )
    return (
        anchors.select("*", chunk_id.alias("owner_chunk"), all_chunk_ids.alias("chunk"))
        .repartition(_task_count(anchors, cost, sizes), *join_keys)
        .join(chunks, join_keys)
        .withColumn("basket", more_popular_items)
        .select(
            *_stripe_columns(within, F.col("basket.item_a"), F.col("basket.weight"))
        )
    )


def _aggregate_stripes(
    stripes: DataFrame, within: Sequence[str], cost: float, sizes: PartitioningConfig
) -> DataFrame:
    """Aggregate stripes into pairs that meet their anchor's `needed` threshold, partitioned by anchor."""
    n_shards = F.ceil(F.col("n_members") / sizes.shard_members)
    shard_id = F.when(n_shards > 1, F.pmod(F.xxhash64("member"), n_shards)).otherwise(
        -1
    )
    pair_key = [*within, "item_a", "item_b"]
    meets_threshold = F.col("n_shared") >= F.col("needed")
    return (
        stripes.withColumn("shard", shard_id)
        .repartition(_task_count(stripes, cost, sizes), *within, "item_a", "shard")
        .select("*", F.posexplode("partners").alias("place", "item_b"))
        .groupBy(*pair_key, "shard")
        .agg(
            F.max("needed").alias("needed"),
            F.count("*").alias("n_shared"),
            F.sum(F.col("weight") * F.col("weights")[F.col("place")]).alias("dot"),
        )
        .filter(meets_threshold | (F.col("shard") >= 0))
        .repartition(*within, "item_a")
        .groupBy(*pair_key, "needed")
        .agg(F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot"))
        .filter(meets_threshold)
        .drop("needed")
    )


def _add_deferred_members(
    pairs: DataFrame,
    deferred: DataFrame,
    giant_entries: DataFrame,
    within: Sequence[str],
) -> DataFrame:
    """Add each anchor's single `deferred` member to a pair's totals if it also has the other item."""
    anchor_entries = deferred.select(
        *within, "item_a", "member", F.col("weight").alias("weight_a")
    )
    partner_entries = giant_entries.select(
        *within, "member", F.col("item_a").alias("item_b"), "weight"
    )
    with_deferred = lookup(pairs, anchor_entries, [*within, "item_a"], "left")
    joined = lookup(
        with_deferred, partner_entries, [*within, "member", "item_b"], "left"
    )
    updated_totals = {
        "n_shared": F.col("n_shared") + F.col("weight").isNotNull().cast("int"),
        "dot": F.col("dot") + F.zeroifnull(F.col("weight_a") * F.col("weight")),
    }
    return joined.withColumns(updated_totals).select(*pairs.columns)


def _task_count(rows: DataFrame, cost: float, sizes: PartitioningConfig) -> int:
    """Derive the task count from `cost`, the number of products, for which shuffle size is a poor proxy."""
    n_tasks = task_count(
        rows.sparkSession,
        cost,
        least=sizes.task_products // 20,
        most=sizes.task_products,
    )
    return min(n_tasks, _MAX_TASKS)

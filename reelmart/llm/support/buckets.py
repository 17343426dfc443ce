"""Helpers for comparing rows within buckets, with bounded task size and without emitting all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.support.runtime import materialize_compressed
from reelmart.operators.joins import lookup


def build_tile_pairs(members: DataFrame, id_col: str, tile_rows: int) -> DataFrame:
    """Group rows by `bucket` into lists of at most roughly `2 * tile_rows` rows.

    A large bucket is hash-partitioned into tiles on `id_col`, producing one list per tile and one per
    pair of tiles. Any two members therefore share a list, while skewed buckets are spread across the cluster.

    Returns:
        `members` (a list of two or more rows, each with its `tile`) and `one_tile`. When `one_tile` is
        false, members of the same tile also appear together in another list.
    """
    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
    )
    large_buckets = materialize_compressed(tile_counts.filter(F.col("tiles") > 1))
    n_tiles = F.coalesce("tiles", F.lit(1))
    replicated = lookup(members, large_buckets, ["bucket"], "left").select(
        *members.columns,
        F.pmod(F.hash(id_col), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
    )
    low = F.least("tile", "partner").alias("low")
    high = F.greatest("tile", "partner").alias("high")
    return (
        replicated.select(
            "bucket",
            low,
            high,
            F.struct(*members.drop("bucket").columns, "tile").alias("member"),
        )
        .repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
        .select("members", (F.col("low") == F.col("high")).alias("one_tile"))
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small in-memory graph.

    Linking every node to its root preserves the components with fewer edges than nodes.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots

"""Graph algorithms that iterate to convergence. Each iteration is materialized to truncate lineage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch, materialize
from reelmart.session import task_count

# Edges per partition: enough to amortize task overhead, but few enough to cache.
_FEWEST_EDGES, _MOST_EDGES = 5_000, 5_000_000

# Cap on partition directories. Beyond this, file listing costs more than scanning larger partitions.
_MAX_FOLDERS = 20_000


class EdgesByEnd:
    """Edges pre-partitioned by one endpoint, for repeated joins on that endpoint.

    Each join shuffles only the node values (one row per node), never the edges. A node with more
    than `shard_edges` edges is salted across several shards, and its value is replicated to each.
    The partitioned edges are cached within a `with` block. The input should be materialized so that
    cached partitions can be recomputed quickly after an executor is lost.
    """

    def __init__(
        self, edges: DataFrame, endpoint: str, shard_edges: int = 10_000
    ) -> None:
        self._end = endpoint
        self._shard_edges = shard_edges
        n_partitions = task_count(
            edges.sparkSession, edges.count(), _FEWEST_EDGES, _MOST_EDGES
        )
        hubs = materialize(
            edges.groupBy(endpoint).count().filter(F.col("count") > shard_edges)
        )
        shard = F.zeroifnull(
            F.pmod(F.xxhash64(*edges.columns), self._n_shards("count"))
        )
        sharded = lookup(edges, hubs, [endpoint], "left").select(
            *edges.columns, shard.alias("_shard")
        )
        self._edges = sharded.repartition(
            n_partitions, endpoint, "_shard"
        ).sortWithinPartitions(endpoint, "_shard")

    def __enter__(self) -> "EdgesByEnd":
        self._edges.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def join(self, node_values: DataFrame, degree_column: str) -> DataFrame:
        """Left join the edges to `node_values`, whose `degree_column` holds each endpoint's edge count."""
        shards = F.explode(F.sequence(F.lit(0), self._n_shards(degree_column) - 1))
        return self._edges.join(
            node_values.withColumn("_shard", shards), [self._end, "_shard"], "left"
        )

    def _n_shards(self, degree_column: str) -> Column:
        return F.ceil(F.col(degree_column) / self._shard_edges)


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node id in it) and the component's `size`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes
    and merges each into its lowest-hash neighbor, shrinking any graph by a constant fraction on
    average. Even a long chain takes only O(log n) iterations, each on less data than the last.

    Args:
        edges: Two integer columns, `node` and `other`. Isolated nodes are given as self-loops.
    """
    merge_history = []
    edges = materialize(edges.select("node", "other").distinct())
    while not merge_history or not edges.isEmpty():
        merge_history.append(
            materialize(_find_merge_targets(edges, seed=len(merge_history)))
        )
        edges = materialize(_contract_edges(edges, merge_history[-1]), replacing=edges)

    roots = merge_history.pop()
    for merge_targets in reversed(merge_history):
        with_roots = lookup(
            merge_targets, roots.toDF("target", "root"), ["target"], "left"
        )
        roots = with_roots.select("node", F.coalesce("root", "target").alias("target"))
    roots = materialize(roots)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["target"]).select("node", "component", "size")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest hash among itself and its neighbors."""
    node_hash, other_hash = (
        F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("node", "other")
    )
    min_hash_node = F.when(node_hash <= other_hash, F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.select(
            min_hash_node.alias("target"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min_by("target", F.xxhash64("target", F.lit(seed))).alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabeled = lookup(edges, merge_targets.toDF("node", "one_end"), ["node"])
    relabeled = lookup(relabeled, merge_targets.toDF("other", "other_end"), ["other"])
    return (
        relabeled.filter(F.col("one_end") != F.col("other_end"))
        .select(
            F.least("one_end", "other_end").alias("node"),
            F.greatest("one_end", "other_end").alias("other"),
        )
        .distinct()
    )


@frees_scratch
def core_degrees(
    edges: DataFrame, min_degrees: Mapping[str, int], folder_edges: int = 250_000
) -> list[DataFrame]:
    """Return, for each side of a bipartite graph, its k-core nodes and their `degree` within the core.

    The core is the largest subgraph in which every node has at least its side's minimum degree.
    Low-degree nodes are pruned from each side in turn, which lowers the degrees on the other side.
    Edges are partitioned on disk by each endpoint, so an iteration scans only the partitions of
    nodes that just fell below the minimum.

    Args:
        edges: Distinct, materialized edges with the two columns named in `min_degrees`.
    """
    is_below_min = {
        side: F.col("degree") < minimum for side, minimum in min_degrees.items()
    }
    degree = F.count("*").alias("degree")
    other, side = min_degrees
    degrees = {other: materialize(edges.groupBy(other).agg(degree))}
    remaining = lookup(
        edges, degrees[other].filter(is_below_min[other]), [other], "left_anti"
    )

    n_buckets = min(_MAX_FOLDERS, edges.count() // folder_edges + 1)
    bucket = {
        endpoint: F.pmod(F.hash(endpoint), n_buckets).alias("folder")
        for endpoint in min_degrees
    }
    partitioned_edges = {
        endpoint: materialize(
            remaining.select("*", bucket[endpoint]).hint("rebalance", "folder"),
            folders="folder",
        )
        for endpoint in min_degrees
    }
    degrees[side] = materialize(partitioned_edges[side].groupBy(side).agg(degree))

    while (
        buckets_to_scan := degrees[side]
        .filter(is_below_min[side])
        .agg(F.collect_set(bucket[side]))
        .first()[0]
    ):
        candidates = partitioned_edges[side].filter(
            F.col("folder").isin(buckets_to_scan)
        )
        pruned = (
            lookup(
                candidates,
                degrees[side].filter(is_below_min[side]),
                [side],
                "left_semi",
            )
            .groupBy(other)
            .count()
        )
        updated_degrees = (
            degrees[other]
            .filter(~is_below_min[other])
            .join(pruned, other, "left")
            .select(other, (F.col("degree") - F.zeroifnull("count")).alias("degree"))
        )
        degrees[other] = materialize(updated_degrees, replacing=degrees[other])
        side, other = other, side
    return [
        degrees[endpoint].filter(~is_below_min[endpoint]) for endpoint in min_degrees
    ]

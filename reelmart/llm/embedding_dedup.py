"""Near-duplicate detection for embeddings, using cosine similarity and an inverted multi-index.

Exact duplicates are collapsed before the search. Each distinct vector is assigned to its nearest
index cell and probes as many neighboring cells as the target recall requires. Each cell compares its
assigned vectors with each other and with probing vectors in double precision, so there are no false
positives. Cells emit only link counts and a spanning forest, never the full set of pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.support.arrays import (
    to_list_array,
    sizes_to_offsets,
    positions_in_rows,
    batch_slices,
    row_sizes,
)
from reelmart.llm.support.buckets import find_component_roots, build_tile_pairs
from reelmart.llm.support.multi_index import MultiIndex
from reelmart.llm.support.runtime import ship_package, materialize_compressed
from reelmart.llm.support.sampling import distinct_sample
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch

_BATCH_MEMBERS = 4_096


@frees_scratch
def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.97,
    cell_rows: int = 256,
    sample_rows: int = 20_000,
    tile_rows: int = 512,
) -> DataFrame:
    """Link vectors with the same `label` and cosine similarity >= `threshold` into connected components.

    A row is never linked if its label is null, or its `embedding` is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Each input row yields
    one output row and counts as a separate vector, so duplicate rows link to each other. Null ids are
    ignored when choosing a component id.

    Args:
        target_recall: Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
        cell_rows: Target number of distinct vectors per cell.
        sample_rows: Maximum number of vectors used to fit the codebooks. All vectors are still indexed.
        tile_rows: Larger cells are split into tiles of this size and compared across the cluster.

    Returns:
        `vec_id`, `n_links` (number of linked rows) and `component_id` (the smallest id in the component).
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", "embedding").alias(f"half{seed}")
            for seed in (0, 1)
        )
    )
    hashed_df = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )
    grouped_by_vector = hashed_df.dropna(subset="digest").groupBy(
        "digest", "label", "embedding"
    )
    deduplicated_df = grouped_by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points_df = materialize_compressed(
        deduplicated_df.withColumn("point", F.monotonically_increasing_id())
    )

    index, n_probes = _fit_index(
        points_df, threshold, target_recall, cell_rows, sample_rows
    )
    matches_df = materialize_compressed(
        _search_neighbors(points_df, index, n_probes, threshold, tile_rows)
    )
    edges_df = matches_df.filter(F.col("point") != F.col("root")).selectExpr(
        "point AS node", "root AS other"
    )
    components_df = connected_components(edges_df).selectExpr(
        "node AS point", "component"
    )
    degrees_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
    joined_df = points_df.join(degrees_df, "point", "left").join(
        components_df, "point", "left"
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    groups_df = materialize_compressed(
        joined_df.select(
            "digest",
            "first_id",
            n_links,
            F.coalesce("component", "point").alias("group"),
        )
    )

    min_ids_df = groups_df.groupBy("group").agg(F.min("first_id").alias("name"))
    result_df = lookup(
        hashed_df.select("vec_id", "digest"),
        lookup(groups_df, min_ids_df, ["group"]),
        ["digest"],
        "left",
    )
    component_id = F.coalesce("name", "vec_id").cast("long")
    return result_df.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
    )


def _normalize_vectors(
    embeddings: pa.ListArray, width: int | None = None
) -> np.ndarray:
    """L2-normalize the vectors in double precision, zero-padding or truncating them to `width` columns."""
    sizes = row_sizes(embeddings)
    vectors = np.zeros((len(embeddings), max(width or 1, sizes.max(initial=1))))
    vectors[np.repeat(np.arange(len(embeddings)), sizes), positions_in_rows(sizes)] = (
        embeddings.flatten().to_numpy()
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :width]


def _fit_index(
    points_df: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_rows: int,
) -> tuple[MultiIndex, int]:
    """Fit the index on a sample and return it with the number of cells to probe per vector."""
    sample_df = distinct_sample(points_df.select("embedding"), sample_rows)
    shuffled = (
        sample_df.withColumn("draw", F.xxhash64("embedding")).toArrow().sort_by("draw")
    )
    sample = (
        _normalize_vectors(shuffled["embedding"].combine_chunks())
        if len(shuffled)
        else np.eye(2)
    )
    index = MultiIndex.fit(
        sample, max(2, math.ceil(math.sqrt(points_df.count() / cell_rows)))
    )
    return index, index.visits_for_recall(sample, threshold, target_recall)


def _search_neighbors(
    points_df: DataFrame,
    index: MultiIndex,
    n_probes: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Return each linked `point` with its number of `links` and component `root`, per cell and tile pair."""

    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        cells = index.nearest_cells(
            _normalize_vectors(embeddings, index.width), n_probes
        )
        return to_list_array(cells.ravel(), np.arange(len(embeddings) + 1) * n_probes)

    cells = F.arrow_udf(find_nearest_cells, "array<long>")("embedding").alias("cells")
    indexed_df = materialize_compressed(
        points_df.select("point", "copies", "label", "embedding", cells)
    )
    probes_df = indexed_df.withColumn("cell", F.explode("cells"))
    bucket = F.struct("label", F.size("embedding").alias("width"), "cell").alias(
        "bucket"
    )
    tile_pairs_df = build_tile_pairs(
        probes_df.select(bucket, "cell", "point", "copies", "cells", "embedding"),
        "point",
        tile_rows,
    )
    candidates_df = tile_pairs_df.filter(
        F.exists("members", lambda member: member["cell"] == member["cells"][0])
    )
    return candidates_df.mapInArrow(
        partial(_verify_lists, threshold=threshold), "point long, links long, root long"
    )


def _verify_lists(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_slices(row_sizes(batch["members"]), _BATCH_MEMBERS):
            member_lists, single_tile_flags = batch[batch_slice].columns
            members, offsets = member_lists.flatten(), sizes_to_offsets(
                row_sizes(member_lists)
            )
            cell_results = [
                _verify_cell(members[start:stop], is_single_tile, threshold)
                for start, stop, is_single_tile in zip(
                    offsets, offsets[1:], single_tile_flags.to_pylist()
                )
            ]
            yield pa.record_batch(
                list(np.hstack(cell_results)), names=["point", "links", "root"]
            )


def _verify_cell(
    members: pa.StructArray, is_single_tile: bool, threshold: float
) -> np.ndarray:
    """Compare a cell's assigned vectors with all its members. Each pair is counted in exactly one member list."""
    cell, point, copies, tile = (
        members.field(name).to_numpy() for name in ("cell", "point", "copies", "tile")
    )
    probed_cells = members.field("cells").flatten().to_numpy().reshape(len(members), -1)
    primary_cell = probed_cells[:, 0]
    vectors = _normalize_vectors(members.field("embedding"))
    assigned_indices = np.flatnonzero(primary_cell == cell)
    left, right = np.nonzero(vectors[assigned_indices] @ vectors.T >= threshold)
    left = assigned_indices[left]

    # Vectors that probe each other's cells are compared twice, so count the pair only in the lower-numbered cell.
    is_duplicate_pair = (primary_cell[right] < primary_cell[left]) & (
        probed_cells[left] == primary_cell[right, None]
    ).any(axis=1)
    keep_mask = np.where(
        primary_cell[left] == primary_cell[right], left < right, ~is_duplicate_pair
    )
    keep_mask &= is_single_tile | (tile[left] != tile[right])
    left, right = left[keep_mask], right[keep_mask]

    src = np.append(left, right)
    dst = np.append(right, left)
    degrees = np.bincount(src, copies[dst], len(members)).astype(np.int64)
    return np.array(
        [point, degrees, point[find_component_roots(len(members), left, right)]]
    )[:, degrees > 0]

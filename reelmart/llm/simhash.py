"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated before the search. Each is assigned to several buckets, chosen so
that any two within the Hamming radius share a bucket (Manku, Jain and Das Sarma, 2007). Within a bucket,
64 fingerprints are stored as 64 bit planes, so one machine operation updates 64 distances. The search
is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.support.arrays import (
    sizes_to_offsets,
    positions_in_rows,
    batch_slices,
    row_sizes,
)
from reelmart.llm.support.buckets import find_component_roots, build_tile_pairs
from reelmart.llm.support.runtime import (
    apply_text_udf,
    ship_package,
    materialize_compressed,
)
from reelmart.llm.support.text import row_key
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import top_k
from reelmart.scratch import frees_scratch

HASH_SEED = 42

_ALL_LANES = np.uint64(2**64 - 1)
_BATCH_SHINGLES = 1 << 16
_BATCH_PAIRS = 1 << 22
_TYPICAL_BUCKET_ROWS = 512


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in over half
    of the shingles' XXH64 hashes. A short text forms a single shingle, and a text without words returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _BATCH_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@frees_scratch
def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most `max_distance` bits apart.

    Null and blank texts have fingerprint 0 and are matched normally. Each input row yields one output row,
    so duplicates are preserved. Null ids are included, but `component_id` is null only if all the group's ids are.

    Returns:
        `doc_id`, `text_hash` (which distinguishes rows with the same id), `fingerprint`, `group` (the
        smallest fingerprint in the group) and `component_id` (the smallest `doc_id` in it).
    """
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize_compressed(
        docs.select(
            "doc_id",
            row_key().text_hash.alias("text_hash"),
            fingerprint_col.alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize_compressed(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize_compressed(
        link_fingerprints(distinct_fingerprints, max_distance, tile_rows)
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = materialize_compressed(
        distinct_fingerprints.join(components, "fingerprint", "left").select(
            "fingerprint", "first_id", group
        )
    )

    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup(
        fingerprints, lookup(grouped, component_ids, ["group"]), ["fingerprint"]
    )
    return labelled.select(*fingerprints.columns, "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `simhash_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by the lower hash.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    key = F.struct("doc_id", "text_hash")
    canonical_keys = groups.groupBy("group").agg(
        F.min_by(key, F.struct(F.isnull("doc_id"), key)).alias("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = top_k(keyed_docs, 1, [F.xxhash64(F.to_json("row"))], within=["key"])
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ship_package(distinct_fingerprints.sparkSession)
    masks = bucket_masks(max_distance, distinct_fingerprints.count())
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    members = distinct_fingerprints.select(
        F.explode(buckets).alias("bucket"), "fingerprint"
    )
    candidate_lists = build_tile_pairs(members, "fingerprint", tile_rows).select(
        "members.fingerprint"
    )
    return candidate_lists.mapInArrow(
        partial(_link_lists, radius=max_distance), "node long, other long"
    )


def bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one.

    The bits are assigned round-robin to blocks, of which `radius` may differ, and each mask selects all but
    `radius` blocks. More blocks mean more masks but longer keys, which keeps buckets small on a large corpus.
    """
    n_blocks = radius + 1
    target_key_bits = math.log2(max(1, n_fingerprints / _TYPICAL_BUCKET_ROWS))
    while 64 * (n_blocks - radius) / n_blocks < target_key_bits and n_blocks < 64:
        n_blocks += 1
    block_subsets = combinations(range(n_blocks), n_blocks - radius)
    unsigned_masks = [
        sum(1 << bit for bit in range(64) if bit % n_blocks in subset)
        for subset in block_subsets
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _link_lists(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = row_sizes(batch[0])
        for chunk in batch_slices(sizes * (sizes + 64), _BATCH_PAIRS):
            fingerprints = batch[0][chunk].flatten().to_numpy()
            roots = find_component_roots(
                len(fingerprints),
                *find_close_pairs(fingerprints.view(np.uint64), sizes[chunk], radius)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "node": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )


def find_close_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within Hamming distance `radius` in each consecutive list of the given sizes."""
    start = np.arange(1, len(fingerprints) + 1)
    stop = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    n_blocks = np.where(start < stop, (stop - 1) // 64 - start // 64 + 1, 0)
    query = np.repeat(start - 1, n_blocks)
    block = start[query] // 64 + positions_in_rows(n_blocks)
    start_mask = _ALL_LANES << np.maximum(start[query] - 64 * block, 0).astype(
        np.uint64
    )
    stop_mask = _ALL_LANES >> np.maximum(64 * (block + 1) - stop[query], 0).astype(
        np.uint64
    )

    matched, lanes = _match_lanes_within_radius(
        _bit_planes(fingerprints),
        block,
        fingerprints[query],
        start_mask & stop_mask,
        radius,
    )
    match_idx, lane = np.nonzero(_unpack_bits(lanes))
    return query[matched][match_idx], 64 * block[matched][match_idx] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where word `[bit, block]` holds that bit of the block's 64 fingerprints."""
    blocks = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).reshape(
        -1, 64, 64
    )
    transposed = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    return np.packbits(transposed, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def _match_lanes_within_radius(
    planes: np.ndarray,
    block: np.ndarray,
    query: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the given lanes of its block, returning matching indices and their lane masks.

    The 64 distances are held in vertical counters, one word per binary digit. The counters are initialised
    to overflow when a distance exceeds the radius, and an overflow clears the lane from the mask.
    """
    n_digits = max(1, radius.bit_length())
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(len(block), _ALL_LANES * (initial_count >> i & 1))
        for i in range(n_digits)
    ]
    indices = np.arange(len(block))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][block] ^ -(query >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder processes two bit planes at once.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | digits[0] & partial_sum
        digits[0] ^= partial_sum
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            indices, block, query, lanes, *digits = (
                x[active] for x in (indices, block, query, lanes, *digits)
            )
    return indices, lanes

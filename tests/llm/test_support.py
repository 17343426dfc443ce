import bisect
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.llm.support import elias_fano
from reelmart.llm.support.arrays import batch_slices
from reelmart.llm.support.buckets import find_component_roots, build_tile_pairs
from reelmart.llm.support.packing import pack_varints, unpack_varints
from reelmart.llm.support.sampling import distinct_sample

NUMBERS = st.integers(0, 300) | st.integers(0, 2**20) | st.integers(0, 2**63 - 1)


@given(st.lists(st.lists(NUMBERS), min_size=1))
def test_varints_round_trip_per_row(rows):
    flat_values = np.array([value for values in rows for value in values], np.int64)
    packed = pack_varints(flat_values, np.cumsum([0, *map(len, rows)]))
    assert [
        unpack_varints(packed[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows


@given(st.lists(NUMBERS, max_size=300).map(sorted), st.lists(NUMBERS))
def test_elias_fano_indexing_and_search_match_sorted_list(values, extra_keys):
    sequence = elias_fano.EliasFanoSequence(
        elias_fano.encode(np.array(values, np.int64))
    )
    assert sequence[np.arange(len(values))].tolist() == values
    keys = values + extra_keys
    positions, found = sequence.successor(np.array(keys, np.int64))
    assert positions.tolist() == [bisect.bisect_left(values, key) for key in keys]
    assert found.tolist() == [key in values for key in keys]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 256, 10_000))
    assert elias_fano.encode(values).nbytes * 8 < 10.1 * len(values)


def test_batch_slices_split_all_rows_by_size_limit():
    assert list(batch_slices(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_connected_components_match_naive_set_union(edges):
    components = [{node} for node in range(30)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        components = [
            merged if node in merged else component
            for node, component in enumerate(components)
        ]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_component_roots(30, *endpoints).tolist() == list(map(min, components))


def test_tiling_skewed_bucket_covers_each_pair_exactly_once(spark):
    members_df = spark.range(120).withColumn(
        "bucket", F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 5 + 1)
    )
    tile_pairs = build_tile_pairs(members_df, "id", tile_rows=10).collect()
    pair_counts = Counter(
        tuple(sorted((left.id, right.id)))
        for row in tile_pairs
        for left, right in combinations(row.members, 2)
        if row.one_tile or left.tile != right.tile
    )
    assert len(pair_counts) == 100 * 99 // 2 + 5 * 6 and set(pair_counts.values()) == {
        1
    }
    assert max(len(row.members) for row in tile_pairs) < 40


def test_sample_is_bounded_per_stratum_and_unaffected_by_partitioning_or_duplicates(
    spark,
):
    df = spark.range(2_000).select(
        "id", F.when(F.col("id") >= 3, "common").alias("kind")
    )
    sample = sorted(distinct_sample(df, 20, per=["kind"]).collect())
    assert Counter(row.kind for row in sample) == {"common": 20, None: 3}
    assert (
        sorted(distinct_sample(df.union(df).repartition(5), 20, per=["kind"]).collect())
        == sample
    )

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmart.llm.simhash import (
    bucket_masks,
    find_close_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_near_duplicates(seed, n_copies):
    words = generate_text(seed, 400).split()
    rng = random.Random(seed)
    for _ in range(n_copies):
        words[rng.randrange(len(words))] = "changed"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    bucket_sizes = [1, 2, 63, 64, 130, 5]
    base = rng.getrandbits(64)
    fingerprints = [
        base
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(265)
    ]
    bucket_ids = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if bucket_ids[a] == bucket_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_close_pairs(
                    np.array(fingerprints, np.uint64), np.array(bucket_sizes), radius
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(0, 5), (10**6, 5), (10**8, 15), (10**11, 70)]
)
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(n_fingerprints, n_masks):
    masks = bucket_masks(4, n_fingerprints)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    ]
    assert len(masks) == n_masks
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_simhash_groups_match_brute_force(spark):
    rows = edge_case_rows() + list(
        enumerate(
            [
                *generate_near_duplicates(1, 60),
                *generate_near_duplicates(2, 20),
                *[generate_text(3, 50)] * 40,
            ],
            100,
        )
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4:
            merged = groups[a] | groups[b]
            groups = [
                merged if row in merged else group for row, group in enumerate(groups)
            ]
    component_ids = [
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    assert max(len({fingerprints[row] for row in group}) for group in groups) > 10

    actual = simhash_groups(
        with_clashing_columns(documents(spark, rows)), tile_rows=4
    ).collect()
    expected = [
        (doc_id, fingerprint, component_id)
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    ]
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (7, None),
        (8, " "),
        (7, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        [(row.doc_id, row.text or "") for row in deduped_df.collect()],
        [(5, text_a), (None, text_b), (7, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

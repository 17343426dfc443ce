"""Shuffle volume tests for the MinHash set similarity search."""

from reelmart.operators import minhash
from reelmart.operators.minhash import choose_lsh_params, find_similar_sets
from reelmart.scratch import materialize
from tests.support import assert_rows_equal
from tests.usage import measured


def test_each_band_is_shuffled_once_regardless_of_input_partitioning(spark, tmp_path):
    n_sets = 2_000
    df = spark.range(n_sets * 10).selectExpr(
        "id DIV 10 AS set_id", f"id % {n_sets * 10 - 10} AS member"
    )
    df = materialize(df.repartition(8))
    with measured(spark, tmp_path) as usage:
        assert_rows_equal(find_similar_sets(df, 0.5), [(0, n_sets - 1, 10, 1.0)])
    n_bands, _ = choose_lsh_params(n_sets, 0.5, 0.99)
    assert usage.shuffled_rows < 2.5 * n_sets * n_bands


def test_finds_similar_sets_across_large_set_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_LARGE_SET", 9)
    df = materialize(
        spark.range(19).selectExpr("id DIV 10 AS set_id", "id % 10 AS member")
    )
    assert_rows_equal(find_similar_sets(df, 0.5), [(0, 1, 9, 0.9)])

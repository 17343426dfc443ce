"""Per-task shuffle volume tests for numeric profiling."""

from reelmart.operators import profiling
from tests.support import assert_rows_equal
from tests.usage import measured


def test_distinct_count_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "_MOST_CELLS", 2_000, raising=False)
    df = spark.range(0, 20_000, 1, 16).selectExpr(
        "id", "IF(id % 2 = 0, 0D, double('-0.0')) AS zero", "1 AS batch"
    )
    with measured(spark, tmp_path) as usage:
        profile = profiling.numeric_profile(df, ["id", "zero"], "batch").collect()
    expected_stats = [
        ("id", 20_000, 0, 20_000, 0.0, 19_999.0),
        ("zero", 20_000, 0, 1, 0.0, 0.0),
    ]
    assert_rows_equal(
        profile, [(scope, *stats) for scope in ("1", "all") for stats in expected_stats]
    )
    assert usage.largest_task_rows < 8_000
